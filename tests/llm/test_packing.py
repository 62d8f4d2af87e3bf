import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from flowline.llm.packing import pack_documents
from flowline.llm.token_ids import ID_TYPE, token_ids
from flowline.llm.vocabularies import tokenizer_path
from tests.llm.corpus import documents, generate_edge_case_rows, prose
from tests.support import assert_rows_equal, create_df

TEXT_FRAGMENTS = [*"  \n\t'sΣ1.!É中😀\x01\x1c\x85\xa0\u0301", *"Jÿß×\u030c"]
TEXT_FRAGMENTS += ["The", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "<|start"]


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, file_name):
    path = tokenizer_path(file_name)
    rng = random.Random(6)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 30))) for n in range(1000)
    ] + generate_edge_case_rows()
    encode = Tokenizer.from_file(path).encode
    for text, ids in (
        documents(spark, rows).select("text", token_ids("text", path, 2)).collect()
    ):
        expected = encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, ID_TYPE).tolist() == [*expected, 2]


def test_sequences_have_power_of_two_lengths_and_reconstruct_documents(spark):
    docs = documents(
        spark, [(n, prose(n * 3, n)) for n in range(60)] + [(60, prose(30_000, 60))]
    )
    ids = token_ids("text", tokenizer_path("word_bpe_49k.json"), 2)
    sequences = pack_documents(docs, ids, max_length=256, batch_tokens=512).collect()
    sequences_by_doc = defaultdict(list)
    for seq in sorted(sequences, key=lambda seq: seq.start):
        sequences_by_doc[seq.doc_id].append(seq)
    for doc_id, token_bytes in docs.select("doc_id", ids).collect():
        doc_sequences, n_tokens = sequences_by_doc[doc_id], len(token_bytes) // 4
        remainder_lengths = [
            2**bit for bit in reversed(range(8)) if n_tokens >> bit & 1
        ]
        assert [seq.length for seq in doc_sequences] == [256] * (
            n_tokens // 256
        ) + remainder_lengths
        assert b"".join(seq.ids for seq in doc_sequences) == token_bytes
        assert all(
            token_bytes.startswith(seq.ids, 4 * seq.start)
            and seq.doc_tokens == n_tokens
            for seq in doc_sequences
        )

    ordered = sorted(sequences, key=lambda seq: seq.sequence_id)
    assert [seq.sequence_id for seq in ordered] == list(range(len(sequences)))
    buckets = sorted(Counter(seq.length for seq in sequences).items(), reverse=True)
    expected = [
        (length, n * length // 512) for length, size in buckets for n in range(size)
    ]
    assert [(seq.length, seq.batch) for seq in ordered] == expected


def test_packs_duplicate_rows_and_null_doc_ids_but_skips_null_tokens(spark):
    rows = [(1, bytes(12)), (1, bytes(12)), (None, bytes(4)), (2, b""), (3, None)]
    docs = create_df(spark, "doc_id bigint, length binary", rows).withColumn(
        "start", lit("theirs")
    )
    sequences = pack_documents(docs, col("length"))
    expected = [(None, 0, 1), (1, 0, 2), (1, 0, 2), (1, 2, 1), (1, 2, 1)]
    assert_rows_equal(sequences.select("doc_id", "start", "length"), expected)
    assert_rows_equal(sequences.select("sequence_id"), [(n,) for n in range(5)])
    assert pack_documents(docs.limit(0), col("length")).count() == 0


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), lit(b""), max_length=3000)
