import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from flowline.llm.token_counts import MergeRules, count_tokens
from flowline.llm.vocabularies import tokenizer_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_edge_case_rows,
)
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *"  \n\t\r'sd1.!é中😀\x1c\x85\xa0\u0301",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|end",
    "2024",
]


def test_counts_match_reference_tokenizer(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 40))) for n in range(3000)]
    rows += [(5000, "a" * 200_000), (5001, " " * 5000), *generate_edge_case_rows()]
    docs = documents(spark, rows).withColumn("n_tokens", lit("replaced"))
    result = count_tokens(docs, path).collect()
    encode = Tokenizer.from_file(path).encode
    texts = [(n, text or "") for n, text in rows]
    assert_rows_equal(
        [(row.doc_id, row.n_bytes, row.n_tokens) for row in result],
        [
            (n, len(t.encode()), len(encode(t, add_special_tokens=False)))
            for n, t in texts
        ],
    )
    assert_conflicting_columns_preserved(result)


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab", max_size=30))
def test_heap_based_bpe_merge_matches_brute_force(pretoken):
    pairs = [
        ("a", "b"),
        ("a", "a"),
        ("b", "ab"),
        ("ab", "ab"),
        ("aa", "aa"),
        ("aa", "bab"),
    ]
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    symbols = list(pretoken)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks
    ]:
        _, i = min(candidates)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert MergeRules(pairs).merged_length(pretoken) == len(symbols)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path("byte_bpe_50k.json")).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_path("word_bpe_49k.json"))
