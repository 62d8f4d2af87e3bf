"""Integration tests for the corpus jobs, run on the sample tables."""

import runpy
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from flowline.llm import jobs, sql
from flowline.llm.vocabularies import tokenizer_path
from tests.llm.corpus import write_corpus
from tests.support import assert_rows_equal, to_sorted_rows


def table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def load_texts(data_dir):
    return dict(to_sorted_rows(table(data_dir, "documents").select(["doc_id", "text"])))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (jobs.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["contamination", "near duplicates"],
)
def test_matches_sql(spark, larger_sample_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, table(larger_sample_dir, name))
        expected = connection.sql(statement).to_arrow_table()
    result = job(spark, larger_sample_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds"),
    [(jobs.toxicity_scores, "toxic", 0, 5), (jobs.quality_scores, "quality", 1, 3)],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, larger_sample_dir, tmp_path, job, label, fold, folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    true_labels = dict(
        to_sorted_rows(table(larger_sample_dir, "labels").select(["doc_id", label]))
    )
    scored = job(spark, larger_sample_dir).collect()
    assert len(scored) == len(load_texts(larger_sample_dir))
    assert all(
        r.held_out == is_held_out(r.doc_id) and r.predicted == (r.score >= 0.5)
        for r in scored
    )
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.95
    )

    flipped_labels = [
        (n, *[1 - value if is_held_out(n) else value] * 2)
        for n, value in true_labels.items()
    ]
    documents = to_sorted_rows(table(larger_sample_dir, "documents"))
    assert_rows_equal(
        job(spark, write_corpus(tmp_path, documents=documents, labels=flipped_labels)),
        scored,
    )


def test_quality_rules_match_labels_for_documents_passing_base_rules(
    spark, larger_sample_dir
):
    true_labels = dict(
        to_sorted_rows(table(larger_sample_dir, "labels").select(["doc_id", "quality"]))
    )
    verdicts = jobs.quality_rule_verdicts(spark, larger_sample_dir).collect()
    eval_rows = [
        row for row in verdicts if row.doc_id in true_labels and not row.base_failed
    ]
    assert np.mean([row.kept == true_labels[row.doc_id] for row in eval_rows]) >= 0.99


def test_token_counts_and_packed_checksums_match_tokenizers(spark, sample_dir):
    def tokenize_documents(file_name):
        encode = Tokenizer.from_file(tokenizer_path(file_name)).encode
        return {
            n: encode(t, add_special_tokens=False).ids
            for n, t in load_texts(sample_dir).items()
        }

    counts = jobs.document_token_counts(spark, sample_dir).drop("n_bytes")
    tokenized = tokenize_documents(jobs.COUNTING_TOKENIZER).items()
    assert_rows_equal(counts, [(n, len(ids), len(ids) > 1024) for n, ids in tokenized])

    ids_by_doc = {
        n: np.array([*ids, 2], "<u4")
        for n, ids in tokenize_documents(jobs.PACKING_TOKENIZER).items()
    }
    sequences = jobs.packed_sequences(spark, sample_dir).collect()
    assert sum(seq.length for seq in sequences) == sum(map(len, ids_by_doc.values()))
    for seq in sequences:
        ids = ids_by_doc[seq.doc_id][seq.start : seq.start + seq.length]
        assert (seq.ids_crc32, seq.offset) == (zlib.crc32(ids.tobytes()), 0)


def test_detects_licenses_and_deduplicates_lines(spark, sample_dir):
    licensed_ids = {
        n
        for n, text in load_texts(sample_dir).items()
        if "icense" in text or "rights" in text
    }
    detected = (
        jobs.document_licenses(spark, sample_dir).where("usage IS NOT NULL").collect()
    )
    assert {row.doc_id for row in detected} == licensed_ids

    deduplicated = jobs.deduplicated_lines(spark, sample_dir).collect()
    lines = [
        line for row in deduplicated for line in row.text.split("\n") if line.strip()
    ]
    assert len(deduplicated) == len(load_texts(sample_dir)) and len(lines) == len(
        set(lines)
    )


def test_jobs_run_from_cli(spark, sample_dir, tmp_path, monkeypatch):
    options = [f"--data-dir={sample_dir}", "--token-limit=0"]
    monkeypatch.setattr(
        "sys.argv", ["", f"--save={tmp_path}/n", "document_token_counts", *options]
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("flowline.llm", run_name="__main__")
    assert all(row.over_limit for row in spark.read.parquet(f"{tmp_path}/n").collect())
