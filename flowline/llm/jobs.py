"""Corpus jobs: each applies one operator, with production settings, to all `documents`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from flowline.llm.decontamination import Benchmark, find_contamination
from flowline.llm.jaccard_join import jaccard_join
from flowline.llm.labels import consistent_labels, in_fold
from flowline.llm.licenses import scan_licenses
from flowline.llm.line_dedup import remove_repeated_lines
from flowline.llm.packing import pack_documents
from flowline.llm.quality_classifier import (
    fit_quality_classifier,
    score_quality,
    statistics_vector,
)
from flowline.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)
from flowline.llm.tables import load, load_documents
from flowline.llm.token_counts import count_tokens
from flowline.llm.token_ids import token_ids
from flowline.llm.toxicity import learn_lexicon, score_toxicity
from flowline.llm.vocabularies import tokenizer_path
from flowline.workspace import materialize, short_lived_scratch

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the `benchmark` and summarize the matching items."""
    benchmark = Benchmark(load(spark, data_dir, "benchmark"))
    return find_contamination(load_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
        coalesce("longest_match.length", lit(0)).alias("longest_words"),
        col("longest_match.doc_start").alias("longest_start"),
        col("longest_match.item_id").alias("longest_item_id"),
        col("longest_match.item_start").alias("longest_item_start"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and rules learned from `labels.quality`."""
    docs = load_documents(spark, data_dir)
    rules = learn_quality_rules(docs, load(spark, data_dir, "labels"))
    results = apply_quality_rules(docs, rules)
    return results.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rejected_by"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    token_limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed `token_limit`."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(load_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > token_limit).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a lexicon learned from four fifths of `labels.toxic`."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(col("doc_id"), 0, 5)
    lexicon = learn_lexicon(docs, load(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_matches", "terms"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in each document and their most restrictive usage category."""
    scanned = scan_licenses(load_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "usage", "license_matches")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one edit of an earlier line from each document."""
    return remove_repeated_lines(load_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return jaccard_join(load_documents(spark, data_dir), shingle_words=3, threshold=0.9)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences of power-of-two length, with token id checksums."""
    ids = token_ids(
        "text", tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return pack_documents(load_documents(spark, data_dir), ids).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a kernel model trained on two thirds of `labels.quality`."""
    held_out = in_fold(col("doc_id"), 1, 3)
    docs = load_documents(spark, data_dir)
    features = materialize(
        docs.select("doc_id", statistics_vector("text").alias("statistics"))
    )
    labels = consistent_labels(
        load(spark, data_dir, "labels").where(~held_out), "doc_id", "quality"
    )
    with short_lived_scratch(spark):
        examples = materialize(features.join(labels, col("doc_id") == col("key")))
        model = fit_quality_classifier(examples)
    scored = score_quality(features, model, col("statistics"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
