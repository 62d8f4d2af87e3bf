"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
stages except the last return the retained documents with the same columns as their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from flowline.llm.columns import WORD
from flowline.llm.decontamination import Benchmark, drop_contaminated
from flowline.llm.jaccard_join import drop_near_duplicates
from flowline.llm.jobs import END_OF_DOCUMENT, PACKING_TOKENIZER
from flowline.llm.line_dedup import remove_repeated_lines
from flowline.llm.packing import pack_documents
from flowline.llm.quality_rules import drop_low_quality, learn_quality_rules
from flowline.llm.tables import load, load_documents
from flowline.llm.token_ids import token_ids
from flowline.llm.vocabularies import tokenizer_path
from flowline.workspace import resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or by rules learned from `labels`."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, load(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop documents with no words."""
    deduplicated = remove_repeated_lines(docs, removed_col=None)
    return deduplicated.where(col("text").rlike(WORD)).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table."""
    return drop_contaminated(docs, Benchmark(load(spark, sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into sequences of power-of-two length up to 4096 tokens."""
    ids = token_ids("text", tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return pack_documents(docs, ids)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the full `documents` table and return the training sequences.

    Each stage's output is written as Parquet to `<out_dir>/<stage name>`, which must not exist yet,
    and read back as the next stage's input. `out_dir` defaults to a new directory under
    `spark.checkpoint.dir`.

    The first stage drops null and empty texts. Long texts are not truncated. Rows with the same id
    and text are deduplicated, and null ids rank last among duplicates. Extra columns pass through
    to the last stage regardless of their names. An empty table produces no sequences.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
