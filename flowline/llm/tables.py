"""Readers for the corpus tables, stored as Parquet at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowline import filesystem
from flowline.sources.catalog import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# A file up to this size usually has a single row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 1024**2


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from its file or directory, including any columns not listed in `SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, table))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single small file to use all cores."""
    docs = load(spark, data_dir, "documents")
    path = table_path(data_dir, "documents")
    is_single_file = filesystem.is_file(spark, path)
    if is_single_file and filesystem.size_in_bytes(spark, path) <= _ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs
