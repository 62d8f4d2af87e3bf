"""Prepare labelled training examples for supervised operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from flowline.workspace import materialize


def in_fold(key: Column, fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of `key` as a string, modulo `n_folds`, equals `fold`; false for null."""
    return (crc32(key.cast("string")) % n_folds).eqNullSafe(fold)


def consistent_labels(labels: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Return one boolean `label` per `key`, dropping nulls and keys with conflicting labels."""
    non_null_labels = labels.select(
        col(key_col).alias("key"), col(label_col).cast("boolean").alias("label")
    ).dropna()
    label_bounds = non_null_labels.groupBy("key").agg(
        F.min("label").alias("label"), F.max("label").alias("any")
    )
    return label_bounds.where(col("label") == col("any")).drop("any")


def bounded_sample(labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` rows of `consistent_labels`, independent of partitioning."""
    return materialize(labels.orderBy(xxhash64("key"), "key").limit(max_examples))


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `key`, `text` and `label` for up to `max_examples` labelled document ids.

    The limit allows the sampled labels to be broadcast, which avoids shuffling the texts.
    """
    texts = docs.select(col(id_col).alias("key"), col(text_col).alias("text"))
    matched_labels = consistent_labels(labels, id_col, label_col).join(
        texts, "key", "left_semi"
    )
    return texts.join(broadcast(bounded_sample(matched_labels, max_examples)), "key")
