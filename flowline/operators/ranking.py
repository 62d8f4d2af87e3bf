"""Deduplication and top-k selection per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row when sorted by `order` ascending, nulls first.

    The remaining columns break ties, so the result never depends on partitioning. `aggregates` are
    computed over all rows for each key and added as columns.
    """
    return _keep_one_per_key(F.max, rows, keys, order, aggregates)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate like `keep_last`, but keep the first row when sorted by `order`."""
    return _keep_one_per_key(F.min, rows, keys, order, aggregates)


def _keep_one_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    # Partial aggregation reduces each key to one row per input task before the shuffle.
    other_columns = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_columns)).alias("_kept"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated.select(*keys, "_kept.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `k` rows per key sorted by `order`, with a 1-based rank in `rank_column`.

    Spark also applies the limit within each input task, so at most `k` rows per key and task are
    shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).where(col(rank_column) <= k)
