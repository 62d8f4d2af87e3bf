"""Backward search of a sequence for the most recent value outside a per-row range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    transform,
    when,
)

from flowline.functions.numbers import int_div
from flowline.operators.joins import lookup
from flowline.workspace import materialize

BLOCK_SIZE = 96


def find_last_outside_range(
    queries: DataFrame,
    values: DataFrame,
    keys: Sequence[str],
    lower: Column,
    upper: Column,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add `found`: the last preceding position whose value is outside the range (`lower`, `upper`].

    `values` has `keys`, `position` and `value`, with consecutive zero-based positions per key.
    `queries` has `keys`, `position` and any columns the bounds reference. `found` is null if
    all preceding values are in range.

    Values are packed into blocks. A query with no match in its own block recurses on the per-block
    min/max statistics, which is the same problem on a much shorter sequence. Each query therefore
    reads only a few blocks, regardless of the lookback distance.
    """
    match_position = col("found")

    def scan_block(
        df: DataFrame, blocks: DataFrame, block_id: Column, length: Column
    ) -> DataFrame:
        """Search the first `length` entries of one block."""
        joined = lookup(df.withColumn("_block", block_id), blocks, [*keys, "_block"])
        match_offsets = transform(
            F.slice("_lows", 1, length.cast("int")),
            lambda low, index: when(
                (low <= lower) | (col("_highs")[index] > upper), index
            ),
        )
        position = col("_block") * block_size + array_max(match_offsets)
        return joined.withColumn("found", position).drop("_block", "_lows", "_highs")

    def search(
        df: DataFrame, ranges: DataFrame, start: Column, max_position: int
    ) -> DataFrame:
        blocks = _pack_blocks(ranges, keys, block_size)
        start_block = int_div(start, block_size)
        if max_position < block_size:
            return scan_block(df, blocks, start_block, start)
        blocks = materialize(blocks)
        scanned = materialize(scan_block(df, blocks, start_block, start % block_size))
        is_pending = match_position.isNull() & (start_block > 0)
        block_stats = blocks.select(
            *keys,
            col("_block").alias("position"),
            array_min("_lows").alias("low"),
            array_max("_highs").alias("high"),
        )
        block_matches = search(
            scanned.where(is_pending),
            block_stats,
            start_block,
            max_position // block_size,
        )
        length = when(match_position.isNotNull(), block_size).otherwise(0)
        resolved = scan_block(
            block_matches, blocks, coalesce(match_position, start_block), length
        )
        return scanned.where(~is_pending).unionByName(resolved)

    ranges = values.withColumns({"low": col("value"), "high": col("value")})
    max_position = values.agg(F.max("position")).first()[0] or 0
    return search(queries, ranges, col("position"), max_position)


def _pack_blocks(ranges: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    """Pack every `block_size` consecutive positions into one row of ordered low and high arrays."""
    entries = sort_array(collect_list(struct("position", "low", "high")))
    block_id = int_div(col("position"), block_size).alias("_block")
    return ranges.groupBy(*keys, block_id).agg(
        entries.low.alias("_lows"), entries.high.alias("_highs")
    )
