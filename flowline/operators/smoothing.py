"""The exponential moving average `average = (average + value) / 2`, computed without a loop.

The recurrence unrolls into a weighted sum in which each value's weight halves with every later
value. Unlike a row-by-row update, a sum can be split across tasks and batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, when

from flowline.functions.numbers import int_div

# Within a block every weight is a normal double. Even the largest double decays to a negligible
# value after three blocks of halving, so no longer lookback is needed.
_BLOCK_SIZE = 512
_LOOKBACK_BLOCKS = 3
_SEGMENT_SIZE = 128 * _BLOCK_SIZE


def halve(value: Column, exponent: Column | int) -> Column:
    """Divide `value` by `2 ** exponent`, in two steps so that neither factor underflows."""
    capped_exponent = least(lit(exponent), lit(2 * _BLOCK_SIZE))
    return (
        value
        * F.pow(lit(0.5), capped_exponent)
        * F.pow(lit(0.5), lit(exponent) - capped_exponent)
    )


def with_decayed_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    increment: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a running sum of `increment` that halves at each step of `position_col`.

    With consecutive positions and half of each value as the increment, this is the exponential
    moving average at each row. Positions must be non-negative and unique per key; gaps are allowed.

    Long sequences are split into overlapping segments, so each window partition holds at most one
    segment of a key. Scaling by powers of two is exact, so only the additions incur rounding error.
    """
    position = col(position_col)
    segment = int_div(position, _SEGMENT_SIZE)
    in_overlap = (
        position % _SEGMENT_SIZE >= _SEGMENT_SIZE - _LOOKBACK_BLOCKS * _BLOCK_SIZE
    )
    target_segments = when(in_overlap, array(segment, segment + 1)).otherwise(
        array(segment)
    )
    block_offset = position % _BLOCK_SIZE
    scaled = df.withColumn("_stretch", explode(target_segments)).withColumns(
        {
            "_block": int_div(position, _BLOCK_SIZE),
            "_at_block_end": halve(increment, _BLOCK_SIZE - block_offset),
        }
    )

    block_window = Window.partitionBy(*keys, "_stretch", "_block").orderBy(position_col)
    running_sum = F.sum("_at_block_end").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = halve(col("_own"), block_offset - _BLOCK_SIZE)
    segment_window = Window.partitionBy(*keys, "_stretch").orderBy("_block")
    carry = lit(0.0)
    for lag in range(_LOOKBACK_BLOCKS, 0, -1):
        block_sum = F.sum("_at_block_end").over(segment_window.rangeBetween(-lag, -lag))
        carry = halve(carry, _BLOCK_SIZE) + coalesce(block_sum, lit(0.0))
    return (
        scaled.withColumn("_own", running_sum)
        .withColumn(output_col, local_sum + halve(carry, block_offset))
        .where(col("_stretch") == segment)
        .drop("_stretch", "_block", "_at_block_end", "_own")
    )
