"""Fixed-size, mergeable sketches for approximate counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, hll_sketch_agg, lit, when, xxhash64

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
_HLL_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)


def frequent_items(value: Column, k: int, max_items_tracked: int) -> Column:
    """Aggregate the approximate top `k` values as `(item, count)` structs, most frequent first.

    Counts are overestimated by at most 3 / `max_items_tracked` of the group's row count.
    """
    return call_function("approx_top_k", value, lit(k), lit(max_items_tracked))
