"""Deterministic sums of doubles, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

from flowline.functions.numbers import EXACT_DECIMAL, finite_or_default

# Width of a magnitude band in bits, chosen so a decimal can sum 10**11 values without overflow.
_BAND_BITS = 29


def stable_sums(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the `total` of `value` and the row `count` for each key.

    Values of similar magnitude are scaled into decimal range and summed exactly. Each key's few
    partial sums are then added in a fixed order, from the largest magnitude band down.
    """
    finite = finite_or_default(value)
    band = floor(log2(greatest(F.abs(finite), lit(1.0))) / _BAND_BITS)
    scale = col("_scale")
    exact_sum = F.sum((finite / scale).cast(EXACT_DECIMAL)).cast("double") * scale
    non_finite_sum = F.sum(when(finite.isNull(), value))
    band_sums = (
        df.withColumn("_scale", F.pow(lit(2.0), band * _BAND_BITS))
        .groupBy(*keys, "_scale")
        .agg(
            coalesce(non_finite_sum, exact_sum, lit(0.0)).alias("part"),
            count("*").alias("count"),
        )
    )
    partial_sums = sort_array(collect_list(struct(scale, "part")), asc=False)["part"]
    return band_sums.groupBy(*keys).agg(
        aggregate(partial_sums, lit(0.0), lambda acc, x: acc + x).alias("total"),
        F.sum("count").alias("count"),
    )
