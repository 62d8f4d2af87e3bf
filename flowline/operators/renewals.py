"""Renewal times for entries that expire after a TTL and are renewed only on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    try_element_at,
    when,
)

from flowline.operators.joins import lookup
from flowline.operators.sequences import Sequences, min_heavy_rows
from flowline.operators.unions import union_all
from flowline.workspace import materialize


def find_renewals(
    requests: DataFrame, keys: Sequence[str], time_col: str, ttl: int
) -> DataFrame:
    """Return each key's first request time, then repeatedly the earliest at least `ttl` later.

    `time_col` must be an integer column. Light keys are scanned sequentially in one task. The
    times of a heavy (skewed) key are never collected: each is linked to its successor, and the
    chain is traversed by pointer doubling.
    """
    if ttl < 1:
        raise ValueError(f"lifetime must be positive, not {ttl}")

    def renew_if_expired(renewals: Column, request_time: Column) -> Column:
        is_active = request_time - try_element_at(renewals, lit(-1)) < ttl
        return when(is_active, renewals).otherwise(array_append(renewals, request_time))

    times = requests.select(*keys, time_col)
    key_stats = times.groupBy(*keys).agg(
        F.min(time_col).alias(time_col), count("*").alias("_size")
    )
    is_heavy = col("_size") > min_heavy_rows(requests.sparkSession)
    heavy_keys = materialize(key_stats.where(is_heavy).drop("_size"))
    chain = aggregate(
        sort_array(collect_set(time_col)), array().cast("array<long>"), renew_if_expired
    )
    light_renewals = (
        lookup(times, heavy_keys, keys, "left_anti")
        .groupBy(*keys)
        .agg(explode(chain).alias(time_col))
    )
    if heavy_keys.isEmpty():
        return light_renewals

    def follow_pointers(df: DataFrame) -> DataFrame:
        joined = lookup(
            df, pointers.toDF(*keys, "_next", "_after"), [*keys, "_next"], "inner"
        )
        return materialize(joined.drop("_next").withColumnRenamed("_after", "_next"))

    pointers = _with_next_renewal(
        lookup(times, heavy_keys, keys, "left_semi").distinct(), keys, time_col, ttl
    )
    heavy_renewals = heavy_keys.toDF(*keys, "_next")
    while not (new_renewals := follow_pointers(heavy_renewals)).isEmpty():
        # Use a sort-merge join: both sides hold every time, so a broadcast would collect them all
        # again on each iteration.
        heavy_renewals, pointers = heavy_renewals.union(new_renewals), follow_pointers(
            pointers.hint("merge")
        )
    return light_renewals.union(heavy_renewals)


def _with_next_renewal(
    times: DataFrame, keys: Sequence[str], time_col: str, ttl: int
) -> DataFrame:
    """Add `_next`, the key's earliest time at least `ttl` later, and drop rows that have none."""
    requests = times.select(
        *keys, col(time_col).alias("_at"), lit(True).alias("_is_demand")
    )
    expiries = times.withColumns({"_at": col(time_col) + ttl, "_is_demand": lit(False)})
    events_desc = Sequences.of(
        union_all([requests, expiries]), keys, ["_at", "_is_demand"], descending=True
    )
    with_next = events_desc.running_max(
        _next=when(col("_is_demand"), -col("_at"))
    ).rows()
    linked = with_next.where(~col("_is_demand") & col("_next").isNotNull())
    return materialize(linked.select(*keys, time_col, (-col("_next")).alias("_next")))
