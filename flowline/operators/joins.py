"""Null-safe, skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, log10, percentile_approx, signum

from flowline.functions.logic import any_of
from flowline.workspace import materialize


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key, using null-safe equality.

    There is no broadcast hint: adaptive query execution broadcasts `lookup_df` if it is small, and
    otherwise splits skewed partitions. Splitting requires both sides to be shuffled for the join
    itself. Null-safe keys guarantee that, even if `lookup_df` was just grouped by the join keys.
    """
    aliases = {key: f"_{key}_in_table" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(
    df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    sort_column: str | None = None,
) -> DataFrame:
    """Return the rows of a large table whose join key exists in `other_df`.

    The keys are materialized first so Spark knows their size when planning the join. A small key
    set is broadcast, and `df` is filtered during the scan without a shuffle. If the key includes
    `sort_column`, which must be non-null, the scan also skips time ranges that contain no keys.
    """
    keys = materialize(other_df.select(*on).distinct())
    if sort_column in on:
        df = df.where(_build_range_filter(keys, sort_column))
    return lookup(df, keys, on, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in `other_df`."""
    return lookup(df, other_df.select(*on).distinct(), on, "left_anti")


def _build_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a range predicate covering all values of an integer column, small enough to push down.

    One outlier timestamp would stretch a single range over the entire history. Values are instead
    bucketed by the order of magnitude of their distance from the median, which gives at most about
    forty ranges.
    """
    value = col(column)
    median = keys.agg(percentile_approx(value, 0.5)).first()[0]
    distance = value.cast("double") - lit(median)
    magnitude = signum(distance) * ceil(log10(F.abs(distance) + 1))
    ranges = keys.groupBy(magnitude).agg(F.min(value), F.max(value)).collect()
    return any_of(value.between(low, high) for _, low, high in ranges)
