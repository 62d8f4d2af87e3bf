"""Daily order metrics and demand forecasting.

Orders are first aggregated to one row per UTC day, so downstream steps, including window
functions, scale with the number of days rather than the number of orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_divide,
    unix_date,
)

from flowline.functions.sketches import distinct_sketch
from flowline.functions.times import utc_day
from flowline.plans.orders.reports import MONEY_TYPE, dated
from flowline.workspace import materialize

DAILY_SUMMARY_SCHEMA = "order_day date, order_count bigint, buyer_sketch binary"
_DAYS_PER_WEEK = 7


def _aggregate_by_day(orders: DataFrame, *aggregates: Column) -> DataFrame:
    day = utc_day(col("order_date")).alias("order_day")
    return dated(orders).groupBy(day).agg(count("*").alias("order_count"), *aggregates)


def _fill_missing_days(daily_df: DataFrame, end_date: Column) -> DataFrame:
    """Add a zero-filled row for each missing date from the start of `daily_df` to `end_date`."""
    daily_df = materialize(daily_df)
    calendar = daily_df.agg(
        explode(sequence(F.min("order_day"), end_date)).alias("order_day")
    )
    return calendar.join(daily_df, "order_day", "left").fillna(0)


def _trailing_days_window(days: int | None) -> WindowSpec:
    start = Window.unboundedPreceding if days is None else 1 - days
    return Window.orderBy(unix_date("order_day")).rangeBetween(start, Window.currentRow)


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute orders, buyers and revenue per calendar day, plus 7-day and cumulative revenue."""
    daily_df = _aggregate_by_day(
        orders,
        count_distinct("customer_id").alias("buyers"),
        F.sum("amount").alias("revenue"),
    )
    return _fill_missing_days(daily_df, F.max("order_day")).select(
        "order_day",
        "order_count",
        "buyers",
        col("revenue").cast(MONEY_TYPE),
        F.sum("revenue")
        .over(_trailing_days_window(_DAYS_PER_WEEK))
        .cast(MONEY_TYPE)
        .alias("revenue_7d"),
        F.sum("revenue")
        .over(_trailing_days_window(None))
        .cast(MONEY_TYPE)
        .alias("revenue_to_date"),
    )


def daily_summaries(orders: DataFrame) -> DataFrame:
    """Return each day's order count and a mergeable HyperLogLog sketch of its buyers."""
    return _aggregate_by_day(
        orders, distinct_sketch(col("customer_id")).alias("buyer_sketch")
    )


def estimate_rolling_buyers(summaries: DataFrame) -> DataFrame:
    """Estimate 7-day, 30-day and cumulative distinct buyers for each day in `daily_summaries`."""

    def estimate_buyers(days: int | None) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("buyer_sketch").over(_trailing_days_window(days))
        )

    return summaries.select(
        "order_day",
        "order_count",
        estimate_buyers(_DAYS_PER_WEEK).alias("buyers_7d"),
        estimate_buyers(30).alias("buyers_30d"),
        estimate_buyers(None).alias("buyers_to_date"),
    )


def forecast_orders(orders: DataFrame, start_date: date, weeks: int = 2) -> DataFrame:
    """Forecast daily order counts for `weeks` weeks from `start_date`, using only earlier days.

    The model is a linear trend with an intercept per weekday. Its least-squares slope is the
    pooled slope within weekdays, and each weekday's line passes through that weekday's means.
    Returns no rows if there are fewer than two weeks of history.
    """
    cutoff = date_sub(lit(start_date), 1)
    history = _fill_missing_days(
        _aggregate_by_day(orders).where(col("order_day") <= cutoff), cutoff
    )
    day_offset = datediff("order_day", lit(start_date))
    weekday_stats = history.groupBy(
        pmod(day_offset, lit(_DAYS_PER_WEEK)).alias("weekday")
    ).agg(
        count("*").alias("days"),
        avg(day_offset).alias("mean_day_no"),
        avg("order_count").alias("mean_orders"),
        regr_sxy("order_count", day_offset).alias("co_spread"),
        regr_sxx("order_count", day_offset).alias("spread"),
    )
    model = weekday_stats.agg(
        F.sum("days").alias("history_days"),
        try_divide(F.sum("co_spread"), F.sum("spread")).alias("slope"),
        collect_list(struct("weekday", "mean_day_no", "mean_orders")).alias("weekdays"),
    )
    days_ahead = col("weekday") + _DAYS_PER_WEEK * col("week")
    prediction = col("mean_orders") + col("slope") * (days_ahead - col("mean_day_no"))
    return (
        model.where(col("history_days") >= 2 * _DAYS_PER_WEEK)
        .select("history_days", "slope", inline("weekdays"))
        .withColumn("week", explode(lit(list(range(weeks)))))
        .select(
            date_add(lit(start_date), days_ahead).alias("forecast_day"),
            prediction.alias("expected_orders"),
            "history_days",
        )
    )
