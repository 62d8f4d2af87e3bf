"""Reports on the shop's customers and their orders.

Orders are aggregated before joining the customer table. This avoids join skew from hot keys, such
as a walk-in account with a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lag,
    lit,
    try_divide,
    unix_micros,
    when,
    year,
    zeroifnull,
)

from flowline.functions.times import MICROS, utc_month
from flowline.operators.joins import lookup
from flowline.operators.profiling import exact_percentiles
from flowline.operators.ranking import top_k
from flowline.operators.sequences import Sequences
from flowline.workspace import materialize

MONEY_TYPE = "decimal(20,2)"


def dated(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null `order_date`."""
    return orders.where(col("order_date").isNotNull())


def compute_customer_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders per customer and full outer join the totals to the customer table."""
    totals = orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("total_spent"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    known_customers = customers.select(
        "customer_id", "customer_name", lit(True).alias("listed")
    )
    return known_customers.join(totals, "customer_id", "full").select(
        "customer_id",
        col("listed").isNotNull().alias("known"),
        "customer_name",
        zeroifnull("order_count").alias("order_count"),
        zeroifnull("total_spent").cast(MONEY_TYPE).alias("total_spent"),
        "first_order",
        "last_order",
    )


def _compute_monthly_spend(orders: DataFrame) -> DataFrame:
    month = utc_month(col("order_date")).alias("order_month")
    return (
        dated(orders)
        .groupBy(month, "customer_id")
        .agg(F.sum("amount").alias("total_spent"), count("*").alias("order_count"))
    )


def get_top_spenders(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top `k` customers by spend, with their names and revenue share."""
    spend = materialize(_compute_monthly_spend(orders))
    revenue = spend.groupBy("order_month").agg(F.sum("total_spent").alias("revenue"))
    sort_keys = [desc("total_spent"), asc("customer_id")]
    share = try_divide(col("total_spent").cast("double"), col("revenue").cast("double"))
    return (
        top_k(spend, ["order_month"], sort_keys, k, "spend_rank")
        .join(revenue, "order_month", "left")
        .join(customers, "customer_id", "left")
        .select(
            "order_month",
            "spend_rank",
            "customer_id",
            "customer_name",
            col("total_spent").cast(MONEY_TYPE),
            "order_count",
            share.alias("revenue_share"),
        )
    )


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by signup month and months since signup."""
    cohorts = customers.where(col("join_date").isNotNull()).select(
        "customer_id", utc_month(col("join_date")).alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))

    def to_month_index(column: str) -> Column:
        return 12 * year(column) + F.month(column)

    activity = (
        _compute_monthly_spend(orders)
        .join(cohorts, "customer_id")
        .withColumn(
            "month_offset",
            to_month_index("order_month") - to_month_index("cohort_month"),
        )
        .where(col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(
            count("*").alias("active_customers"), F.sum("total_spent").alias("revenue")
        )
    )
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        col("revenue").cast(MONEY_TYPE),
    )


def find_suspicious_orders(
    orders: DataFrame, max_gap_seconds: int = 60, outlier_factor: int = 10
) -> DataFrame:
    """Return orders that are possible duplicate charges or high outliers for their customer.

    A duplicate charge has a new id but the same customer and amount as an order at most
    `max_gap_seconds` earlier; `repeat_of` holds the id of the most recent such order. An order is
    flagged `outsize` if its amount exceeds `outlier_factor` times the customer's median.
    """

    def detect_duplicate_charge(window: WindowSpec) -> dict[str, Column]:
        order_micros = unix_micros("order_date")
        within_gap = (
            order_micros - lag(order_micros).over(window) <= max_gap_seconds * MICROS
        )
        return {"repeat_of": when(within_gap, lag("order_id").over(window))}

    sequences = Sequences.of(
        orders, ["customer_id", "amount"], ["order_date", "order_id"]
    )
    medians = exact_percentiles(
        orders, ["customer_id"], "amount", {"median_amount": 50}
    )
    return (
        lookup(
            sequences.sliding(detect_duplicate_charge, before=1).rows(),
            medians,
            ["customer_id"],
        )
        .withColumn("outsize", col("amount") > outlier_factor * col("median_amount"))
        .where(col("repeat_of").isNotNull() | col("outsize"))
        .select(
            "order_id", "customer_id", "amount", "repeat_of", "median_amount", "outsize"
        )
    )
