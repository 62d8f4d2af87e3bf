"""Transformations and storage paths shared by all order loads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from flowline.operators.cleaning import cast_columns, fill_defaults, with_run_time
from flowline.operators.sums import stable_sums

ORDER_COLUMNS = ("order_id", "customer_id", "amount", "order_date")
ORDER_TYPES = {"order_id": "bigint", "customer_id": "bigint", "amount": "double"}


@dataclass(frozen=True)
class OrderZones:
    """Storage paths for a load's raw data, processed orders and reports."""

    raw: str
    processed: str
    reports: str

    @classmethod
    def under(cls, root: str, feed: str) -> OrderZones:
        """Build the standard paths for `feed` under `root`, which multiple feeds can share."""
        return cls(
            f"{root}/raw/{feed}", f"{root}/processed/{feed}", f"{root}/reports/{feed}"
        )


def cast_order_columns(records: DataFrame) -> DataFrame:
    """Cast the ids and amount to numeric types. `order_date` stays a string, or null if empty."""
    order_date = nullif(col("order_date"), lit(""))
    return cast_columns(records, ORDER_TYPES).withColumn("order_date", order_date)


def finalize_orders(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Fill null amounts with 0 and add the processing timestamp.

    Must run after validation, which accepts a null amount but rejects zero.
    """
    return with_run_time(
        fill_defaults(orders.select(*ORDER_COLUMNS), {"amount": 0.0}), run_time
    )


def compute_customer_totals(orders: DataFrame) -> DataFrame:
    """Compute `total_spent` and `order_count` per customer; null customer ids form one group."""
    totals = stable_sums(orders, ["customer_id"], col("amount").cast("double"))
    return totals.toDF("customer_id", "total_spent", "order_count")
