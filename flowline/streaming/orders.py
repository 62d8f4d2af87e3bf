"""Customer totals, updated incrementally as order files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from flowline.functions.numbers import EXACT_DECIMAL
from flowline.operators.quality import passes_all_rules
from flowline.operators.ranking import keep_last
from flowline.plans.orders.deliveries import DELIVERY_ORDER
from flowline.plans.orders.processing import cast_order_columns
from flowline.plans.orders.rules import BATCH_SUITE, MAX_AMOUNT
from flowline.sources.tables import MergeTable, UpsertTable
from flowline.streaming.base import StreamJob
from flowline.workspace import cached

_TOTALS_KEY = ("customer_id", "outsize_amount")


def _entries(orders: DataFrame, sign: int) -> DataFrame:
    """Return deltas that add `orders` to the totals, or retract them if `sign` is -1.

    Retractions must cancel exactly, which floating-point sums do not guarantee, so amounts are
    cast to decimals. Amounts above `MAX_AMOUNT` are counted per distinct value instead of summed.
    """
    amount = coalesce("amount", lit(0.0))
    exceeds_max = amount > MAX_AMOUNT
    return orders.select(
        "customer_id",
        when(exceeds_max, amount).alias("outsize_amount"),
        when(exceeds_max, 0.0)
        .otherwise(amount * sign)
        .cast(EXACT_DECIMAL)
        .alias("spent"),
        lit(sign).alias("order_count"),
    )


def _sum_deltas(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy(*_TOTALS_KEY).agg(
        F.sum("spent").alias("spent"), F.sum("order_count").alias("order_count")
    )
    return totals.where((col("order_count") != 0) | (col("spent") != 0))


class LiveCustomerTotals(StreamJob):
    """Maintain each order's latest valid record, and totals that count an updated order once.

    Each batch applies only its deltas to the totals, so its cost does not depend on how many
    orders a customer already has.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.orders = UpsertTable(
            spark,
            f"{folder}/orders",
            "order_id bigint, customer_id bigint, amount double, file_name string, line_no bigint",
            ["order_id"],
            sort_column="order_id",
        )
        self.ledger = MergeTable(
            spark,
            f"{folder}/totals",
            f"customer_id bigint, outsize_amount double, spent {EXACT_DECIMAL}, order_count bigint",
            _TOTALS_KEY,
            _sum_deltas,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            cast_order_columns(source)
            .where(passes_all_rules(BATCH_SUITE))
            .drop("order_date")
        )

    def process(self, batch: DataFrame, batch_key: str) -> None:
        with cached(batch):
            existing = self.orders.read(among=batch.select("order_id"))
            latest = keep_last(
                existing.unionByName(batch), ["order_id"], DELIVERY_ORDER
            )
            with cached(latest):
                # Write the deltas first: a retry can only recompute them from pre-upsert orders.
                self.ledger.append(
                    _entries(latest, 1).union(_entries(existing, -1)), batch_key
                )
                self.orders.upsert(latest, batch_key)

    def result(self) -> DataFrame:
        outlier_total = coalesce(col("outsize_amount") * col("order_count"), lit(0.0))
        return (
            self.ledger.read()
            .groupBy("customer_id")
            .agg(
                F.sum(col("spent").cast("double") + outlier_total).alias("total_spent"),
                F.sum("order_count").alias("order_count"),
            )
        )
