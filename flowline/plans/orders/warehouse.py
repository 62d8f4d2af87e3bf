"""Merge, reconciliation and export logic for the warehouse orders table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from flowline.functions.logic import first_matching_label
from flowline.operators.cleaning import conform_to_schema
from flowline.operators.ranking import keep_last
from flowline.plans.orders.deliveries import (
    DELIVERY_ORDER,
    passing_records,
    get_quarantined_records,
    validate_records,
)
from flowline.plans.orders.processing import finalize_orders
from flowline.sources.catalog import SCHEMAS
from flowline.sources.files import write_csv, write_parquet, write_single_csv
from flowline.sources.tables import Table

WAREHOUSE_SCHEMA = SCHEMAS["warehouse_orders"]
# Dataset schema declared by the BI tools.
BI_SCHEMA = (
    "order_id bigint, customer_id bigint, amount double, processed_timestamp timestamp"
)


def merge_orders(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert `updates_df` into `target_df` and label each row with its `merge_action`.

    Both inputs use the warehouse schema, and `updates_df` must have one row per order. The target
    is deduplicated to the latest row per order, and its rows with a null ID are dropped. An update
    that changes neither the customer nor the amount leaves the existing row unchanged.
    """
    current_df = keep_last(
        target_df.where(col("order_id").isNotNull()),
        ["order_id"],
        ["processed_timestamp", "amount", "customer_id"],
    )
    values = struct("customer_id", "amount", "processed_timestamp")
    old, new = col("old"), col("new")
    is_unchanged = old.customer_id.eqNullSafe(new.customer_id) & old.amount.eqNullSafe(
        new.amount
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | is_unchanged, "kept")
        .otherwise("updated")
    )
    return (
        current_df.select("order_id", values.alias("old"))
        .join(updates_df.select("order_id", values.alias("new")), "order_id", "full")
        .withColumn("merge_action", action)
        .withColumn("merged", when(col("merge_action") == "kept", old).otherwise(new))
        .select("order_id", "merged.*", "merge_action")
    )


def merge_deliveries(
    records: DataFrame, warehouse: Table, reports_dir: str, run_time: datetime
) -> DataFrame:
    """Upsert raw text records into `warehouse` and return the merge result for each order.

    Invalid records are quarantined individually under `reports_dir`. The merge is idempotent.
    """
    validated_df = validate_records(records)
    write_parquet(
        get_quarantined_records(validated_df), f"{reports_dir}/dropped_records"
    )
    latest_df = keep_last(passing_records(validated_df), ["order_id"], DELIVERY_ORDER)
    updates_df = conform_to_schema(
        finalize_orders(latest_df, run_time), WAREHOUSE_SCHEMA
    )
    merged_df = write_parquet(
        merge_orders(warehouse.read(), updates_df), f"{reports_dir}/merge_outcome"
    )
    warehouse.replace(merged_df.drop("merge_action"))
    return merged_df


def reconcile(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row per order that differs between the source and the warehouse.

    The `amount_gap` values sum to the difference between the two tables' totals.
    """
    actual_df = target_df.groupBy("order_id").agg(
        count("*").alias("loaded_rows"),
        F.sum("amount").alias("loaded_amount"),
        F.max("customer_id").alias("loaded_customer"),
    )
    expected_df = source_df.select(
        "order_id", "customer_id", "amount", lit(True).alias("in_source")
    )
    same_customer = col("loaded_customer").eqNullSafe(col("customer_id"))
    same_amount = col("loaded_amount").eqNullSafe(col("amount"))
    issue = first_matching_label(
        [
            (col("loaded_rows").isNull(), "missing"),
            (col("in_source").isNull(), "extra"),
            (col("loaded_rows") > 1, "duplicated"),
            (~(same_customer & same_amount), "changed"),
        ]
    )
    amount_diff = zeroifnull("loaded_amount") - zeroifnull("amount")
    return (
        expected_df.join(actual_df, "order_id", "full")
        .select(
            "order_id",
            issue.alias("issue"),
            zeroifnull("loaded_rows").alias("warehouse_rows"),
            amount_diff.cast("decimal(20,2)").alias("amount_gap"),
        )
        .where(col("issue").isNotNull())
    )


def export_for_bi(
    orders: DataFrame, output_dir: str, single_file_path: str | None = None
) -> DataFrame:
    """Overwrite the BI export with all warehouse rows, then read it back and return it."""
    export_df = write_csv(conform_to_schema(orders, BI_SCHEMA), output_dir)
    if single_file_path is not None:
        write_single_csv(export_df, single_file_path)
    return export_df
