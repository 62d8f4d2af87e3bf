"""Job entry points that run the order pipelines on the input tables."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowline.errors import DataError
from flowline.functions.times import DEFAULT_RUN_TIME, as_utc
from flowline.operators.profiling import check_key_uniqueness, profile_text
from flowline.operators.quality import validate
from flowline.operators.unions import union_all
from flowline.plans.orders import daily_load, deliveries, reports, trends, warehouse
from flowline.plans.orders.processing import (
    ORDER_COLUMNS,
    OrderZones,
    compute_customer_totals,
    cast_order_columns,
)
from flowline.plans.orders.rules import STORED_ORDER_SUITE
from flowline.sources.catalog import load
from flowline.sources.files import write_csv, write_parquet
from flowline.sources.snapshots import format_snapshot_name
from flowline.sources.tables import UpsertTable, VersionedTable
from flowline.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

# The expected unique key of each table.
SOURCE_KEYS = {"source_orders": "order_id", "shop_customers": "customer_id"}
STAGE_KEYS = {
    "sensor_readings": "event_id",
    "source_orders": "order_id",
    "raw_orders": "order_id",
    "warehouse_orders": "order_id",
}


def _open_warehouse_copy(
    spark: SparkSession, data_dir: str, out_dir: str
) -> VersionedTable:
    """Open the warehouse table under `out_dir`, seeding it from the read-only input if new."""
    table = VersionedTable(
        spark, f"{out_dir}/warehouse/orders", warehouse.WAREHOUSE_SCHEMA
    )
    if table.version() == 0:
        table.replace(load(spark, data_dir, "warehouse_orders"))
    return table


def _load_typed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_order_columns(load(spark, data_dir, "raw_orders"))


def orders_daily_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    enforce: bool = False,
) -> DataFrame:
    """Refresh the warehouse from the source order table, and return the loaded rows.

    A rejected or empty batch loads no rows and leaves the warehouse unchanged. The error is
    logged, or raised if `enforce` is set.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = _open_warehouse_copy(spark, data_dir, out_dir)
    source = load(spark, data_dir, "source_orders")
    try:
        daily_load.run_daily_load(
            source, OrderZones.under(out_dir, "orders"), table, run_time
        )
    except DataError as error:
        if enforce:
            raise
        log.error("The warehouse keeps its content: %s", error)
        return table.read().limit(0)
    return table.read()


def orders_batch_transform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    single_file: str | None = None,
) -> DataFrame:
    """Land the delivered records as raw CSV and transform them into clean, timestamped orders."""
    zones = OrderZones.under(resolve_output_dir(spark, out_dir), "deliveries")
    raw_df = write_csv(load(spark, data_dir, "raw_orders"), zones.raw)
    return deliveries.transform_deliveries(raw_df, zones, run_time, single_file)


def raw_file_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    enforce: bool = False,
) -> DataFrame:
    """Report validation results per file and rule, raising on a failure if `enforce` is set."""
    reports_dir = f"{resolve_output_dir(spark, out_dir)}/reports"
    return deliveries.validate_files(
        _load_typed_deliveries(spark, data_dir), reports_dir, enforce
    )


def source_table_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Snapshot one source table, or all of them, as JSON and return the snapshots' rows."""
    root = f"{resolve_output_dir(spark, out_dir)}/raw"

    def take_snapshot(name: str) -> DataFrame:
        df = daily_load.snapshot_table(
            lambda n: load(spark, data_dir, n), name, root, run_time
        )
        return df.select(
            lit(format_snapshot_name(name, run_time)).alias("snapshot"),
            col(SOURCE_KEYS[name]).alias("record_id"),
            "*",
        ).drop("order_id")

    return union_all(map(take_snapshot, SOURCE_KEYS if table is None else [table]))


def bi_orders_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    single_file: str | None = None,
) -> DataFrame:
    """Export the whole warehouse table as CSV for BI tools."""
    export_dir = f"{resolve_output_dir(spark, out_dir)}/exports/bi_orders"
    return warehouse.export_for_bi(
        load(spark, data_dir, "warehouse_orders"), export_dir, single_file
    )


def customer_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate spend and order count per customer over the accepted, deduplicated deliveries."""
    typed_df = _load_typed_deliveries(spark, data_dir).drop("order_date")
    file_results = materialize(deliveries.file_verdicts(typed_df))
    totals = compute_customer_totals(
        deliveries.get_accepted_orders(typed_df, file_results)
    )
    return write_parquet(
        totals, f"{resolve_output_dir(spark, out_dir)}/reports/customer_totals"
    )


def orders_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate and retained records in each delivered file."""
    typed_df = _load_typed_deliveries(spark, data_dir).drop("order_date")
    file_results = materialize(deliveries.file_verdicts(typed_df))
    return deliveries.audit_files(
        file_results, deliveries.get_accepted_orders(typed_df, file_results)
    )


def orders_row_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid records individually, so that the rest of their file can load."""
    out_dir = resolve_output_dir(spark, out_dir)
    paths = f"{out_dir}/processed/passing_records", f"{out_dir}/quarantine/orders"
    return deliveries.quarantine_invalid_records(
        load(spark, data_dir, "raw_orders"), *paths
    )


def orders_conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate orders, flagging those where deduplication would drop a conflicting value."""
    return deliveries.find_duplicate_orders(_load_typed_deliveries(spark, data_dir))


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's version history, to help explain changes in totals."""
    return deliveries.build_order_versions(_load_typed_deliveries(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types and flag drift from the order schema."""
    return deliveries.detect_schema_drift(load(spark, data_dir, "raw_orders"))


def raw_orders_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string columns, as a basis for writing validation rules."""
    return profile_text(load(spark, data_dir, "raw_orders"), ORDER_COLUMNS)


def key_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that event ids and order ids are unique at each stage where they should be."""
    return union_all(
        check_key_uniqueness(load(spark, data_dir, table), key).select(
            lit(table).alias("table_name"), lit(key).alias("key_name"), "*"
        )
        for table, key in STAGE_KEYS.items()
    )


def warehouse_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the delivered orders into the warehouse, in place of a full refresh."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = _open_warehouse_copy(spark, data_dir, out_dir)
    records = load(spark, data_dir, "raw_orders")
    return warehouse.merge_deliveries(records, table, f"{out_dir}/reports", run_time)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that are missing, extra, duplicated or changed in the warehouse."""
    source = load(spark, data_dir, "source_orders")
    return warehouse.reconcile(source, load(spark, data_dir, "warehouse_orders"))


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse, which has no constraints, for valid, complete and unique orders."""
    report = validate(load(spark, data_dir, "warehouse_orders"), STORED_ORDER_SUITE)
    return report.drop("row_count", "first_failure")


def customer_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend per customer, including customers without orders and unknown buyers."""
    orders = load(spark, data_dir, "source_orders")
    return reports.compute_customer_spend(
        orders, load(spark, data_dir, "shop_customers")
    )


def top_customers_monthly(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Rank each month's top `k` customers by spend."""
    orders = load(spark, data_dir, "source_orders")
    return reports.get_top_spenders(orders, load(spark, data_dir, "shop_customers"), k)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each signup cohort."""
    orders = load(spark, data_dir, "source_orders")
    return reports.compute_cohort_retention(
        orders, load(spark, data_dir, "shop_customers")
    )


def suspicious_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with possible duplicate charges or unusually high amounts."""
    return reports.find_suspicious_orders(load(spark, data_dir, "source_orders"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, buyers and revenue for dashboards, filling in missing dates."""
    return trends.compute_daily_revenue(load(spark, data_dir, "source_orders"))


def approx_rolling_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Estimate rolling 7-day, 30-day and cumulative distinct buyers from stored daily summaries.

    With `since`, only orders from that day on are read; older summaries come from earlier runs.
    """
    orders = load(spark, data_dir, "source_orders")
    if since is not None:
        orders = orders.where(
            col("order_date") >= datetime.combine(since, time(), timezone.utc)
        )
    summaries_dir = f"{resolve_output_dir(spark, out_dir)}/reports/daily_summaries"
    summaries = UpsertTable(
        spark, summaries_dir, trends.DAILY_SUMMARY_SCHEMA, ["order_day"]
    )
    summaries.upsert(trends.daily_summaries(orders))
    return trends.estimate_rolling_buyers(summaries.read())


def order_demand_forecast(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Forecast two weeks of daily order counts from the historical trend and weekly seasonality."""
    return trends.forecast_orders(
        load(spark, data_dir, "source_orders"), as_utc(run_time).date()
    )
