"""Daily full load of shop orders into the warehouse, and source table snapshots."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from flowline.errors import EmptyInputError, ValidationError
from flowline.operators.cleaning import conform_to_schema
from flowline.operators.quality import Rule, validate
from flowline.operators.ranking import keep_last
from flowline.plans.orders.processing import (
    ORDER_COLUMNS,
    OrderZones,
    finalize_orders,
    compute_customer_totals,
    cast_order_columns,
)
from flowline.plans.orders.rules import BATCH_SUITE, EXTRACT_SUITE, RAW_FILE_SUITE
from flowline.plans.orders.warehouse import WAREHOUSE_SCHEMA
from flowline.session import run_concurrently
from flowline.sources.files import write_csv, write_parquet
from flowline.sources.snapshots import format_snapshot_name, write_snapshot
from flowline.sources.tables import Table
from flowline.workspace import cached, materialize, short_lived_scratch

# Tables that can be snapshotted, mapped to their validation suites.
SNAPSHOT_SUITES = {"source_orders": RAW_FILE_SUITE, "shop_customers": ()}


def run_daily_load(
    source: DataFrame, zones: OrderZones, warehouse: Table, run_time: datetime
) -> None:
    """Validate `source`, land it as raw CSV, clean it and overwrite the warehouse table.

    The source is read once, so the landed data matches the validated data. An empty or invalid
    batch raises a `DataError` after the validation report is written. The load is idempotent and
    safe to retry after any failure: only the last step modifies the warehouse, and every earlier
    step overwrites its own output.
    """
    with short_lived_scratch(source.sparkSession):
        extract = materialize(source.select(*ORDER_COLUMNS))
        _validate_stage(extract, EXTRACT_SUITE, "extract", zones)
        typed_orders = cast_order_columns(
            write_csv(extract, zones.raw, read_as_text=True)
        )
    initial_count = lit(
        _validate_stage(typed_orders, BATCH_SUITE, "batch", zones)
    ).cast("bigint")
    # `order_id` is the source's primary key, so map-side deduplication would not shrink the shuffle.
    deduplicated = keep_last(
        typed_orders.repartition("order_id"), ["order_id"], ["order_date"]
    )
    with cached(finalize_orders(deduplicated, run_time)) as orders:
        counts = orders.agg(
            initial_count.alias("initial_count"), count("*").alias("final_count")
        )
        run_concurrently(
            partial(write_csv, orders, zones.processed),
            partial(
                write_parquet,
                compute_customer_totals(orders),
                f"{zones.reports}/customer_totals",
            ),
            partial(write_parquet, counts, f"{zones.reports}/row_counts"),
        )
        warehouse.replace(conform_to_schema(orders, WAREHOUSE_SCHEMA))


def _validate_stage(
    orders: DataFrame, suite: tuple[Rule, ...], stage: str, zones: OrderZones
) -> int:
    """Write a stage's validation report and return its row count; raise if empty or invalid."""
    report = write_parquet(
        validate(orders, suite), f"{zones.reports}/{stage}_validation"
    )
    rule_results = report.collect()
    if rule_results[0].row_count == 0:
        raise EmptyInputError(f"order {stage}: no rows")
    for result in rule_results:
        if result.first_failure:
            raise ValidationError(
                f"order {stage}", result.rule_name, result.failed_rows
            )
    return rule_results[0].row_count


def snapshot_table(
    read_table: Callable[[str], DataFrame], table: str, root: str, run_time: datetime
) -> DataFrame:
    """Write a full source table to a timestamped JSON snapshot and return the reloaded data.

    Validation failures are reported under `<root>/validation` but do not block the snapshot,
    which is meant to capture the source as is.
    """
    if table not in SNAPSHOT_SUITES:
        raise ValueError(
            f"unknown source table {table!r}; choose from {sorted(SNAPSHOT_SUITES)}"
        )
    snapshot = write_snapshot(read_table(table), root, table, run_time)
    if suite := SNAPSHOT_SUITES[table]:
        report = validate(snapshot, suite)
        write_parquet(
            report, f"{root}/validation/{format_snapshot_name(table, run_time)}"
        )
    return snapshot
