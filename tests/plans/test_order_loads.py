"""Tests for the outputs, validation and idempotency of the order load jobs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from flowline.errors import EmptyInputError, ValidationError
from flowline.plans.orders import jobs
from flowline.plans.orders.daily_load import run_daily_load
from flowline.plans.orders.deliveries import land_deliveries, read_deliveries
from flowline.plans.orders.processing import OrderZones
from flowline.plans.orders.warehouse import WAREHOUSE_SCHEMA
from flowline.sources.files import read_csv
from flowline.sources.tables import VersionedTable
from tests.support import (
    RUN_EPOCH,
    assert_rows_equal,
    utc_from_epoch,
    create_df,
    to_sorted_rows,
    write_tables,
)

NOW = utc_from_epoch(RUN_EPOCH)
OLD_ORDER = (99, 9, Decimal("9.00"), utc_from_epoch(0))
SOURCE_ORDERS = [
    (1, 1, Decimal("100.50"), utc_from_epoch(RUN_EPOCH - 10)),
    (2, 1, Decimal("250.00"), None),
    (3, 2, Decimal("75.25"), utc_from_epoch(RUN_EPOCH - 5)),
]
RAW_ORDERS = [
    ("a.csv", 1, "1", "7", "10.005", ""),
    ("a.csv", 2, "2", "7", "n/a", " today\n"),
    ("b.csv", 1, "01", "8", "20", None),
    ("c.csv", 1, "2", "0", "30", None),
    ("c.csv", 2, "3", "9", "40", None),
]


def get_warehouse_table(spark, base_dir):
    return VersionedTable(spark, f"{base_dir}/warehouse/orders", WAREHOUSE_SCHEMA)


@pytest.fixture
def warehouse(spark, tmp_path):
    table = get_warehouse_table(spark, tmp_path)
    table.replace(create_df(spark, "warehouse_orders", [OLD_ORDER]))
    return table


def test_daily_load_writes_all_zones_and_is_idempotent(spark, tmp_path, warehouse):
    zones = OrderZones.under(str(tmp_path), "orders")
    for _ in range(2):
        run_daily_load(
            create_df(spark, "source_orders", SOURCE_ORDERS), zones, warehouse, NOW
        )
    assert_rows_equal(warehouse.read(), [(*order[:3], NOW) for order in SOURCE_ORDERS])
    assert (
        read_csv(spark, zones.raw).count()
        == read_csv(spark, zones.processed).count()
        == 3
    )
    totals_df = spark.read.parquet(f"{zones.reports}/customer_totals")
    assert_rows_equal(totals_df, [(1, 350.5, 2), (2, 75.25, 1)])
    assert_rows_equal(spark.read.parquet(f"{zones.reports}/row_counts"), [(3, 3)])


@pytest.mark.parametrize(
    ("orders", "error", "reason", "landed"),
    [
        ([], EmptyInputError, "no rows", False),
        (
            [*SOURCE_ORDERS, (4, 1, Decimal(0), None)],
            ValidationError,
            "amount_range",
            False,
        ),
        (
            [*SOURCE_ORDERS, (4, 0, Decimal(1), None)],
            ValidationError,
            "customer_id_range",
            True,
        ),
    ],
)
def test_rejected_batch_leaves_warehouse_unchanged(
    spark, tmp_path, warehouse, orders, error, reason, landed
):
    source_df = create_df(spark, "source_orders", orders)
    with pytest.raises(error, match=reason):
        run_daily_load(
            source_df, OrderZones.under(str(tmp_path), "orders"), warehouse, NOW
        )
    assert_rows_equal(warehouse.read(), [OLD_ORDER])
    assert (tmp_path / "raw").exists() == landed


def test_read_deliveries_returns_raw_strings_with_record_numbers(spark, tmp_path):
    header = "order_id,customer_id,amount,order_date\n"
    (tmp_path / "north + east.csv").write_text(
        f'{header}9, 7 ,,"two\nlines"\n1,7,2.5,x\n'
    )
    (tmp_path / "south.csv").write_text(f"{header}5,6,7,8\n")
    assert_rows_equal(
        read_deliveries(spark, str(tmp_path)),
        [
            ("north + east.csv", 1, "9", " 7 ", None, "two\nlines"),
            ("north + east.csv", 2, "1", "7", "2.5", "x"),
            ("south.csv", 1, "5", "6", "7", "8"),
        ],
    )


def test_read_deliveries_uses_per_file_header_and_line_endings(spark, tmp_path):
    lines = [
        "customer_id,order_id,amount,order_date",
        '1,2,"a\r\nb","ends in CR\r"',
        ",,,",
        "",
        '#1,"""",back\\slash,""',
        "customer_id,order_id,amount,order_date",
    ]
    (tmp_path / "x.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode("utf-8-sig")
    )
    assert_rows_equal(
        read_deliveries(spark, str(tmp_path)).drop("file_name"),
        [
            (1, "2", "1", "a\r\nb", "ends in CR\r"),
            (2, None, None, None, None),
            (3, '"', "#1", "back\\slash", None),
            (4, "order_id", "customer_id", "amount", "order_date"),
        ],
    )


def test_read_deliveries_raises_on_missing_header_column(spark, tmp_path):
    (tmp_path / "other.csv").write_text("client,order_id,amount,order_date\n1,2,3,4\n")
    with pytest.raises(
        PySparkException, match="other.csv: the header lacks customer_id"
    ):
        read_deliveries(spark, str(tmp_path)).collect()


def test_landing_empty_input_raises_and_preserves_raw_table(spark, tmp_path):
    input_path = tmp_path / "orders.csv"
    table_path = str(tmp_path / "raw")
    input_path.write_text("order_id,customer_id,amount,order_date\n1,2,3,4\n")
    land_deliveries(spark, str(input_path), table_path)
    input_path.write_text("order_id,customer_id,amount,order_date\n")
    with pytest.raises(EmptyInputError):
        land_deliveries(spark, str(input_path), table_path)
    assert spark.read.parquet(table_path).count() == 1


def test_daily_load_reads_source_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda order_id: read_count.add(1) or order_id, "bigint"
    ).asNondeterministic()
    source_df = create_df(spark, "source_orders", [(1, 7, Decimal("2.50"), None)])
    zones = OrderZones.under(str(tmp_path), "orders")
    table = VersionedTable(spark, str(tmp_path / "warehouse"), WAREHOUSE_SCHEMA)
    run_daily_load(
        source_df.withColumn("order_id", counting_udf("order_id")), zones, table, NOW
    )
    assert (read_count.value, table.read().count()) == (1, 1)


def test_batch_transform_reports_rejected_files_totals_and_counts(
    spark, tmp_path, caplog
):
    data_dir = write_tables(tmp_path / "in", raw_orders=RAW_ORDERS)
    output_dir = str(tmp_path / "out")
    orders_df = jobs.orders_batch_transform(
        spark, data_dir, output_dir, single_file=f"{output_dir}/orders.csv"
    )
    assert_rows_equal(
        orders_df, [(1, 8, 20.0, None, NOW), (2, 7, 0.0, " today\n", NOW)]
    )
    assert "1 file(s) were rejected" in caplog.text
    zones = OrderZones.under(output_dir, "deliveries")
    assert_rows_equal(
        read_csv(spark, f"{output_dir}/orders.csv"), read_csv(spark, zones.processed)
    )
    assert_rows_equal(
        spark.read.parquet(f"{zones.reports}/file_verdicts"),
        [("a.csv", 2, None), ("b.csv", 1, None), ("c.csv", 2, "customer_id_range")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{zones.reports}/row_counts"),
        [("a.csv", 2, 0, 1, 1, 1), ("b.csv", 1, 0, 0, 1, 0), ("c.csv", 2, 2, 0, 0, 0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{zones.reports}/customer_totals"),
        [(7, 0.0, 1), (8, 20.0, 1)],
    )


def test_quarantine_preserves_raw_values_and_passes_valid_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", raw_orders=RAW_ORDERS)
    output_dir = str(tmp_path / "out")
    jobs.orders_row_quarantine(spark, data_dir, output_dir)
    assert spark.read.parquet(f"{output_dir}/processed/passing_records").count() == 4
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/orders")
    assert_rows_equal(quarantine_df, [(*RAW_ORDERS[3], "customer_id_range")])


def test_warehouse_merge_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", raw_orders=RAW_ORDERS, warehouse_orders=[OLD_ORDER]
    )
    output_dir = str(tmp_path / "out")
    jobs.warehouse_merge(spark, data_dir, output_dir)
    stored_rows = to_sorted_rows(get_warehouse_table(spark, output_dir).read())
    rerun_df = jobs.warehouse_merge(
        spark, data_dir, output_dir, run_time=utc_from_epoch(RUN_EPOCH + 60)
    )
    assert [order[0] for order in stored_rows] == [1, 2, 3, 99]
    assert_rows_equal(rerun_df, [(*order, "kept") for order in stored_rows])
    assert_rows_equal(get_warehouse_table(spark, output_dir).read(), stored_rows)
    assert spark.read.parquet(f"{output_dir}/reports/dropped_records").count() == 1


def test_snapshot_reports_and_retains_invalid_orders_and_preserves_history(
    spark, tmp_path
):
    orders = [*SOURCE_ORDERS, (4, 1, Decimal(0), None)]
    data_dir = write_tables(tmp_path / "in", source_orders=orders)
    output_dir = str(tmp_path / "out")
    for run_time in (NOW, utc_from_epoch(RUN_EPOCH + 1)):
        jobs.source_table_snapshot(
            spark, data_dir, output_dir, table="source_orders", run_time=run_time
        )
    for timestamp in ("20250701000000", "20250701000001"):
        assert (
            spark.read.text(f"{output_dir}/raw/source_orders/{timestamp}").count() == 4
        )
    report_df = spark.read.parquet(
        f"{output_dir}/raw/validation/source_orders/20250701000000"
    )
    assert_rows_equal(
        report_df.where("NOT passed").select("rule_name"), [("amount_range",)]
    )
    with pytest.raises(ValueError, match="unknown source table"):
        jobs.source_table_snapshot(
            spark, data_dir, output_dir, table="../warehouse_orders"
        )


def test_incremental_run_reuses_stored_daily_summaries(spark, tmp_path):
    def make_order(order_id, customer_id, day_offset):
        return (
            order_id,
            customer_id,
            Decimal(1),
            utc_from_epoch(RUN_EPOCH + day_offset * 86_400),
        )

    output_dir = str(tmp_path / "out")
    old_dir = write_tables(
        tmp_path / "old", source_orders=[make_order(1, 1, -8), make_order(2, 2, -1)]
    )
    new_dir = write_tables(
        tmp_path / "new", source_orders=[make_order(3, 2, 0), make_order(4, 3, 0)]
    )
    jobs.approx_rolling_customers(spark, old_dir, output_dir)
    result_df = jobs.approx_rolling_customers(
        spark, new_dir, output_dir, since=date(2025, 7, 1)
    )
    assert to_sorted_rows(result_df)[-1] == (date(2025, 7, 1), 2, 2, 3, 3)
