"""CLI tests, run in the shared test Spark session."""

from decimal import Decimal

import pytest

from flowline.cli import EXIT_EMPTY, EXIT_REJECTED, build_parser, main
from flowline.sources.jdbc import JdbcTable
from flowline.sources.models import ModelStore
from flowline.streaming.monitoring import QualityMonitor
from flowline.streaming.sql import (
    SENSOR_DOCUMENT_INGEST,
    SENSOR_POINT_INGEST,
    SENSOR_STREAM_INGEST,
)
from tests.support import (
    RUN_EPOCH,
    assert_rows_equal,
    utc_from_epoch,
    create_df,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("spark")

HEADER = "order_id,customer_id,amount,order_date\n"


@pytest.fixture
def topic(awkward_dir):
    return f"{awkward_dir}/sensor_messages.parquet"


@pytest.fixture
def measurements(awkward_dir):
    return len(run_sql(awkward_dir, SENSOR_DOCUMENT_INGEST))


def run(command, *flags, **options):
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([command, *flags, *option_args])


def test_options_are_derived_from_job_signature():
    argv = ["device_model_training", "--data-dir=in", "--seed=7", "--test-share=0.5"]
    options = build_parser().parse_args(argv)
    assert (options.data_dir, options.out_dir, options.seed, options.test_share) == (
        "in",
        None,
        7,
        0.5,
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(["device_model_training"])


def test_result_is_printed_or_saved(spark, sample_dir, tmp_path, capsys):
    assert run("key_uniqueness_report", data_dir=sample_dir) == 0
    assert "warehouse_orders" in capsys.readouterr().out
    main(
        [
            f"--save={tmp_path}/report",
            "key_uniqueness_report",
            f"--data-dir={sample_dir}",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 4


def test_exit_code_reports_empty_and_rejected_input(awkward_dir, empty_dir, caplog):
    assert run("orders_daily_ingest", data_dir=empty_dir) == EXIT_EMPTY
    assert (
        run("sensor_stream_ingest", "--strict", data_dir=awkward_dir) == EXIT_REJECTED
    )
    assert run("raw_file_validation", "--no-enforce", data_dir=awkward_dir) == 0
    assert run("raw_file_validation", data_dir=awkward_dir) == EXIT_REJECTED
    assert "break rule" in caplog.text


def test_orders_are_loaded_over_jdbc_and_exported_for_bi(spark, database, tmp_path):
    source_table = JdbcTable(spark, database, "orders")
    load_options = {
        "source": f"{database}#orders",
        "warehouse": f"{database}#loaded",
        "out_dir": tmp_path,
    }
    source_table.replace(
        create_df(spark, "source_orders", [(1, 2, Decimal("100.50"), None)])
    )
    assert run("load_orders", **load_options, run_time="2025-07-01") == 0
    source_table.replace(
        create_df(spark, "source_orders", [(1, 2, Decimal("0"), None)])
    )
    assert run("load_orders", **load_options) == EXIT_REJECTED
    loaded_df = JdbcTable(spark, database, "loaded").read()
    assert_rows_equal(loaded_df, [(1, 2, Decimal("100.50"), utc_from_epoch(RUN_EPOCH))])

    export_path = tmp_path / "bi.csv"
    run(
        "export_warehouse",
        warehouse=load_options["warehouse"],
        out_dir=tmp_path,
        single_file=export_path,
    )
    assert export_path.read_text().splitlines() == [
        "order_id,customer_id,amount,processed_timestamp",
        "1,2,100.5,2025-07-01T00:00:00.000000Z",
    ]
    run(
        "snapshot_source",
        source=load_options["source"],
        table="source_orders",
        out_dir=tmp_path,
    )
    assert spark.read.json(f"{tmp_path}/source_orders/*").count() == 1


def test_order_files_are_validated_and_transformed(tmp_path, caplog):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(f"{HEADER}1,7,5,\n1,7,6,\n")
    assert run("validate_order_files", files=input_dir, out_dir=tmp_path / "out") == 0
    (input_dir / "b.csv").write_text(f"{HEADER}1,7,0,\n")
    assert (
        run("validate_order_files", files=input_dir, out_dir=tmp_path / "out")
        == EXIT_REJECTED
    )
    assert "b.csv: 1 row(s) break rule amount_range" in caplog.text

    output_path = tmp_path / "orders.csv"
    run(
        "transform_order_files",
        files=input_dir,
        out_dir=tmp_path / "out",
        single_file=output_path,
    )
    [_, order] = output_path.read_text().splitlines()
    assert order.startswith("1,7,6.0,,")


def test_topic_ingest_to_jdbc_table_is_idempotent(
    spark, awkward_dir, topic, database, tmp_path
):
    for _ in range(2):
        run(
            "ingest_topic",
            topic=topic,
            out_dir=tmp_path,
            anomaly_table=f"{database}#anomalies",
        )
    expected_sql = f"SELECT * EXCLUDE sink FROM ({SENSOR_STREAM_INGEST}) WHERE sink = 'anomaly_table'"
    anomalies_df = JdbcTable(spark, database, "anomalies").read().drop("batch_key")
    assert_rows_equal(anomalies_df, run_sql(awkward_dir, expected_sql))


def test_republish_is_idempotent_per_replay_name(spark, awkward_dir, tmp_path):
    source = f"{awkward_dir}/sensor_readings.parquet"
    for name in ("first", "first", "second"):
        run("republish_readings", source=source, topic=tmp_path, replay_name=name)
    assert (
        spark.read.text(str(tmp_path)).count() == 2 * spark.read.parquet(source).count()
    )


def test_documents_are_ingested_from_topic_and_archived(
    spark, topic, measurements, tmp_path
):
    run("collect_documents", topic=topic, out_dir=tmp_path / "documents")
    run(
        "archive_collection",
        path=tmp_path / "documents/rows",
        out_dir=tmp_path / "archive",
    )
    assert spark.read.csv(f"{tmp_path}/archive/*", header=True).count() == measurements


def test_points_are_ingested_from_topic_and_exported(
    spark, awkward_dir, topic, tmp_path
):
    run("collect_points", topic=topic, out_dir=tmp_path / "points")
    run(
        "export_points",
        points_dir=tmp_path / "points",
        out_dir=tmp_path,
        run_time="2025-07-01",
    )
    last_day_sql = f"FROM ({SENSOR_POINT_INGEST}) WHERE point_time::DATE = '2025-06-30'"
    export_df = spark.read.csv(
        f"{tmp_path}/iot_data/iot_data_20250701_000000", header=True
    )
    assert export_df.where("reading_value IS NOT NULL").count() == len(
        run_sql(awkward_dir, last_day_sql)
    )


def test_features_from_topic_are_used_for_enrichment_and_training(
    spark, awkward_dir, topic, measurements, tmp_path
):
    features_dir = tmp_path / "features"
    labels_path = f"{awkward_dir}/device_labels.parquet"
    cached_dir = f"{tmp_path}/cached"
    hourly_dir = f"{tmp_path}/hourly"
    run("keep_features", topic=topic, out_dir=features_dir)
    run(
        "enrich_topic",
        topic=topic,
        features_dir=features_dir,
        publish_to=cached_dir,
        out_dir=tmp_path,
    )
    run(
        "keep_features_and_enrich",
        topic=topic,
        publish_to=hourly_dir,
        out_dir=tmp_path / "both",
    )
    run(
        "train_on_features",
        features_dir=features_dir,
        labels=labels_path,
        out_dir=tmp_path / "regression",
    )
    assert (
        spark.read.json(cached_dir).where("avg_reading IS NOT NULL").count()
        == measurements
    )
    assert spark.read.json(hourly_dir).count() == measurements
    assert ModelStore(spark, f"{tmp_path}/regression").load() is not None


def test_monitor_error_count_matches_dead_letter_count(spark, topic, tmp_path):
    run("collect_dead_letters", topic=topic, out_dir=tmp_path / "dead")
    run("monitor_topic", topic=topic, out_dir=tmp_path / "monitor")
    counters_df = QualityMonitor(spark, f"{tmp_path}/monitor").result()
    error_count = counters_df.selectExpr("sum(incomplete + out_of_range)").first()[0]
    assert spark.read.parquet(f"{tmp_path}/dead/rows").count() == error_count
