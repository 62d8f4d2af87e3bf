"""Tests for the outputs and rerun behaviour of the sensor, series, lag and lineage jobs."""

import json
import math
from datetime import timedelta

import pytest

from flowline.operators.quality import Unique
from flowline.plans.consumers.offsets import assemble_polls
from flowline.plans.features.history import (
    build_feature_history,
    compute_latest_features,
)
from flowline.plans.series.points import pivot_fields, filter_recent_points
from flowline.registry import JOBS
from flowline.sources.catalog import load
from tests.support import (
    RUN_EPOCH,
    assert_rows_equal,
    utc_from_epoch,
    create_df,
    get_physical_plan,
    to_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        "anomaly_backfill",
        "bi_orders_export",
        "lineage_registration",
        "points_compaction",
        "reading_archive_compaction",
        "reading_republish",
        "sensor_document_archive",
        "series_downsample",
        "series_recent_export",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = to_sorted_rows(JOBS[job](spark, awkward_dir, str(tmp_path)))
    assert first_run_rows
    assert_rows_equal(JOBS[job](spark, awkward_dir, str(tmp_path)), first_run_rows)


def test_anomaly_backfill_with_higher_threshold_clears_stale_partition(spark, tmp_path):
    readings = [
        ("a", 1, 1, 75.0, utc_from_epoch(0)),
        ("b", 1, 1, 95.0, utc_from_epoch(86_400)),
    ]
    data_dir = write_tables(tmp_path / "in", sensor_readings=readings)
    output_dir = str(tmp_path / "out")
    assert JOBS["anomaly_backfill"](spark, data_dir, output_dir).count() == 2
    rerun_df = JOBS["anomaly_backfill"](spark, data_dir, output_dir, threshold=90.0)
    assert_rows_equal(rerun_df.select("event_id"), [("b",)])


def test_nan_reading_is_not_pruned_by_file_statistics(spark, tmp_path):
    readings = [
        ("a", 1, 1, 10.0, utc_from_epoch(0)),
        ("b", 1, 1, math.nan, utc_from_epoch(0)),
    ]
    data_dir = write_tables(tmp_path, sensor_readings=readings)
    assert_rows_equal(
        JOBS["anomaly_backfill"](spark, data_dir).select("event_id"), [("b",)]
    )


def test_archive_compaction_writes_one_file_per_small_partition(
    spark, sample_dir, tmp_path
):
    manifest_df = JOBS["reading_archive_compaction"](spark, sample_dir, str(tmp_path))
    files = list(tmp_path.glob("archives/readings/arrival_day=*/*.parquet"))
    assert len(files) == manifest_df.count()


def test_republished_readings_round_trip_as_strict_json(spark, awkward_dir):
    def reject_non_finite(token):
        raise AssertionError(f"{token} is not JSON")

    expected = [
        (*row[:3], row[3] if row[3] is not None and math.isfinite(row[3]) else None)
        for row in to_sorted_rows(load(spark, awkward_dir, "sensor_readings"))
    ]
    published_rows = to_sorted_rows(JOBS["reading_republish"](spark, awkward_dir))
    messages = [
        json.loads(row[0], parse_constant=reject_non_finite) for row in published_rows
    ]
    assert {tuple(message) for message in messages} == {
        ("event_id", "timestamp", "device_id", "reading_value")
    }
    assert_rows_equal([tuple(message.values()) for message in messages], expected)
    assert_rows_equal([row[1:] for row in published_rows], expected)


def test_quality_report_accepts_custom_rules(spark, awkward_dir):
    report_df = JOBS["sensor_quality_report"](spark, awkward_dir, [Unique("event_id")])
    assert_rows_equal(
        report_df.select("rule_name", "passed"), [("event_id_unique", False)]
    )


def test_series_export_is_timestamped_and_skipped_when_empty(
    spark, awkward_dir, tmp_path
):
    JOBS["series_recent_export"](
        spark, awkward_dir, str(tmp_path), measurement="unknown"
    )
    assert not list(tmp_path.iterdir())
    JOBS["series_recent_export"](spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "iot_data" / "iot_data_20250701_000000").is_dir()


def test_export_time_filter_is_pushed_down_and_pivot_shuffles_once(spark, sample_dir):
    points_df = load(spark, sample_dir, "sensor_points")
    recent_df = filter_recent_points(
        points_df, "sensor_readings", utc_from_epoch(RUN_EPOCH), timedelta(hours=24)
    )
    plan = get_physical_plan(pivot_fields(recent_df))
    assert "GreaterThanOrEqual(point_time" in plan
    assert plan.count("Exchange") == 1


def test_features_are_smoothed_and_start_at_zero(spark):
    values = {1: [40.0, 60.0, 20.0], 2: [-4.0, -8.0]}
    readings_df = create_df(
        spark,
        "sensor_readings",
        [
            ("e", t, device, x, utc_from_epoch(0))
            for device in values
            for t, x in enumerate(values[device])
        ],
    )
    assert_rows_equal(
        compute_latest_features(readings_df),
        [(1, 30.0, 60.0, 2, 3), (2, -5.0, 0.0, 1, 2)],
    )
    assert_rows_equal(
        build_feature_history(readings_df)
        .where("device_id = 1")
        .select("avg_reading", "max_reading"),
        [(20.0, 40.0), (40.0, 60.0), (30.0, 60.0)],
    )
    assert get_physical_plan(build_feature_history(readings_df)).count("Exchange") == 1


def test_lag_monitor_reports_alerts_and_missing_commits(spark, tmp_path):
    offsets = [(90, 100), (89, 100), (None, 100), (5, None)]
    polls = [
        (utc_from_epoch(0), "g", "t", partition, *pair)
        for partition, pair in enumerate(offsets)
    ]
    data_dir = write_tables(tmp_path / "in", consumer_offsets=polls)
    output_dir = str(tmp_path / "out")

    def run_lag_monitor(**options):
        JOBS["consumer_lag_monitor"](spark, data_dir, output_dir, **options)
        return spark.read.parquet(f"{output_dir}/reports/lag_warnings").select(
            "lag_messages", "status"
        )

    assert_rows_equal(run_lag_monitor(), [(11, "alert"), (None, "no_commit")])
    assert_rows_equal(run_lag_monitor(threshold=11), [(None, "no_commit")])


def test_assemble_polls_keeps_partitions_with_unknown_offsets(spark):
    key_schema = (
        "polled_at timestamp, consumer_group string, topic string, partition_no bigint"
    )
    polls_df = assemble_polls(
        create_df(
            spark,
            key_schema,
            [(utc_from_epoch(0), "g", "t", 0), (utc_from_epoch(0), "g", "t", 1)],
        ),
        create_df(
            spark,
            f"{key_schema}, committed_offset bigint",
            [(utc_from_epoch(0), "g", "t", 0, 5)],
        ),
        create_df(
            spark,
            "polled_at timestamp, topic string, partition_no bigint, latest_offset bigint",
            [(utc_from_epoch(0), "t", 1, 8)],
        ),
    )
    assert_rows_equal(
        polls_df,
        [
            (utc_from_epoch(0), "g", "t", 0, 5, None),
            (utc_from_epoch(0), "g", "t", 1, None, 8),
        ],
    )


def test_lineage_edges_with_unknown_datasets_are_not_registered(spark, tmp_path):
    requests = [
        ("a", "b", None, utc_from_epoch(0)),
        ("a", "x", None, utc_from_epoch(0)),
        ("x", "x", None, utc_from_epoch(0)),
    ]
    catalog = [("a", None), ("b", None), ("b", None)]
    data_dir = write_tables(
        tmp_path / "in", lineage_edges=requests, catalog_datasets=catalog
    )
    JOBS["lineage_registration"](spark, data_dir, str(tmp_path))
    for status, request in zip(
        ["registered", "unknown_target", "unknown_source"], requests
    ):
        stored_df = spark.read.parquet(f"{tmp_path}/lineage/status={status}")
        assert_rows_equal(stored_df, [(*request[:2], utc_from_epoch(0), "Process", [])])
