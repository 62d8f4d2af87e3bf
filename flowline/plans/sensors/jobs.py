"""Batch job entry points that run the sensor transformations on the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowline.functions.times import DEFAULT_RUN_TIME
from flowline.operators.quality import Rule, validate
from flowline.plans.sensors import archives, faults, fleet
from flowline.plans.sensors.readings import (
    ANOMALY_THRESHOLD,
    DOCUMENT_FIELDS,
    FULL_SENSOR_SUITE,
    READING_FIELDS,
    decode_readings,
    encode_readings,
)
from flowline.sources.catalog import load, table_path
from flowline.sources.files import read_documents
from flowline.sources.snapshots import format_extract_name, write_extract
from flowline.sources.topics import open_message_folder
from flowline.workspace import resolve_output_dir


def sensor_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored topic into typed columns for a backfill, without dropping messages."""
    decoded_df = decode_readings(load(spark, data_dir, "sensor_messages"))
    return decoded_df.select("partition_no", "log_offset", *READING_FIELDS)


def reading_republish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    replay_name: str = "replay",
) -> DataFrame:
    """Replay stored readings as device messages and return each message with its decoded fields.

    Publishing is idempotent for a given `replay_name`.
    """
    topic = open_message_folder(
        spark, f"{resolve_output_dir(spark, out_dir)}/topics/sensor_readings"
    )
    topic.append(encode_readings(load(spark, data_dir, "sensor_readings")), replay_name)
    return decode_readings(topic.read()).select(
        col("payload").alias("message"), *READING_FIELDS
    )


def sensor_quality_report(
    spark: SparkSession, data_dir: str, suite: Sequence[Rule] = FULL_SENSOR_SUITE
) -> DataFrame:
    """Validate the full reading history against a suite of data quality rules."""
    report = validate(load(spark, data_dir, "sensor_readings"), suite)
    return report.drop("row_count", "first_failure")


def sensor_document_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Archive all stored readings as a timestamped CSV extract, excluding internal fields."""
    read_options = {"path": table_path(data_dir, "sensor_readings")}
    documents = read_documents(
        spark, "parquet", read_options, ("event_id", "arrived_at")
    )
    archive_df = write_extract(
        documents, f"{resolve_output_dir(spark, out_dir)}/archives", run_time
    )
    return archive_df.select(
        lit(format_extract_name(run_time)).alias("archive_name"), *DOCUMENT_FIELDS
    )


def anomaly_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Rebuild the anomaly store from historical readings after an outage or threshold change."""
    store_dir = f"{resolve_output_dir(spark, out_dir)}/anomalies_by_day"
    return archives.backfill_anomalies(
        load(spark, data_dir, "sensor_readings"), store_dir, threshold
    )


def reading_archive_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact ingested readings into a deduplicated daily archive and return its manifest."""
    root = f"{resolve_output_dir(spark, out_dir)}/archives"
    readings = load(spark, data_dir, "sensor_readings")
    return archives.compact_readings(
        readings, f"{root}/readings", f"{root}/readings_manifest"
    )


def top_anomalous_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """List each day's most anomalous devices to prioritize maintenance."""
    return faults.get_top_anomalous_devices(
        load(spark, data_dir, "sensor_readings"), k, threshold
    )


def anomaly_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Group each device's consecutive anomalies into episodes."""
    return faults.find_anomaly_episodes(
        load(spark, data_dir, "sensor_readings"), threshold
    )


def device_silences(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find gaps of over an hour in each device's valid readings, including ongoing gaps."""
    return faults.find_reading_gaps(load(spark, data_dir, "sensor_readings"), run_time)


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, *, min_length: int = 5
) -> DataFrame:
    """Find sensors stuck on a constant value, a fault that range checks cannot detect."""
    return faults.find_stuck_runs(load(spark, data_dir, "sensor_readings"), min_length)


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers against each device's rolling baseline, which a fixed threshold misses."""
    return faults.detect_spikes(load(spark, data_dir, "sensor_readings"))


def reading_drift(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare each device's last week with its history to detect drift that degrades models."""
    return faults.compute_drift(
        load(spark, data_dir, "sensor_readings"), run_time - timedelta(weeks=1)
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays to determine how long a job should wait for late data."""
    return fleet.summarize_arrival_delays(load(spark, data_dir, "sensor_readings"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active devices and distinct events per hour, per day and overall."""
    return fleet.estimate_active_devices(load(spark, data_dir, "sensor_readings"))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet-wide percentiles for validating the anomaly threshold."""
    return fleet.estimate_reading_quantiles(load(spark, data_dir, "sensor_readings"))


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert volume per candidate anomaly threshold to help choose one for a backfill."""
    return fleet.sweep_thresholds(load(spark, data_dir, "sensor_readings"))


def approx_heavy_devices(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find each hour's heavy-hitter devices by message volume."""
    return fleet.find_heavy_hitter_devices(
        load(spark, data_dir, "sensor_readings"), share
    )
