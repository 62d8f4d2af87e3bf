"""Topic health jobs, bound to their input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowline.plans.consumers import offsets
from flowline.plans.consumers.offsets import LAG_THRESHOLD
from flowline.sources.catalog import load
from flowline.sources.files import write_parquet
from flowline.workspace import resolve_output_dir


def consumer_lag_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: int = LAG_THRESHOLD,
) -> DataFrame:
    """Compute consumer lag for each poll, and write alerts and missing commits as warnings."""
    lags = offsets.consumer_lag(load(spark, data_dir, "consumer_offsets"), threshold)
    warnings = lags.where(col("status") != "ok")
    write_parquet(
        warnings, f"{resolve_output_dir(spark, out_dir)}/reports/lag_warnings"
    )
    return lags


def lag_alert_episodes(
    spark: SparkSession, data_dir: str, *, threshold: int = LAG_THRESHOLD
) -> DataFrame:
    """Merge consecutive lag alerts into incidents, so a stalled consumer triggers only one page."""
    return offsets.lag_incidents(load(spark, data_dir, "consumer_offsets"), threshold)


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages produced and consumed per topic, accounting for offset resets."""
    return offsets.throughput(load(spark, data_dir, "consumer_offsets"))


def consumer_time_behind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time lag, which is comparable across high- and low-volume topics."""
    return offsets.time_behind(load(spark, data_dir, "consumer_offsets"))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ingested sensor topic for lost messages."""
    return offsets.find_offset_gaps(load(spark, data_dir, "sensor_messages"))
