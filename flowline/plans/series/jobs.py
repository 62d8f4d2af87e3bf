"""Job entry points that run the time-series transformations on the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowline.functions.times import DEFAULT_RUN_TIME, utc_day
from flowline.plans.series import points, resampling
from flowline.sources.catalog import load
from flowline.sources.files import write_by_day
from flowline.workspace import resolve_output_dir


def _write_daily_partitions(df: DataFrame, time_col: str, path: str) -> DataFrame:
    return write_by_day(df.withColumn("day", utc_day(col(time_col))), path, "day").drop(
        "day"
    )


def series_recent_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measurement: str = points.SENSOR_MEASUREMENT,
    run_time: datetime = DEFAULT_RUN_TIME,
    lookback_hours: float = 24.0,
    fields: Sequence[str] = points.SENSOR_FIELDS,
) -> DataFrame:
    """Export the last `lookback_hours` of a measurement as a wide, timestamped CSV extract."""
    write_log = load(spark, data_dir, "sensor_points")
    root = resolve_output_dir(spark, out_dir)
    lookback = timedelta(hours=lookback_hours)
    return points.export_recent(
        write_log, root, run_time, measurement, lookback, fields
    )


def points_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the write log to the latest value per series and timestamp, partitioned by day."""
    compacted_df = points.get_latest_points(load(spark, data_dir, "sensor_points"))
    return _write_daily_partitions(
        compacted_df,
        "point_time",
        f"{resolve_output_dir(spark, out_dir)}/series/points",
    )


def series_downsample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downsample every series to hourly aggregates for long-term storage, partitioned by day."""
    hourly_df = resampling.downsample_hourly(load(spark, data_dir, "sensor_points"))
    return _write_daily_partitions(
        hourly_df, "hour_start", f"{resolve_output_dir(spark, out_dir)}/series/hourly"
    )


def series_gap_fill(
    spark: SparkSession, data_dir: str, *, step_seconds: int = 300
) -> DataFrame:
    """Resample every series onto a regular grid, filling gaps of up to an hour."""
    return resampling.resample_to_grid(
        load(spark, data_dir, "sensor_points"), step_seconds
    )
