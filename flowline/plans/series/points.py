"""Create, deduplicate, filter, pivot and export time-series points."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from datetime import datetime, timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    max_by,
    timestamp_seconds,
    when,
)

from flowline.functions.times import as_utc
from flowline.operators.unions import union_all
from flowline.sources.files import write_csv
from flowline.sources.snapshots import format_extract_name, write_extract
from flowline.workspace import cached

SERIES_KEY = ("measurement", "device_tag", "field_name")
POINT_KEY = (*SERIES_KEY, "point_time")

# The measurement that devices write to, and the fields exported as its columns.
SENSOR_MEASUREMENT = "sensor_readings"
SENSOR_FIELDS = ("reading_value", "battery_level", "signal_dbm", "reboot_count")

# Largest epoch second that fits the 64-bit nanosecond timestamps used by time-series stores.
MAX_POINT_TIME = (2**63 - 1) // 10**9


def to_points(
    readings: DataFrame,
    measurement: str = SENSOR_MEASUREMENT,
    fields: Sequence[str] = ("reading_value",),
) -> DataFrame:
    """Unpivot each reading into one point per non-null field, tagged with the device ID.

    Other columns are preserved. Readings with a null or out-of-range event time are dropped.
    """
    id_cols = [name for name in readings.columns if name not in fields]
    return (
        readings.where(col("event_time").between(0, MAX_POINT_TIME))
        .unpivot(id_cols, list(fields), "field_name", "field_value")
        .where(col("field_value").isNotNull())
        .withColumns(
            {
                "measurement": lit(measurement),
                "device_tag": col("device_id").cast("string"),
                "point_time": timestamp_seconds("event_time"),
            }
        )
        .drop("device_id", "event_time")
    )


def get_latest_points(write_log: DataFrame) -> DataFrame:
    """Return the latest value for each point key, with its write count in `writes`."""
    return write_log.groupBy(*POINT_KEY).agg(
        max_by("field_value", "write_id").alias("field_value"),
        count("*").alias("writes"),
    )


def filter_recent_points(
    points: DataFrame, measurement: str, run_time: datetime, lookback: timedelta
) -> DataFrame:
    """Return a measurement's points in the half-open interval `[run_time - lookback, run_time)`."""
    return _filter_lookback_window(points, run_time, lookback).where(
        col("measurement") == measurement
    )


def pivot_fields(
    write_log: DataFrame, fields: Sequence[str] = SENSOR_FIELDS
) -> DataFrame:
    """Pivot a measurement to one row per device and timestamp, with each field's latest value.

    The same aggregation deduplicates and pivots, so only one shuffle is needed.
    """
    field_aggs = [
        max_by("field_value", when(col("field_name") == name, col("write_id"))).alias(
            name
        )
        for name in fields
    ]
    return write_log.groupBy("device_tag", "point_time").agg(*field_aggs)


def export_recent(
    write_log: DataFrame,
    root: str,
    run_time: datetime,
    measurement: str = SENSOR_MEASUREMENT,
    lookback: timedelta = timedelta(hours=24),
    fields: Sequence[str] = SENSOR_FIELDS,
) -> DataFrame:
    """Export a measurement's recent points as a wide, timestamped CSV extract under `root`."""
    wide_df = pivot_fields(
        filter_recent_points(write_log, measurement, run_time, lookback), fields
    )
    return write_extract(wide_df, f"{root}/iot_data", run_time)


def export_measurements(
    points: DataFrame,
    root: str,
    run_time: datetime,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Export each measurement's recent points as a CSV extract with one column per field.

    `points` must have one row per point key. The extracts are read back and returned in long
    format, with one row per CSV row and field. Measurements with no recent points are skipped.
    """
    with cached(_filter_lookback_window(points, run_time, lookback)) as recent_df:
        measurement_fields = sorted(
            recent_df.select("measurement", "field_name").distinct().collect()
        )
        extracts = [
            _export_measurement(
                recent_df, measurement, [name for _, name in rows], root, run_time
            )
            for measurement, rows in itertools.groupby(
                measurement_fields, lambda row: row.measurement
            )
        ]
    columns = ["measurement", "device_tag", "point_time", "field_name", "field_value"]
    return union_all([points.select(*columns).limit(0), *extracts])


def _export_measurement(
    points: DataFrame,
    measurement: str,
    fields: Sequence[str],
    root: str,
    run_time: datetime,
) -> DataFrame:
    key_cols = ["device_tag", "point_time"]
    fields_by_alias = {f"field_{index}": name for index, name in enumerate(fields)}
    field_aggs = (
        F.max(when(col("field_name") == name, col("field_value"))).alias(alias)
        for alias, name in fields_by_alias.items()
    )
    wide_df = (
        points.where(col("measurement") == measurement)
        .groupBy(*key_cols)
        .agg(*field_aggs)
    )
    output_dir = f"{root}/measurement={quote(measurement, safe='')}/{format_extract_name(run_time)}"
    field_map = create_map(
        *(c for alias, name in fields_by_alias.items() for c in (lit(name), col(alias)))
    )
    return write_csv(wide_df, output_dir, header=[*key_cols, *fields]).select(
        lit(measurement).alias("measurement"),
        *key_cols,
        explode(field_map).alias("field_name", "field_value"),
    )


def _filter_lookback_window(
    points: DataFrame, run_time: datetime, lookback: timedelta
) -> DataFrame:
    window_end = as_utc(run_time)
    point_time = col("point_time")
    return points.where(
        (point_time >= window_end - lookback) & (point_time < window_end)
    )
