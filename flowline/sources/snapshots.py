"""Extracts and snapshots named by run time. A rerun overwrites only its own output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from flowline.functions.times import as_utc
from flowline.sources.files import write_csv, write_json

# Downstream consumers rely on these formats to locate sensor extracts and table snapshots.
EXTRACT_NAME_FORMAT = "iot_data_%Y%m%d_%H%M%S"
SNAPSHOT_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"


def format_extract_name(run_time: datetime) -> str:
    """Return the name of the sensor extract taken at `run_time`."""
    return as_utc(run_time).strftime(EXTRACT_NAME_FORMAT)


def format_snapshot_name(table: str, run_time: datetime) -> str:
    """Return the name of the snapshot of `table` taken at `run_time`."""
    return f"{table}/{as_utc(run_time).strftime(SNAPSHOT_TIMESTAMP_FORMAT)}"


def write_extract(df: DataFrame, root: str, run_time: datetime) -> DataFrame:
    """Write a timestamped CSV extract and read it back. Nothing is written if `df` is empty."""
    if df.isEmpty():
        return df.limit(0)
    return write_csv(df, f"{root}/{format_extract_name(run_time)}")


def write_snapshot(
    df: DataFrame, root: str, table: str, run_time: datetime
) -> DataFrame:
    """Write a timestamped JSON snapshot of a table and read it back."""
    return write_json(df, f"{root}/{format_snapshot_name(table, run_time)}")
