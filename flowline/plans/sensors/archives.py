"""Long-term archives rebuilt from ingested readings and partitioned by arrival day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from flowline.functions.times import utc_day
from flowline.plans.sensors.readings import (
    ANOMALY_THRESHOLD,
    READING_FIELDS,
    detect_anomalies,
)
from flowline.sources.files import write_by_day, write_parquet
from flowline.workspace import cached


def _with_arrival_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("arrival_day", utc_day(col("arrived_at")))


def backfill_anomalies(
    readings: DataFrame, store_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rebuild the anomaly partitions for the days in `readings` and return the entire store.

    Each of those partitions is overwritten, even if a higher threshold leaves it empty.
    """
    dated_df = _with_arrival_day(readings).select(*READING_FIELDS, "arrival_day")
    return write_by_day(
        detect_anomalies(dated_df, threshold), store_dir, "arrival_day", dated_df
    )


def compact_readings(
    readings: DataFrame, archive_dir: str, manifest_dir: str
) -> DataFrame:
    """Deduplicate and compact readings into daily partitions, and return the per-day manifest.

    The earliest arrival of each event is kept. The manifest is computed from the input, and its
    row counts are then validated against the written archive.
    """
    events = readings.groupBy(*READING_FIELDS).agg(
        F.min("arrived_at").alias("arrived_at"), (count("*") - 1).alias("other_copies")
    )
    with cached(_with_arrival_day(events)) as events:
        archive_df = write_by_day(
            events.drop("other_copies"), archive_dir, "arrival_day"
        )
        daily_stats = events.groupBy("arrival_day").agg(
            count("*").alias("row_count"),
            F.sum("other_copies").alias("copies_dropped"),
            count_distinct("device_id").alias("devices"),
            F.min("event_time").alias("min_event_time"),
            F.max("event_time").alias("max_event_time"),
        )
        manifest = write_parquet(daily_stats, manifest_dir)
    expected_counts = manifest.select("arrival_day", "row_count")
    mismatch = expected_counts.subtract(
        archive_df.groupBy("arrival_day").count()
    ).first()
    if mismatch is not None:
        raise RuntimeError(
            f"{archive_dir} does not match its manifest on {mismatch.arrival_day}"
        )
    return manifest
