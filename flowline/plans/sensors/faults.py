"""Fault detection for device maintenance. Only valid readings are considered."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    sqrt,
)

from flowline.functions.numbers import floor_to
from flowline.functions.times import DAY, HOUR, epoch_seconds
from flowline.operators.ranking import top_k
from flowline.operators.runs import find_constant_runs, find_episodes
from flowline.operators.sequences import Sequences
from flowline.plans.sensors.readings import (
    ANOMALY_THRESHOLD,
    is_anomaly,
    build_device_sequences,
    deduplicate_valid_readings,
    filter_valid_readings,
)


def get_top_anomalous_devices(
    readings: DataFrame, k: int = 10, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the `k` devices with the most anomalies for each event-time day."""
    daily_stats = (
        deduplicate_valid_readings(readings)
        .groupBy(floor_to(col("event_time"), DAY).alias("day_start"), "device_id")
        .agg(
            count("*").alias("readings"),
            count_if(is_anomaly(threshold)).alias("anomalies"),
            F.max("reading_value").alias("peak_reading"),
        )
        .where(col("anomalies") > 0)
    )
    rank_order = [desc("anomalies"), desc("peak_reading"), asc("device_id")]
    return top_k(daily_stats, ["day_start"], rank_order, k, "device_rank").select(
        "day_start", "device_rank", "device_id", "readings", "anomalies", "peak_reading"
    )


def find_anomaly_episodes(
    readings: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each device's runs of consecutive anomalies, with peak value and recovery time."""
    episodes = find_episodes(
        build_device_sequences(readings),
        is_anomaly(threshold),
        "event_time",
        "reading_value",
    )
    return episodes.withColumnsRenamed(
        {"length": "readings", "peak": "peak_reading", "cleared_time": "recovered_time"}
    )


def find_stuck_runs(readings: DataFrame, min_length: int = 5) -> DataFrame:
    """Return each device's runs of at least `min_length` consecutive identical values."""
    runs = find_constant_runs(
        build_device_sequences(readings), "reading_value", "event_time", min_length
    )
    return runs.withColumnRenamed("length", "readings")


def find_reading_gaps(
    readings: DataFrame, run_time: datetime, max_gap: int = HOUR
) -> DataFrame:
    """Return gaps longer than `max_gap` seconds in each device's readings before `run_time`.

    Such a gap cannot fit within a `max_gap`-second bucket, so each bucket is pre-aggregated to its
    first and last event time. The window then processes one row per bucket, regardless of volume.
    """
    run_epoch = epoch_seconds(run_time)
    buckets = (
        filter_valid_readings(readings)
        .where(col("event_time") < run_epoch)
        .groupBy("device_id", floor_to(col("event_time"), max_gap))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    next_seen = lead("first_seen").over(
        Window.partitionBy("device_id").orderBy("first_seen")
    )
    return (
        buckets.select("device_id", "last_seen", next_seen.alias("resumed"))
        .withColumn(
            "silent_seconds", coalesce("resumed", lit(run_epoch)) - col("last_seen")
        )
        .where(col("silent_seconds") > max_gap)
    )


def detect_spikes(
    readings: DataFrame, window_size: int = 20, z_threshold: float = 3.0
) -> DataFrame:
    """Return readings whose absolute rolling z-score exceeds `z_threshold`.

    The baseline is the device's previous `window_size` readings. The standard deviation is floored
    at 1 so that minor noise from a stable sensor is not flagged.
    """
    value = col("reading_value")
    mean = col("baseline_mean")

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-window_size, -1)
        return {
            "has_baseline": lag(value, window_size).over(window).isNotNull(),
            "baseline_mean": F.sum(value).over(baseline_window) / window_size,
            "mean_square": F.sum(value * value).over(baseline_window) / window_size,
        }

    # Rolling sums are much faster than `stddev` and lose no precision within the sensor range.
    variance = (col("mean_square") - mean * mean) * window_size / (window_size - 1)
    return (
        build_device_sequences(readings)
        .sliding(compute_rolling_stats, before=window_size)
        .rows()
        .withColumn("z_score", (value - mean) / sqrt(greatest(variance, lit(1.0))))
        .where(col("has_baseline") & (F.abs("z_score") > z_threshold))
        .select("device_id", "event_time", "event_id", value, mean, "z_score")
    )


def compute_drift(readings: DataFrame, cutoff_time: datetime) -> DataFrame:
    """Measure distribution drift between each device's readings before and since `cutoff_time`.

    `ks_distance` is the exact two-sample Kolmogorov-Smirnov statistic, from 0 to 1.
    """
    is_recent = col("event_time") >= epoch_seconds(cutoff_time)
    histogram = (
        deduplicate_valid_readings(readings)
        .groupBy("device_id", "reading_value")
        .agg(
            count_if(~is_recent).alias("baseline"), count_if(is_recent).alias("recent")
        )
    )
    baseline = col("baseline")
    recent = col("recent")
    value = col("reading_value")
    cumulative_counts = (
        Sequences.of(histogram, ["device_id"], ["reading_value"], sized_by=readings)
        .running_sum(baseline_up_to=baseline, recent_up_to=recent)
        .totals(baseline_count=baseline, recent_count=recent)
        .rows()
    )
    baseline_count = col("baseline_count")
    recent_count = col("recent_count")
    cdf_diff = (
        col("baseline_up_to") / baseline_count - col("recent_up_to") / recent_count
    )
    return (
        cumulative_counts.where((baseline_count > 0) & (recent_count > 0))
        .groupBy("device_id", baseline_count, recent_count)
        .agg(
            (F.sum(value * baseline) / baseline_count).alias("baseline_mean"),
            (F.sum(value * recent) / recent_count).alias("recent_mean"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
    )
