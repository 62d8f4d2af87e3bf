"""Fleet-wide statistics for dashboards and alert tuning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    zeroifnull,
)

from flowline.functions.sketches import distinct_sketch, frequent_items
from flowline.functions.times import DAY, utc_day, utc_hour
from flowline.operators.profiling import exact_percentiles
from flowline.operators.unions import union_all
from flowline.plans.sensors.readings import is_anomaly, filter_valid_readings

# A reading is late if it arrives more than this many seconds after its event time.
LATE_THRESHOLD_SECONDS = 600
PERCENTILES = (1, 25, 50, 75, 95, 99)
CANDIDATE_THRESHOLDS = tuple(float(threshold) for threshold in range(50, 100, 5))


def _arrival_hour() -> Column:
    return utc_hour(col("arrived_at")).alias("arrival_hour")


def summarize_arrival_delays(
    readings: DataFrame, late_threshold: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Compute exact hourly statistics of the delay from event time to arrival, in seconds."""
    delay = col("delay")
    delays = readings.where(col("event_time") >= 1).select(
        _arrival_hour(), (unix_seconds("arrived_at") - col("event_time")).alias("delay")
    )
    return exact_percentiles(
        delays,
        ["arrival_hour"],
        "delay",
        {"p50_delay": 50, "p99_delay": 99, "max_delay": 100},
        readings=lit(True),
        late_readings=delay > late_threshold,
        ahead_readings=delay < 0,
    )


def estimate_active_devices(readings: DataFrame) -> DataFrame:
    """Estimate distinct device and event counts per hour, per day and overall.

    HyperLogLog sketches are built once at the hourly grain and merged for the coarser grains.
    """
    hourly_sketches = readings.groupBy(_arrival_hour().alias("period_start")).agg(
        count("*").alias("readings"),
        distinct_sketch(col("device_id")).alias("devices"),
        distinct_sketch(col("event_id")).alias("event_ids"),
    )
    rollup_aggs = [
        zeroifnull(F.sum("readings")).alias("readings"),
        hll_union_agg("devices").alias("devices"),
        hll_union_agg("event_ids").alias("event_ids"),
    ]
    day_start = timestamp_seconds(
        unix_date(utc_day(col("period_start"))).cast("long") * DAY
    )
    grains = {
        "hour": hourly_sketches,
        "day": hourly_sketches.groupBy(day_start.alias("period_start")).agg(
            *rollup_aggs
        ),
        "all": hourly_sketches.agg(*rollup_aggs),
    }
    return union_all(
        df.withColumn("grain", lit(grain)) for grain, df in grains.items()
    ).select(
        "grain",
        "period_start",
        "readings",
        hll_sketch_estimate("devices").alias("devices"),
        hll_sketch_estimate("event_ids").alias("event_ids"),
    )


def estimate_reading_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate daily percentiles of the valid readings. Each estimate is an observed value."""
    estimates = percentile_approx(
        "reading_value",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        filter_valid_readings(readings)
        .groupBy(utc_day(col("arrived_at")).alias("arrival_day"))
        .agg(count("*").alias("readings"), estimates.alias("reading_value"))
        .withColumn("percent_point", lit(list(percentiles)))
        .select(
            "arrival_day",
            "readings",
            inline(arrays_zip("percent_point", "reading_value")),
        )
        .select("arrival_day", "percent_point", "readings", "reading_value")
    )


def sweep_thresholds(
    readings: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the valid readings and the devices that each candidate threshold would flag."""
    anomaly_counts = array(
        *(count_if(is_anomaly(threshold)) for threshold in thresholds)
    )
    return (
        filter_valid_readings(readings)
        .groupBy("device_id")
        .agg(count("*").alias("readings"), anomaly_counts.alias("flagged"))
        .withColumn("threshold", lit(list(thresholds)))
        .select("readings", inline(arrays_zip("threshold", "flagged")))
        .groupBy("threshold")
        .agg(
            F.sum("flagged").alias("anomalies"),
            (F.sum("flagged") / F.sum("readings")).alias("anomaly_share"),
            count_if(col("flagged") > 0).alias("devices"),
        )
    )


def find_heavy_hitter_devices(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Return devices with roughly `share` or more of an hour's readings, with estimated counts.

    Every device at or above `share` is included, and none below half of it.
    """
    cutoff = 0.75 * share
    candidates = frequent_items(
        col("device_id"), math.ceil(2 / share), math.ceil(15 / share)
    )
    return (
        readings.where(col("device_id").isNotNull())
        .groupBy(_arrival_hour())
        .agg(count("*").alias("hour_readings"), candidates.alias("candidates"))
        .select("arrival_hour", "hour_readings", inline("candidates"))
        .where(col("count") >= cutoff * col("hour_readings"))
        .select(
            "arrival_hour",
            col("item").alias("device_id"),
            "hour_readings",
            col("count").alias("estimated_readings"),
        )
    )
