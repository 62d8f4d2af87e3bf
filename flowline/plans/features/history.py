"""Batch feature computation over the full reading history, in event-time order.

`avg_reading` is an exponential moving average with alpha 0.5, starting from 0: readings of
40, 60, 20 give 20, 40, 30. `max_reading` is a running maximum, also starting from 0. All finite
readings with a non-null `device_id` are used, including duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from flowline.functions.numbers import is_finite
from flowline.operators.cleaning import TimePolicy, resolve_event_time
from flowline.operators.sequences import Sequences
from flowline.operators.smoothing import halve, with_decayed_sum
from flowline.plans.sensors.readings import EVENT_ORDER, READING_FIELDS


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null `device_id` and a finite value."""
    return readings.where(
        col("device_id").isNotNull() & is_finite(col("reading_value"))
    )


def _reading_sequences(readings: DataFrame, descending: bool = False) -> Sequences:
    timestamped = resolve_event_time(
        filter_valid_readings(readings), TimePolicy.OWN_OR_ZERO
    )
    events = timestamped.select(*READING_FIELDS)
    return Sequences.of(events, ["device_id"], EVENT_ORDER, descending=descending)


def with_avg_reading(readings: DataFrame) -> DataFrame:
    """Add the moving average `avg_reading`. Requires a per-device `reading_no` column."""
    weighted_value = col("reading_value") / 2
    return with_decayed_sum(
        readings, ["device_id"], "reading_no", weighted_value, "avg_reading"
    )


def build_feature_history(readings: DataFrame) -> DataFrame:
    """Compute each device's feature values after every reading."""
    numbered_readings = (
        _reading_sequences(readings)
        .numbered("reading_no")
        .running_max(max_reading=greatest("reading_value", lit(0.0)))
    )
    return with_avg_reading(numbered_readings.rows()).select(
        "device_id",
        "reading_no",
        "event_time",
        "reading_value",
        "avg_reading",
        "max_reading",
    )


def compute_latest_features(readings: DataFrame) -> DataFrame:
    """Compute the latest features, last event time and reading count for each device."""
    ranked_readings = (
        _reading_sequences(readings, descending=True).numbered("age").rows()
    )
    return ranked_readings.groupBy("device_id").agg(
        F.sum(halve(col("reading_value"), col("age"))).alias("avg_reading"),
        greatest(F.max("reading_value"), lit(0.0)).alias("max_reading"),
        F.max("event_time").alias("feature_time"),
        count("*").alias("readings"),
    )
