"""Queries over the feature store's write log, which holds each device's full feature history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from flowline.functions.numbers import normalize
from flowline.functions.times import HOUR
from flowline.operators.asof import asof_join
from flowline.operators.joins import lookup
from flowline.operators.ranking import keep_last
from flowline.plans.sensors.readings import READING_FIELDS, filter_valid_readings

FEATURES = ("avg_reading", "max_reading")
# Order by `feature_time` first so that a late-arriving write never overrides newer features.
WRITE_ORDER = ("feature_time", "write_id")
# Features older than this many seconds are too stale to serve.
MAX_FEATURE_AGE = HOUR

ENRICHED_SCHEMA = "device_id bigint, original_reading double, normalized_reading double, avg_reading double"


def current_features(writes: DataFrame) -> DataFrame:
    """Return the latest write for each device, without forward-filling nulls from older writes."""
    return keep_last(writes, ["device_id"], WRITE_ORDER)


def lookup_features(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per requested device, with its features and a `found` flag."""
    devices = (
        requests.select("device_id").where(col("device_id").isNotNull()).distinct()
    )
    return devices.join(
        features.withColumn("found", lit(True)), "device_id", "left"
    ).select(
        "device_id", col("found").isNotNull().alias("found"), *FEATURES, "feature_time"
    )


def add_enrichment_columns(readings: DataFrame) -> DataFrame:
    """Add the `ENRICHED_SCHEMA` columns to readings already joined to their device features."""
    return readings.withColumns(
        {
            "original_reading": col("reading_value"),
            "normalized_reading": normalize(col("reading_value"), col("max_reading")),
            "avg_reading": col("avg_reading").cast("double"),
        }
    )


def enrich_readings(readings: DataFrame, features: DataFrame) -> DataFrame:
    """Normalize each reading by its device's maximum and add the device's average.

    Readings with no matching features are kept, with nulls in the feature-derived columns.
    """
    return add_enrichment_columns(
        lookup(readings, features.select("device_id", *FEATURES), ["device_id"])
    )


def join_features_as_of(
    readings: DataFrame, writes: DataFrame, max_age: int = MAX_FEATURE_AGE
) -> DataFrame:
    """As-of join each valid reading to the latest features at most `max_age` seconds old.

    Features dated after the reading are never used, which prevents data leakage in training.
    """
    joined = asof_join(
        filter_valid_readings(readings).select(*READING_FIELDS),
        writes,
        ["device_id"],
        event_time=col("event_time"),
        fact_time=col("feature_time"),
        max_age=max_age,
        ties=["write_id"],
    )
    feature_cols = [f"match.{name}" for name in ("feature_time", *FEATURES)]
    return joined.select(*READING_FIELDS, *feature_cols)


def check_feature_freshness(
    readings: DataFrame, writes: DataFrame, max_age: int = MAX_FEATURE_AGE
) -> DataFrame:
    """Classify each device's features as missing, idle, stale or fresh using its valid readings."""
    latest_feature_times = writes.groupBy("device_id").agg(
        F.max("feature_time").alias("feature_time")
    )
    feature_time = col("feature_time")
    last_event_time = col("last_event_time")
    is_pending = feature_time.isNull() | (col("event_time") > feature_time)
    activity = (
        lookup(filter_valid_readings(readings), latest_feature_times, ["device_id"])
        .groupBy("device_id")
        .agg(
            F.max("event_time").alias("last_event_time"),
            count_if(is_pending).alias("pending"),
        )
    )
    status = (
        when(feature_time.isNull(), "missing")
        .when(last_event_time.isNull(), "idle")
        .when(last_event_time - max_age > feature_time, "stale")
        .otherwise("fresh")
    )
    return activity.join(latest_feature_times, "device_id", "full").select(
        "device_id",
        last_event_time,
        feature_time,
        zeroifnull("pending").alias("pending_readings"),
        status.alias("status"),
    )
