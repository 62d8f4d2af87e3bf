"""Streaming deduplication, hourly aggregation and sessionization of decoded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from flowline.functions.numbers import floor_to
from flowline.functions.times import HOUR
from flowline.operators.cleaning import drop_null_rows
from flowline.operators.joins import anti_join, lookup
from flowline.operators.ranking import keep_first
from flowline.operators.sequences import Sequences
from flowline.operators.unions import union_all
from flowline.plans.sensors.readings import (
    READING_FIELDS,
    is_anomaly,
    filter_valid_readings,
)
from flowline.sources.catalog import SCHEMAS
from flowline.sources.tables import MergeTable, UpsertTable, open_latest_by_key_table
from flowline.streaming.base import StreamJob
from flowline.workspace import cached

# Additive metrics, so late batches can be merged incrementally.
_METRIC_COLUMNS = ("readings", "anomalies", "total")
_METRICS_SCHEMA = "readings bigint, anomalies bigint, total double"


def _to_reading_metrics(readings: DataFrame) -> DataFrame:
    metrics = {
        "readings": lit(1).cast("bigint"),
        "anomalies": is_anomaly().cast("bigint"),
        "total": col("reading_value"),
    }
    return filter_valid_readings(readings).withColumns(metrics)


def _with_mean(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("mean_reading", col("total") / col("readings")).drop(
        "total"
    )


class EventDeduplication(StreamJob):
    """Deduplicate by event ID with no time limit, keeping the earliest delivery.

    Each batch writes only new IDs and deliveries that sort before the stored record.
    """

    order = ("arrived_at", "event_time", "device_id", "reading_value")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = SCHEMAS["sensor_readings"]
        self.events = MergeTable(
            spark, f"{folder}/events", schema, ["event_id"], self._first
        )

    @classmethod
    def _first(cls, readings: DataFrame) -> DataFrame:
        return keep_first(readings, ["event_id"], cls.order)

    def prepare(self, source: DataFrame) -> DataFrame:
        return drop_null_rows(source, READING_FIELDS)

    def process(self, batch: DataFrame, batch_key: str) -> None:
        with cached(self._first(batch)) as deduped:
            sort_key = struct(*self.order)
            stored = self.events.read(among=deduped.select("event_id"))
            joined = deduped.join(
                stored.select("event_id", sort_key.alias("best")), "event_id", "left"
            )
            new_or_earlier = joined.where(
                col("best").isNull() | (sort_key < col("best"))
            )
            self.events.append(new_or_earlier, batch_key, merged=True)

    def result(self) -> DataFrame:
        return self.events.read()


class HourlyDeviceStats(StreamJob):
    """Aggregate readings by device and event-time hour. Late readings update their own window."""

    keys = ("device_id", "window_start")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            f"device_id bigint, window_start bigint, {_METRICS_SCHEMA}, "
            "min_reading double, max_reading double"
        )
        self.hours = MergeTable(
            spark, f"{folder}/hours", schema, self.keys, self._combine
        )

    @classmethod
    def _combine(cls, partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy(*cls.keys).agg(
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
            F.min("min_reading").alias("min_reading"),
            F.max("max_reading").alias("max_reading"),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        value = col("reading_value")
        window_start = floor_to(col("event_time"), HOUR)
        return _to_reading_metrics(source).withColumns(
            {"window_start": window_start, "min_reading": value, "max_reading": value}
        )

    def process(self, batch: DataFrame, batch_key: str) -> None:
        self.hours.append(batch, batch_key)

    def result(self) -> DataFrame:
        return _with_mean(self.hours.read())


class DeviceSessions(StreamJob):
    """Sessionize readings per device, splitting on gaps longer than `max_gap` seconds.

    A late reading can extend a session or merge two; superseded sessions are deleted in the same
    write that stores the new one. Each device's most recent session is also stored in `latest`,
    so the session history is read only for readings that precede that session's start.
    """

    keys = ("device_id", "start_time")

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 1800) -> None:
        super().__init__(spark, folder)
        self.max_gap = max_gap
        schema = (
            f"device_id bigint, start_time bigint, end_time bigint, {_METRICS_SCHEMA}"
        )
        self.sessions = UpsertTable(spark, f"{folder}/sessions", schema, self.keys)
        order_by = ["end_time", "readings"]
        self.latest = open_latest_by_key_table(
            spark, f"{folder}/latest", schema, ["device_id"], order_by
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return _to_reading_metrics(source).select(
            "device_id", "event_time", *_METRIC_COLUMNS
        )

    def process(self, batch: DataFrame, batch_key: str) -> None:
        with cached(self._spans(batch)) as intervals:
            candidates = self._stored_near(intervals)
            merged = self._merge(intervals.unionByName(candidates))
            superseded = anti_join(candidates, merged, self.keys)
            changes = union_all([merged, superseded.select(*self.keys)])
            self.sessions.upsert(
                changes, batch_key, delete_where=col("end_time").isNull()
            )
        self.latest.append(self.sessions.read_batch(batch_key), batch_key)

    def result(self) -> DataFrame:
        return _with_mean(self.sessions.read())

    def _spans(self, readings: DataFrame) -> DataFrame:
        """Pre-aggregate by device and `max_gap`-second bucket. No bucket can span two sessions."""
        bucket = floor_to(col("event_time"), self.max_gap).alias("period")
        intervals = readings.groupBy("device_id", bucket).agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
        )
        return intervals.drop("period")

    def _stored_near(self, intervals: DataFrame) -> DataFrame:
        """Return stored sessions within `max_gap` of each device's time range in `intervals`."""
        time_bounds = intervals.groupBy("device_id").agg(
            F.min("start_time").alias("earliest"), F.max("end_time").alias("latest")
        )
        stored = self.latest.read(among=intervals.select("device_id"))
        late_devices = stored.join(time_bounds, "device_id").where(
            "earliest < start_time"
        )
        if not late_devices.isEmpty():
            history = self.sessions.read(among=late_devices.select("device_id"))
            stored = stored.unionByName(history).distinct()
        return (
            lookup(stored, time_bounds, ["device_id"], "inner")
            .where(col("end_time") >= col("earliest") - self.max_gap)
            .where(col("start_time") - self.max_gap <= col("latest"))
            .select(*stored.columns)
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        ordered = Sequences.of(intervals, ["device_id"], ["start_time", "end_time"])
        sessions = ordered.earlier_max(active_until=col("end_time")).segments(
            col("start_time") - col("active_until") > self.max_gap,
            start_time=F.min("start_time"),
            end_time=F.max("end_time"),
            **{name: F.sum(name) for name in _METRIC_COLUMNS},
        )
        return sessions.rows().drop("segment_no")
