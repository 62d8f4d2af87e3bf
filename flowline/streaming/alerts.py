"""Alerting jobs that detect anomalies and late data in a stream of decoded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    try_add,
    unix_micros,
    unix_seconds,
    when,
)

from flowline.functions.numbers import floor_to, int_div
from flowline.functions.times import MICROS, epoch_hour
from flowline.operators.asof import asof_join
from flowline.operators.sequences import Sequences
from flowline.operators.unions import union_all
from flowline.plans.sensors.fleet import LATE_THRESHOLD_SECONDS
from flowline.plans.sensors.readings import (
    READING_FIELDS,
    READING_SCHEMA,
    is_anomaly,
    filter_valid_readings,
)
from flowline.plans.series.points import SENSOR_MEASUREMENT
from flowline.sources.tables import MergeTable, UpsertTable
from flowline.streaming.base import StreamJob
from flowline.streaming.journal import (
    DEVICE_HOUR,
    ROW_ID,
    ROW_ID_SCHEMA,
    HourlyHistory,
    Journal,
    ReplayWindow,
)
from flowline.workspace import cached


class AnomalyBurstDetector(StreamJob):
    """Alert when a device has at least `min_anomalies` distinct anomalies in a sliding window.

    Windows start every `slide` seconds of event time and span `slides_per_window` slides.
    Anomalies are deduplicated by event ID, so a redelivery does not trigger an alert.
    """

    keys = ("device_id", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_anomalies: int = 3,
        slide: int = 300,
        slides_per_window: int = 2,
    ) -> None:
        super().__init__(spark, folder)
        self.min_anomalies = min_anomalies
        self.slide = slide
        self.slides_per_window = slides_per_window
        key_schema = "device_id bigint, window_start bigint"
        self.members = MergeTable(
            spark,
            f"{folder}/members",
            f"{key_schema}, event_id string, reading_value double",
            [*self.keys, "event_id"],
            self._peak_per_event,
            sort_column="window_start",
        )
        self.alerts = UpsertTable(
            spark,
            f"{folder}/alerts",
            f"{key_schema}, anomalies bigint, peak_reading double",
            self.keys,
        )

    @classmethod
    def _peak_per_event(cls, window_events: DataFrame) -> DataFrame:
        max_reading = F.max("reading_value").alias("reading_value")
        return window_events.groupBy(*cls.keys, "event_id").agg(max_reading)

    def prepare(self, source: DataFrame) -> DataFrame:
        latest_start = floor_to(col("event_time"), self.slide)
        starts = array(
            *(latest_start - n * self.slide for n in range(self.slides_per_window))
        )
        anomalies = filter_valid_readings(source).where(is_anomaly())
        return anomalies.select(
            "device_id",
            explode(starts).alias("window_start"),
            "event_id",
            "reading_value",
        )

    def process(self, batch: DataFrame, batch_key: str) -> None:
        self.members.append(batch, batch_key)
        affected_keys = self.members.read_batch(batch_key).select(*self.keys)
        windows = (
            self.members.read(among=affected_keys)
            .groupBy(*self.keys)
            .agg(
                count("*").alias("anomalies"),
                F.max("reading_value").alias("peak_reading"),
            )
        )
        self.alerts.upsert(
            windows.where(col("anomalies") >= self.min_anomalies), batch_key
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LateReadingRouter(StreamJob):
    """Route readings over `late_after` seconds behind the high-water mark to the `late` table.

    The high-water mark is the maximum event time previously received from the same device.
    Future-dated readings, caused by clock skew, do not advance it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after: int = LATE_THRESHOLD_SECONDS
    ) -> None:
        super().__init__(spark, folder)
        self.late_after = late_after
        reading_schema = f"{READING_SCHEMA}, arrived_at timestamp"
        journal_schema = f"{reading_schema}, hour bigint, mark bigint"
        self.readings = Journal(
            spark, f"{folder}/readings", journal_schema, "device_id"
        )
        self.marks = HourlyHistory(spark, f"{folder}/marks", "mark bigint")
        self.late = UpsertTable(
            spark,
            f"{folder}/late",
            f"{ROW_ID_SCHEMA}, {reading_schema}, high_mark bigint, seconds_late bigint",
            ROW_ID,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        mark = when(col("event_time") <= unix_seconds("arrived_at"), col("event_time"))
        hour = epoch_hour(col("arrived_at"))
        return filter_valid_readings(source).withColumns({"hour": hour, "mark": mark})

    def process(self, batch: DataFrame, batch_key: str) -> None:
        new_readings = self.readings.record(batch, batch_key)
        replay = ReplayWindow(self.readings, new_readings)
        readings = replay.reopened().where(col("hour").isNotNull())
        with cached(
            self._hourly_marks(readings, replay.settled(self.marks))
        ) as hourly_marks:
            self.late.upsert(self._late_among(readings, hourly_marks), batch_key)
            self.marks.record(hourly_marks, batch_key)

    def result(self) -> DataFrame:
        return self.late.read().drop(*ROW_ID)

    def _late_among(self, readings: DataFrame, hourly_marks: DataFrame) -> DataFrame:
        # Each hour's initial high-water mark has a null arrival time, so it sorts first. Ties are
        # broken by ascending event time so simultaneous arrivals cannot make each other late.
        initial_marks = hourly_marks.select(
            *DEVICE_HOUR, col("opening_mark").alias("mark")
        ).dropna()
        timeline = union_all([readings, initial_marks])
        ordered = Sequences.of(
            timeline, DEVICE_HOUR, ["arrived_at", "event_time"], sizes=hourly_marks
        )
        with_marks = ordered.running_max(high_mark=col("mark")).rows()
        with_lag = with_marks.withColumn(
            "seconds_late", col("high_mark") - col("event_time")
        )
        return with_lag.where(col("seconds_late") > self.late_after)

    def _hourly_marks(self, readings: DataFrame, prior_marks: DataFrame) -> DataFrame:
        """Compute the row count (`size`) and final high-water mark (`mark`) per device and hour.

        `opening_mark` is the previous mark, or null if it makes none of the hour's readings late.
        """
        hourly_stats = readings.groupBy(*DEVICE_HOUR).agg(
            count("*").alias("size"),
            F.max("mark").alias("mark"),
            F.min("event_time").alias("oldest"),
        )
        # With one row per device and hour, hot devices cause no skew, so a plain window is enough.
        window = Window.partitionBy("device_id").orderBy("hour")
        prev_mark = F.max("mark").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        marks = union_all([hourly_stats, prior_marks]).select(
            *DEVICE_HOUR,
            "size",
            greatest(prev_mark, "mark").alias("mark"),
            when(prev_mark - col("oldest") > self.late_after, prev_mark).alias(
                "opening_mark"
            ),
        )
        return marks.where(col("size").isNotNull())


class AnomalyBatteryJoin(StreamJob):
    """As-of join each anomaly to its device's latest battery level within `lookback` seconds.

    Build the source with `combine(readings, points)`. Either side may arrive first: an anomaly is
    written immediately and updated if a better-matching battery point arrives later.
    """

    def __init__(self, spark: SparkSession, folder: str, lookback: int = 300) -> None:
        super().__init__(spark, folder)
        self.lookback = lookback
        battery_schema = "battery_time timestamp, battery_level double"
        self.events = Journal(
            spark,
            f"{folder}/events",
            f"{READING_SCHEMA}, {battery_schema}, write_id bigint, slot bigint",
            sort_column="slot",
        )
        self.joined = UpsertTable(
            spark,
            f"{folder}/joined",
            f"{ROW_ID_SCHEMA}, {READING_SCHEMA}, {battery_schema}",
            ROW_ID,
        )

    @staticmethod
    def combine(readings: DataFrame, points: DataFrame) -> DataFrame:
        """Union anomalies and battery points into one stream so they share a checkpoint.

        A point's `event_time` is its timestamp rounded up to a whole second.
        """
        device_id = col("device_tag").try_cast("bigint")
        ceil_seconds = -int_div(floor_to(-unix_micros("point_time"), MICROS), MICROS)
        battery_points = points.where(
            (col("measurement") == SENSOR_MEASUREMENT)
            & (col("field_name") == "battery_level")
            & (device_id.cast("string") == col("device_tag"))
        ).select(
            device_id.alias("device_id"),
            ceil_seconds.alias("event_time"),
            col("point_time").alias("battery_time"),
            col("field_value").alias("battery_level"),
            "write_id",
        )
        anomalies = (
            filter_valid_readings(readings).where(is_anomaly()).select(*READING_FIELDS)
        )
        return union_all([anomalies, battery_points])

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.withColumn("slot", floor_to(col("event_time"), self.lookback))

    def process(self, batch: DataFrame, batch_key: str) -> None:
        new_events = self.events.record(batch, batch_key)
        is_point = col("battery_time").isNotNull()
        # A battery point can match anomalies in its own time bucket (`slot`) and the next one.
        anomalies = self._stored_around(new_events, (0, 1)).where(~is_point)
        points = self._stored_around(new_events, (-1, 0, 1)).where(is_point)
        matched = asof_join(
            anomalies.select(*ROW_ID, *READING_FIELDS),
            points.select(
                "device_id", "event_time", "battery_time", "write_id", "battery_level"
            ),
            ["device_id"],
            event_time=col("event_time"),
            fact_time=col("event_time"),
            max_age=self.lookback,
            ties=["battery_time", "write_id"],
        )
        # Point times were rounded up to whole seconds, so a match may be just outside the lookback.
        in_lookback = (
            unix_seconds("match.battery_time") >= col("event_time") - self.lookback
        )
        battery = when(in_lookback, col("match"))
        columns = {name: battery[name] for name in ("battery_time", "battery_level")}
        self.joined.upsert(matched.withColumns(columns), batch_key)

    def result(self) -> DataFrame:
        return self.joined.read().drop(*ROW_ID)

    def _stored_around(
        self, new_events: DataFrame, offsets: tuple[int, ...]
    ) -> DataFrame:
        """Read stored events at the given bucket `offsets` from each device's new events."""
        if not self.events.has_past():
            return new_events
        buckets = array(
            *(try_add("slot", lit(offset * self.lookback)) for offset in offsets)
        )
        return self.events.read(
            among=new_events.select("device_id", explode(buckets).alias("slot"))
        )
