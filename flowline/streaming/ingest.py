"""Ingest the sensor topic into sinks for clean readings, anomalies, points and dead letters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from flowline.functions.logic import first_matching_label
from flowline.operators.cleaning import TimePolicy, resolve_event_time, all_not_null
from flowline.operators.quality import broken_rule_names, enforce, passes_all_rules
from flowline.operators.unions import union_all
from flowline.plans.sensors.readings import (
    ANOMALY_THRESHOLD,
    RANGE_RULES,
    READING_FIELDS,
    READING_SCHEMA,
    SENSOR_SUITE,
    decode_measurements,
    decode_readings,
    is_anomaly,
)
from flowline.plans.sensors.repair import repair_messages
from flowline.plans.series.points import POINT_KEY, to_points
from flowline.sources.files import BatchFolder
from flowline.sources.locations import open_table
from flowline.sources.tables import Sink, VersionedTable, open_latest_by_key_table
from flowline.sources.topics import MESSAGE_ORDER, MESSAGE_ORDER_SCHEMA
from flowline.streaming.base import StreamJob
from flowline.workspace import cached

DEAD_LETTER_SCHEMA = "partition_no bigint, log_offset bigint, reason string, field_name string, payload string"


def outcome() -> Column:
    """Classify a decoded message as "incomplete", "out_of_range" or "accepted"."""
    return (
        when(~all_not_null(READING_FIELDS), "incomplete")
        .when(~passes_all_rules(SENSOR_SUITE), "out_of_range")
        .otherwise("accepted")
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the invalid messages with the rejection `reason`, failing field and payload."""

    def build_error(reason: str, column: str | None) -> Column:
        payload_field = "timestamp" if column == "event_time" else column
        return struct(
            lit(reason).alias("reason"),
            lit(payload_field).cast("string").alias("field_name"),
        )

    first_error = first_matching_label(
        [
            (~col("well_formed"), build_error("malformed", None)),
            *(
                (col(name).isNull(), build_error("missing_field", name))
                for name in READING_FIELDS
            ),
            *(
                (rule.broken(), build_error("out_of_range", rule.column))
                for rule in RANGE_RULES
            ),
        ]
    )
    return (
        decode_readings(messages)
        .withColumn("fault", first_error)
        .where(col("fault").isNotNull())
        .select("partition_no", "log_offset", "fault.*", "payload")
    )


@dataclass(frozen=True)
class SensorSinks:
    """The sinks that `SensorIngest` writes readings to."""

    clean: Sink
    anomaly_files: Sink
    anomaly_table: Sink
    offenders: Sink

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        clean: str | None = None,
        anomaly_files: str | None = None,
        anomaly_table: str | None = None,
    ) -> SensorSinks:
        """Create sinks at the given locations, defaulting to Parquet under `root`."""
        return cls(
            BatchFolder(spark, clean or f"{root}/clean", READING_SCHEMA),
            BatchFolder(
                spark, anomaly_files or f"{root}/anomaly_files", READING_SCHEMA
            ),
            open_table(spark, anomaly_table or f"{root}/anomaly_table", READING_SCHEMA),
            BatchFolder(
                spark, f"{root}/offenders", f"{READING_SCHEMA}, failed_rules string"
            ),
        )

    def accept(self, readings: DataFrame, threshold: float, batch_key: str) -> None:
        """Write valid readings to `clean`, and those above `threshold` to the anomaly sinks too."""
        clean = readings.select(*READING_FIELDS)
        anomalies = clean.where(is_anomaly(threshold))
        self.clean.append(clean, batch_key)
        self.anomaly_files.append(anomalies, batch_key)
        self.anomaly_table.append(anomalies, batch_key)


class SensorIngest(StreamJob):
    """Validate the sensor topic and fan out to all sinks from a single read.

    Incomplete messages are dropped and out-of-range readings are quarantined. With `strict`, an
    out-of-range reading fails the job before any of its batch is written. Sink errors also fail
    the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sinks: SensorSinks | None = None,
        threshold: float = ANOMALY_THRESHOLD,
        strict: bool = False,
    ) -> None:
        super().__init__(spark, folder)
        self.sinks = sinks or SensorSinks.under(spark, folder)
        self.threshold = threshold
        self.strict = strict

    def prepare(self, source: DataFrame) -> DataFrame:
        decoded = decode_readings(source)
        return decoded.select(*READING_FIELDS, "arrived_at", outcome().alias("outcome"))

    def process(self, batch: DataFrame, batch_key: str) -> None:
        with cached(batch):
            self.deliver(batch, batch_key)

    def deliver(self, batch: DataFrame, batch_key: str) -> None:
        """Write a cached batch to the sinks."""
        out_of_range = batch.where(col("outcome") == "out_of_range").select(
            *READING_FIELDS
        )
        if self.strict:
            enforce(out_of_range, SENSOR_SUITE, f"sensor batch {batch_key}")
        quarantined = out_of_range.withColumn(
            "failed_rules", broken_rule_names(SENSOR_SUITE)
        )
        self.sinks.offenders.append(quarantined, batch_key)
        self.sinks.accept(
            batch.where(col("outcome") == "accepted"), self.threshold, batch_key
        )

    def result(self) -> DataFrame:
        """Return the union of the three sinks for accepted readings, labelled by `sink`."""
        sinks = {
            "clean": self.sinks.clean,
            "anomaly_files": self.sinks.anomaly_files,
            "anomaly_table": self.sinks.anomaly_table,
        }
        return union_all(
            sink.read().select(lit(name).alias("sink"), *READING_FIELDS)
            for name, sink in sinks.items()
        )


class DeadLetterReplay(StreamJob):
    """Replay repairable dead letters into the sinks and write the rest to `remaining`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sinks: SensorSinks,
        threshold: float = ANOMALY_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self.sinks = sinks
        self.threshold = threshold
        self.remaining = BatchFolder(spark, f"{folder}/remaining", DEAD_LETTER_SCHEMA)
        schema = f"partition_no bigint, log_offset bigint, recovered boolean, {READING_SCHEMA}"
        self.outcomes = VersionedTable(spark, f"{folder}/outcomes", schema)

    def prepare(self, source: DataFrame) -> DataFrame:
        return repair_messages(source)

    def process(self, batch: DataFrame, batch_key: str) -> None:
        with cached(batch):
            self.sinks.accept(batch.where("recovered"), self.threshold, batch_key)
            unrecovered = batch.where(~col("recovered")).drop(
                "recovered", *READING_FIELDS
            )
            self.remaining.append(unrecovered, batch_key)
            self.outcomes.append(batch, batch_key)

    def result(self) -> DataFrame:
        return self.outcomes.read()


class PointIngest(StreamJob):
    """Upsert measurements as time-series points, keeping the latest message per device and second.

    A missing event time defaults to `run_time`, or to the batch timestamp if that is not set.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run_time: datetime | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.run_time = run_time
        schema = (
            "measurement string, device_tag string, field_name string, point_time timestamp, "
            f"field_value double, {MESSAGE_ORDER_SCHEMA}"
        )
        self.points = open_latest_by_key_table(
            spark, f"{folder}/points", schema, POINT_KEY, MESSAGE_ORDER, "point_time"
        )

    def start_from(self, points: DataFrame) -> None:
        """Seed a new table with `points`, one per key; any message for that key overwrites it."""
        if self.points.version() == 0:
            seed_points = points.withColumns(dict.fromkeys(MESSAGE_ORDER, lit(None)))
            self.points.append(seed_points, merged=True)

    def prepare(self, source: DataFrame) -> DataFrame:
        readings = decode_measurements(source)
        return to_points(
            resolve_event_time(readings, TimePolicy.OWN_OR_RUN_TIME, self.run_time)
        )

    def process(self, batch: DataFrame, batch_key: str) -> None:
        self.points.append(batch, batch_key)

    def result(self) -> DataFrame:
        return self.points.read().drop(*MESSAGE_ORDER)
