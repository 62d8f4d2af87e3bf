"""Strict validation, in which one invalid reading quarantines its whole device-hour group."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, zeroifnull

from flowline.functions.times import HOUR, epoch_hour
from flowline.operators.cleaning import drop_null_rows
from flowline.operators.joins import lookup
from flowline.operators.quality import first_broken_rule_no, rule_name
from flowline.plans.sensors.readings import RANGE_RULES, READING_FIELDS, READING_SCHEMA
from flowline.sources.tables import MergeTable, UpsertTable, VersionedTable
from flowline.streaming.base import StreamJob
from flowline.streaming.journal import ROW_ID, ROW_ID_SCHEMA, Journal
from flowline.workspace import materialize

_GROUP_KEY = ("device_id", "hour")
_GROUP_STATS_SCHEMA = (
    "device_id bigint, hour bigint, row_count bigint, rule_no int, last_arrival bigint"
)
_BUFFERED_SCHEMA = f"{READING_SCHEMA}, arrived_at timestamp, hour bigint"


def _aggregate_group_stats(lots: DataFrame) -> DataFrame:
    return lots.groupBy(*_GROUP_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.min("rule_no").alias("rule_no"),
        F.max("last_arrival").alias("last_arrival"),
    )


def _with_failed_rule(lots: DataFrame) -> DataFrame:
    return lots.withColumn("failed_rule", rule_name(RANGE_RULES, col("rule_no")))


class ReadingQualityGate(StreamJob):
    """Buffer readings, grouped by device and arrival hour, until each group is complete.

    A group is written to `clean` if all its readings are in range and to `withheld` otherwise.
    It is released once the stream is `grace` past the end of its hour or, without a grace period,
    when `release` is called. A late reading causes its group to be re-evaluated; if that reading
    is invalid, the group is deleted from `clean`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.grace = grace
        self.held = Journal(spark, f"{folder}/held", _BUFFERED_SCHEMA)
        self.lots = MergeTable(
            spark,
            f"{folder}/lots",
            _GROUP_STATS_SCHEMA,
            _GROUP_KEY,
            _aggregate_group_stats,
            "hour",
        )
        self.undecided = VersionedTable(
            spark, f"{folder}/undecided", _GROUP_STATS_SCHEMA
        )
        output_schema = f"{ROW_ID_SCHEMA}, {_BUFFERED_SCHEMA}"
        self.clean = UpsertTable(spark, f"{folder}/clean", output_schema, ROW_ID)
        self.withheld = UpsertTable(
            spark, f"{folder}/withheld", f"{output_schema}, failed_rule string", ROW_ID
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        complete_readings = drop_null_rows(source, READING_FIELDS)
        return complete_readings.withColumn("hour", epoch_hour(col("arrived_at")))

    def process(self, batch: DataFrame, batch_key: str) -> None:
        readings = self.held.record(batch, batch_key)
        stats_columns = {
            "row_count": lit(1),
            "rule_no": first_broken_rule_no(RANGE_RULES),
            "last_arrival": unix_seconds("arrived_at"),
        }
        self.lots.append(readings.withColumns(stats_columns), batch_key)
        self.undecided.append(self.lots.read_batch(batch_key), batch_key)
        if self.grace is not None:
            latest_arrival = self.undecided.read().agg(F.max("last_arrival")).first()[0]
            if latest_arrival is not None:
                self.release(latest_arrival - int(self.grace.total_seconds()))

    def release(self, watermark: int | None = None) -> None:
        """Release pending groups whose hour ended by `watermark` (epoch seconds; all if None)."""
        is_due = lit(True) if watermark is None else col("hour") <= watermark - HOUR
        pending_groups = self.undecided.read()
        due_groups = pending_groups.where(is_due)
        min_hour = due_groups.agg(F.min("hour")).first()[0]
        if min_hour is None:
            return
        group_stats = (
            materialize(self.lots.read(among=due_groups.select(*_GROUP_KEY)))
            if self.held.has_past()
            else due_groups
        )
        recent_readings = self.held.read().where(col("hour") >= min_hour)
        readings = lookup(
            recent_readings, _with_failed_rule(group_stats), _GROUP_KEY, "inner"
        )
        has_failed = col("failed_rule").isNotNull()
        self.clean.upsert(readings, delete_where=has_failed, deleted_to=self.withheld)
        self.undecided.replace(pending_groups.where(~is_due))

    def result(self) -> DataFrame:
        """Return each group's row count, first failed rule and number of rows in `clean`."""
        released_counts = (
            self.clean.read(columns=_GROUP_KEY).groupBy(*_GROUP_KEY).count()
        )
        return lookup(
            _with_failed_rule(self.lots.read()), released_counts, _GROUP_KEY
        ).select(
            "device_id",
            timestamp_seconds("hour").alias("arrival_hour"),
            "row_count",
            "failed_rule",
            zeroifnull("count").alias("released_rows"),
        )
