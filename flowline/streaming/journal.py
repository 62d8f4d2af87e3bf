"""Persisted stream history, for jobs that recompute earlier results when late data arrives."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id

from flowline.functions.times import HOUR
from flowline.operators.joins import lookup
from flowline.operators.ranking import keep_last, top_k
from flowline.sources.tables import MergeTable, VersionedTable, open_latest_by_key_table
from flowline.workspace import materialize

# Surrogate key that distinguishes duplicate rows, so that results can be updated row by row.
ROW_ID = ("write_no", "row_no")
ROW_ID_SCHEMA = "write_no bigint, row_no bigint"
DEVICE_HOUR = ("device_id", "hour")


class Journal(VersionedTable):
    """An append-only table that assigns each row a stable `ROW_ID`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sort_column: str | None = None,
    ) -> None:
        super().__init__(spark, path, f"{ROW_ID_SCHEMA}, {schema}", sort_column)

    def record(self, batch: DataFrame, batch_key: str) -> DataFrame:
        """Append a batch idempotently and return the stored rows."""
        id_columns = {
            "write_no": lit(self.version()),
            "row_no": monotonically_increasing_id(),
        }
        self.append(batch.withColumns(id_columns), batch_key)
        return self.read_batch(batch_key)

    def has_past(self) -> bool:
        """Return whether any batch was recorded before the latest one."""
        return self.version() > 1


class HourlyHistory:
    """End-of-hour snapshots of each device's values, for every hour in which it had rows.

    Each device's latest two snapshots are also stored in a separate table. An in-order batch
    needs only those, so its cost does not grow with the history.
    """

    def __init__(self, spark: SparkSession, folder: str, value_schema: str) -> None:
        schema = f"device_id bigint, hour bigint, revision bigint, {value_schema}"
        self.hours = open_latest_by_key_table(
            spark, f"{folder}/all", schema, DEVICE_HOUR, ["revision"], "hour"
        )
        self.recent = MergeTable(
            spark, f"{folder}/recent", schema, ["device_id"], self._last_two
        )

    def record(self, snapshots: DataFrame, batch_key: str) -> DataFrame:
        """Upsert a batch's hourly snapshots idempotently and return the stored rows."""
        versioned = snapshots.withColumn("revision", lit(self.hours.version()))
        self.hours.append(versioned, batch_key, merged=True)
        stored = self.hours.read_batch(batch_key)
        self.recent.append(stored, batch_key)
        return stored

    def before(self, first_hours: DataFrame) -> DataFrame:
        """Return the latest snapshot before `first_hour` for each device in `first_hours`."""

        def read_with_first_hour(table: MergeTable, devices: DataFrame) -> DataFrame:
            snapshots = table.read(among=devices.select("device_id"))
            return lookup(snapshots, first_hours, ["device_id"], "inner")

        is_unaffected = col("hour") < col("first_hour")
        snapshots = materialize(read_with_first_hour(self.recent, first_hours))
        late_devices = (
            snapshots.where(~is_unaffected)
            .groupBy("device_id")
            .count()
            .where("count = 2")
        )
        if not late_devices.isEmpty():
            snapshots = snapshots.unionByName(
                read_with_first_hour(self.hours, late_devices)
            )
        latest = keep_last(snapshots.where(is_unaffected), ["device_id"], ["hour"])
        return latest.drop("first_hour", "revision")

    @staticmethod
    def _last_two(snapshots: DataFrame) -> DataFrame:
        latest_revisions = keep_last(
            snapshots.repartition("device_id"), DEVICE_HOUR, ["revision"]
        )
        return top_k(latest_revisions, ["device_id"], [desc("hour")], 2, "age").drop(
            "age"
        )


class ReplayWindow:
    """Split each device's history at its earliest arrival `hour` in the latest batch.

    Earlier hours are unaffected; that hour and all later ones are recomputed. For an in-order
    stream, only the current hour is recomputed. Older hours are read only for devices with late
    data, so the journal should be sorted by device.
    """

    def __init__(self, journal: Journal, batch: DataFrame) -> None:
        self.journal = journal
        self.arrived = batch

    def reopened(self) -> DataFrame:
        """Return the journal rows to recompute: those at or after their device's `first_hour`."""
        if not self.journal.has_past():
            return self.arrived.withColumn("first_hour", col("hour"))
        # Use literal bounds so that predicate pushdown can skip all older files.
        hour = col("hour")
        first_hour = col("first_hour")
        earliest, latest = self._first_hours.agg(
            F.min(first_hour), F.max(first_hour)
        ).first()
        rows = self.journal.read().where(hour >= lit(earliest))
        if earliest is not None and earliest < (cutoff := latest - HOUR):
            late_devices = self._first_hours.where(first_hour < cutoff).select(
                "device_id"
            )
            older = self.journal.read(among=late_devices).where(
                hour.between(earliest, cutoff - 1)
            )
            rows = rows.where(hour >= cutoff).unionByName(older)
        joined = lookup(rows, self._first_hours, ["device_id"], "inner")
        return joined.where(hour >= first_hour)

    def settled(self, history: HourlyHistory) -> DataFrame:
        """Return the latest unaffected snapshot in `history` for each device in the batch."""
        if not self.journal.has_past():
            return history.recent.read().limit(0).drop("revision")
        return history.before(self._first_hours)

    @cached_property
    def _first_hours(self) -> DataFrame:
        return materialize(
            self.arrived.groupBy("device_id").agg(F.min("hour").alias("first_hour"))
        )
