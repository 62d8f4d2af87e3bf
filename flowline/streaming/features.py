"""Streaming jobs for incremental device feature updates and model scoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when, zeroifnull

from flowline.functions.numbers import finite_or_default
from flowline.operators.cleaning import (
    TimePolicy,
    conform_to_schema,
    resolve_event_time,
)
from flowline.operators.joins import anti_join
from flowline.operators.regression import LinearModel, predict_or_null
from flowline.operators.sequences import Sequences
from flowline.operators.smoothing import halve
from flowline.plans.features.history import filter_valid_readings
from flowline.plans.features.store import FEATURES, WRITE_ORDER
from flowline.plans.sensors.readings import decode_measurements
from flowline.sources.catalog import SCHEMAS
from flowline.sources.tables import UpsertTable, open_latest_by_key_table
from flowline.sources.topics import MESSAGE_ORDER, MESSAGE_ORDER_SCHEMA
from flowline.streaming.base import StreamJob
from flowline.streaming.journal import Journal
from flowline.workspace import materialize

_UPDATE_ORDER = (*MESSAGE_ORDER, "reading_value")
_ORDER_SCHEMA = f"{MESSAGE_ORDER_SCHEMA}, reading_value double"
_UPDATE_SCHEMA = f"device_id bigint, {_ORDER_SCHEMA}, event_time bigint"
# `initial_avg` is the device's seed average; `last` is the sort key of its latest update.
_STATE_SCHEMA = (
    "device_id bigint, avg_reading double, max_reading double, feature_time bigint, "
    f"applied bigint, initial_avg double, last struct<{_ORDER_SCHEMA}>"
)


def update_feature_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the new state of each device in `updates`. All updates must be newer than `state`.

    To handle skew, a hot device's readings are split across tasks and merged as partial sums.
    """
    newest_first = Sequences.of(updates, ["device_id"], _UPDATE_ORDER, descending=True)
    value = col("reading_value")
    recency_rank = col("age")

    def get_latest_value(name: str) -> Column:
        return F.max(when(recency_rank == 1, col(name))).alias(name)

    aggregates = (
        newest_first.numbered("age")
        .rows()
        .groupBy("device_id")
        .agg(
            count("*").alias("added"),
            F.sum(halve(value, recency_rank)).alias("gain"),
            F.max(value).alias("peak"),
            get_latest_value("event_time"),
            struct(*map(get_latest_value, _UPDATE_ORDER)).alias("last"),
        )
    )
    prev_avg = finite_or_default(col("avg_reading"), 0.0)
    return aggregates.join(state.drop("last"), "device_id", "left").select(
        "device_id",
        (halve(prev_avg, col("added")) + col("gain")).alias("avg_reading"),
        greatest(finite_or_default(col("max_reading"), 0.0), "peak").alias(
            "max_reading"
        ),
        col("event_time").alias("feature_time"),
        (zeroifnull("applied") + col("added")).alias("applied"),
        "initial_avg",
        "last",
    )


class FeatureUpkeep(StreamJob):
    """Update device features from sensor topic messages in arrival order.

    Features never expire. `time_policy` determines the `feature_time` set by each message.
    Messages are aggregated incrementally into a small per-device state. Only devices with an
    out-of-order message, however late, are recomputed from the full update journal.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time_policy: TimePolicy = TimePolicy.OWN_OR_ZERO,
        run_time: datetime | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.time_policy = time_policy
        self.run_time = run_time
        self.updates = Journal(spark, f"{folder}/updates", _UPDATE_SCHEMA, "device_id")
        self.features = UpsertTable(
            spark, f"{folder}/features", _STATE_SCHEMA, ["device_id"]
        )

    def start_from(self, initial_features: DataFrame) -> None:
        """Seed state from `initial_features` (one row per device) unless the job has run before."""
        if self.features.version() == 0:
            state = {
                "applied": lit(0),
                "initial_avg": col("avg_reading"),
                "last": lit(None),
            }
            self.features.upsert(initial_features.withColumns(state))

    def prepare(self, source: DataFrame) -> DataFrame:
        updates = resolve_event_time(
            decode_measurements(source), self.time_policy, self.run_time
        )
        return conform_to_schema(updates, _UPDATE_SCHEMA)

    def process(self, batch: DataFrame, batch_key: str) -> None:
        if self.features.has_batch(batch_key):
            return
        updates = self.updates.record(batch, batch_key)
        state = self.features.read(among=updates.select("device_id"))
        if self.updates.has_past():
            state, updates = self._rewound(materialize(state), updates)
        self.features.upsert(update_feature_state(state, updates), batch_key)

    def result(self, devices: DataFrame | None = None) -> DataFrame:
        """Return the current features, optionally filtered to `devices`."""
        current = self.features.read(among=devices)
        return current.select("device_id", *FEATURES, "feature_time", "applied")

    def _rewound(
        self, state: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Reset state and load the full update history for devices with out-of-order updates."""
        oldest = updates.groupBy("device_id").agg(
            F.min(struct(*_UPDATE_ORDER)).alias("oldest")
        )
        replay_devices = materialize(
            state.join(oldest, "device_id").where("oldest < last")
        )
        if replay_devices.isEmpty():
            return state, updates
        reset_state = replay_devices.drop("oldest").withColumns(
            {"avg_reading": col("initial_avg"), "applied": lit(0)}
        )
        history = self.updates.read(among=replay_devices.select("device_id"))
        return (
            anti_join(state, replay_devices, ["device_id"]).unionByName(reset_state),
            anti_join(updates, replay_devices, ["device_id"]).unionByName(history),
        )


class LiveScoring(StreamJob):
    """Update features from decoded readings and rescore the affected devices."""

    def __init__(
        self, spark: SparkSession, folder: str, model: LinearModel | None
    ) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.upkeep = FeatureUpkeep(spark, folder)
        self.predictions = UpsertTable(
            spark,
            f"{folder}/predictions",
            "device_id bigint, avg_reading double, max_reading double, prediction double",
            ["device_id"],
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        # Decoded readings have no partition or offset, so `reading_value` breaks arrival-time ties.
        null_log_position = {"partition_no": lit(None), "log_offset": lit(None)}
        updates = filter_valid_readings(source).withColumns(null_log_position)
        return conform_to_schema(updates, _UPDATE_SCHEMA)

    def process(self, batch: DataFrame, batch_key: str) -> None:
        self.upkeep.process(batch, batch_key)
        updated_features = self.upkeep.features.read_batch(batch_key)
        scored = updated_features.withColumn("prediction", predict_or_null(self.model))
        self.predictions.upsert(scored, batch_key)

    def result(self) -> DataFrame:
        return self.predictions.read()


class FeatureStoreUpdater(StreamJob):
    """Merge a stream of feature writes into a table, keeping the latest record per device."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.current = open_latest_by_key_table(
            spark,
            f"{folder}/current",
            SCHEMAS["feature_writes"],
            ["device_id"],
            WRITE_ORDER,
        )

    def process(self, batch: DataFrame, batch_key: str) -> None:
        self.current.append(batch, batch_key)

    def result(self) -> DataFrame:
        return self.current.read()
