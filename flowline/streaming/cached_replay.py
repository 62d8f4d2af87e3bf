"""Replay a stored topic through cached enrichment against point-in-time feature store state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from flowline.functions.numbers import int_div
from flowline.functions.times import MICROS
from flowline.operators.asof import asof_join
from flowline.operators.joins import semi_join, anti_join, lookup
from flowline.operators.ranking import keep_last
from flowline.operators.renewals import find_renewals
from flowline.operators.unions import union_all
from flowline.plans.features.store import (
    ENRICHED_SCHEMA,
    FEATURES,
    MAX_FEATURE_AGE,
    WRITE_ORDER,
    add_enrichment_columns,
)
from flowline.plans.sensors.readings import decode_measurements
from flowline.sources.tables import REMEMBERED_BATCHES, UpsertTable, VersionedTable
from flowline.sources.topics import MESSAGE_ORDER_SCHEMA, UpsertMessageFolder
from flowline.streaming.base import StreamJob
from flowline.streaming.features import FeatureStoreUpdater
from flowline.streaming.journal import ROW_ID, ROW_ID_SCHEMA, Journal
from flowline.workspace import cached, materialize

_CACHE_ENTRY_SCHEMA = (
    "device_id bigint, fetched bigint, avg_reading double, max_reading double"
)
_SERVED_SCHEMA = (
    f"{ROW_ID_SCHEMA}, partition_no bigint, log_offset bigint, {ENRICHED_SCHEMA}, "
    "fetched bigint, max_reading double"
)
# Upper bound on the number of seconds between the Unix epoch and any timestamp.
_AGES = 2**44


class CachedReplay(StreamJob):
    """Enrich messages from a per-device feature cache with a TTL of `max_age` seconds.

    Message arrival time drives the replay clock, and `writes` take effect at their `feature_time`.
    Each batch is split into `steps` time buckets, with the store updated between them. A message
    that predates its device's last fetch causes all of that device's messages to be reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        writes: DataFrame,
        max_age: int = MAX_FEATURE_AGE,
        steps: int = 1,
    ) -> None:
        if not 1 <= steps <= REMEMBERED_BATCHES:
            raise ValueError(
                f"steps must be from 1 to {REMEMBERED_BATCHES}, not {steps}"
            )
        super().__init__(spark, folder)
        self.writes = writes
        self.lifetime = max_age * MICROS
        self.steps = steps
        message_schema = (
            f"device_id bigint, {MESSAGE_ORDER_SCHEMA}, reading_value double"
        )
        self.messages = Journal(
            spark, f"{folder}/messages", message_schema, "device_id"
        )
        self.store = FeatureStoreUpdater(spark, f"{folder}/store").current
        self.store_clock = VersionedTable(
            spark, f"{folder}/store/clock", "second bigint"
        )
        self.cache = UpsertTable(
            spark, f"{folder}/cache", _CACHE_ENTRY_SCHEMA, ["device_id"]
        )
        self.served = UpsertTable(
            spark, f"{folder}/served", _SERVED_SCHEMA, ROW_ID, "write_no"
        )
        self.topic = UpsertMessageFolder(spark, f"{folder}/processed_readings")

    def prepare(self, source: DataFrame) -> DataFrame:
        return decode_measurements(source)

    def process(self, batch: DataFrame, batch_key: str) -> None:
        arrival_time = unix_seconds("arrived_at")
        with cached(batch):
            min_time, max_time = batch.agg(
                F.min(arrival_time), F.max(arrival_time)
            ).first()
            if min_time is None:
                return
            bucket = int_div(
                (arrival_time - min_time) * self.steps, max_time - min_time + 1
            )
            for step, end_time in sorted(
                batch.groupBy(bucket).agg(F.max(arrival_time)).collect()
            ):
                self._step(batch.where(bucket == step), end_time, f"{batch_key}-{step}")

    def result(self) -> DataFrame:
        enriched = self.served.read().withColumn(
            "fetched_at", timestamp_micros("fetched")
        )
        return enriched.drop(*ROW_ID, "fetched", "max_reading")

    def _step(self, messages: DataFrame, end_time: int, step_key: str) -> None:
        """Enrich `messages`, then advance the store to `end_time`, their last arrival second."""
        if self.store_clock.has_batch(step_key):
            return
        new_messages = self.messages.record(messages, step_key)
        store_time = lit(self.store_clock.read().agg(F.max("second")).first()[0])
        time = col("feature_time")
        pending_writes = self.writes.where(
            (store_time.isNull() | (time > store_time)) & (time <= end_time)
        )
        if not self.served.has_batch(step_key):
            self.served.upsert(
                self._serve(new_messages, pending_writes, store_time), step_key
            )
        enriched = self.served.read_batch(step_key)
        self.topic.publish(
            self.served.read(among=enriched.select("write_no")), ENRICHED_SCHEMA
        )
        entries = enriched.select("device_id", "fetched", *FEATURES)
        self.cache.upsert(keep_last(entries, ["device_id"], ["fetched"]), step_key)
        self.store.append(pending_writes, step_key)
        self.store_clock.append(
            self.spark.range(end_time, end_time + 1, 1, 1).toDF("second"), step_key
        )

    def _serve(
        self, messages: DataFrame, pending_writes: DataFrame, store_time: Column
    ) -> DataFrame:
        arrival_micros = unix_micros("arrived_at")
        entry_key = ["device_id", "fetched"]
        entries = self.cache.read(among=messages.select("device_id"))
        feature_sources = [pending_writes]
        if self.messages.has_past():
            # Materialize to avoid rebroadcasting the batch's device IDs on every scan.
            entries = materialize(entries)
            feature_sources.append(
                materialize(self.store.read(among=messages.select("device_id")))
            )
            late = messages.where(unix_seconds("arrived_at") <= store_time)
            if not late.isEmpty():
                feature_sources.append(semi_join(self.writes, late, ["device_id"]))
                before_fetch = lookup(late, entries, ["device_id"]).where(
                    arrival_micros < col("fetched")
                )
                replay_devices = materialize(
                    before_fetch.select("device_id").distinct()
                )
                entries = anti_join(entries, replay_devices, ["device_id"])
                unaffected = anti_join(messages, replay_devices, ["device_id"])
                messages = unaffected.unionByName(
                    self.messages.read(among=replay_devices)
                )

        requests = entries.select(*entry_key).union(
            messages.select("device_id", arrival_micros)
        )
        refresh_times = find_renewals(requests, ["device_id"], "fetched", self.lifetime)
        new_entries = asof_join(
            materialize(anti_join(refresh_times, entries, entry_key)),
            union_all(feature_sources),
            ["device_id"],
            event_time=unix_seconds(timestamp_micros("fetched")),
            fact_time=greatest("feature_time", lit(-_AGES)),
            max_age=2 * _AGES,
            ties=WRITE_ORDER,
        ).select(*entry_key, *(col("match")[name].cast("double") for name in FEATURES))
        matched = asof_join(
            messages,
            materialize(entries.union(new_entries)),
            ["device_id"],
            event_time=arrival_micros,
            fact_time=col("fetched"),
            max_age=self.lifetime,
        )
        return add_enrichment_columns(matched.select("*", "match.*").drop("match"))
