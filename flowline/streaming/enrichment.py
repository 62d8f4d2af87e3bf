"""Enrich readings with stored device features and publish them."""

from __future__ import annotations

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowline.operators.cleaning import conform_to_schema
from flowline.operators.joins import anti_join, lookup
from flowline.operators.messages import encode_json
from flowline.plans.features.store import (
    ENRICHED_SCHEMA,
    MAX_FEATURE_AGE,
    enrich_readings,
)
from flowline.plans.sensors.readings import MEASUREMENT_FIELDS, decode_measurements
from flowline.sources.tables import Sink, UpsertTable, VersionedTable
from flowline.sources.topics import open_message_folder, read_published
from flowline.streaming.base import StreamJob
from flowline.workspace import cached, materialize

_CACHED_SCHEMA = "device_id bigint, avg_reading double, max_reading double"


@dataclass
class FeatureCache(ABC):
    """A feature cache backed by a table at `path`, with a TTL of `max_age` seconds.

    `read_store` returns features for all devices, or only for those in the DataFrame passed to it.
    """

    spark: SparkSession
    path: str
    read_store: Callable[..., DataFrame]
    max_age: float = MAX_FEATURE_AGE
    clock: Callable[[], float] = time.time

    @abstractmethod
    def features_for(self, readings: DataFrame) -> DataFrame:
        """Return one row per device, including every device in `readings` that has features."""


class SnapshotCache(FeatureCache):
    """A full snapshot of the feature store, refreshed when its TTL expires."""

    _taken_at = -math.inf

    def features_for(self, readings: DataFrame) -> DataFrame:
        snapshot = VersionedTable(self.spark, self.path, _CACHED_SCHEMA)
        now = self.clock()
        if now - self._taken_at >= self.max_age:
            snapshot.replace(self.read_store())
            self._taken_at = now
        return snapshot.read()


class DeviceCache(FeatureCache):
    """A per-device cache where each entry's TTL runs from its own fetch, even across restarts.

    Unlike `SnapshotCache`, a cache miss immediately fetches the device's current values from the
    store.
    """

    def features_for(self, readings: DataFrame) -> DataFrame:
        schema = f"{_CACHED_SCHEMA}, fetched_at double"
        entries = UpsertTable(self.spark, self.path, schema, ["device_id"])
        now = self.clock()
        devices = materialize(readings.select("device_id").distinct())
        hits = entries.read(among=devices).where(col("fetched_at") > now - self.max_age)
        misses = anti_join(devices, hits, ["device_id"])
        if misses.isEmpty():
            return hits
        fetched = lookup(misses, self.read_store(misses), ["device_id"])
        entries.upsert(fetched.withColumn("fetched_at", lit(now)))
        return entries.read(among=devices)


class Enrichment(StreamJob):
    """Normalize each measurement using its device's cached features and publish it as JSON."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cache: FeatureCache,
        topic: Sink | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.cache = cache
        self.topic = topic or open_message_folder(spark, f"{folder}/processed_readings")

    def prepare(self, source: DataFrame) -> DataFrame:
        return decode_measurements(source).select(*MEASUREMENT_FIELDS)

    def process(self, batch: DataFrame, batch_key: str) -> None:
        with cached(batch):
            enriched = enrich_readings(batch, self.cache.features_for(batch))
            self.topic.append(
                encode_json(conform_to_schema(enriched, ENRICHED_SCHEMA)), batch_key
            )

    def result(self) -> DataFrame:
        return read_published(self.topic, ENRICHED_SCHEMA)
