"""Feature updates and enrichment in one job, with features refreshed once per arrival hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit

from flowline.functions.times import epoch_hour
from flowline.operators.cleaning import conform_to_schema
from flowline.operators.joins import semi_join, lookup
from flowline.operators.messages import encode_json
from flowline.operators.sequences import Sequences
from flowline.operators.smoothing import halve, with_decayed_sum
from flowline.plans.features.store import ENRICHED_SCHEMA, add_enrichment_columns
from flowline.plans.sensors.readings import decode_measurements
from flowline.sources.locations import is_kafka, open_topic
from flowline.sources.topics import (
    MESSAGE_ORDER,
    MESSAGE_ORDER_SCHEMA,
    UpsertMessageFolder,
    read_published,
)
from flowline.streaming.base import StreamJob
from flowline.streaming.journal import DEVICE_HOUR, HourlyHistory, Journal, ReplayWindow

_PUBLISHED_SCHEMA = f"partition_no bigint, log_offset bigint, {ENRICHED_SCHEMA}"
_FEATURE_SCHEMA = (
    "opening_avg double, opening_max double, avg_reading double, max_reading double"
)


def compute_hourly_features(
    messages: DataFrame, prior_features: DataFrame
) -> DataFrame:
    """Compute each device's features at the start and end of every hour in which it has messages.

    `prior_features` holds each device's latest end-of-hour features before `messages`, if any.
    Messages are pre-aggregated by hour, so the window functions process one row per device-hour.
    """
    ranked = Sequences.of(
        messages, DEVICE_HOUR, MESSAGE_ORDER, descending=True
    ).numbered("age")
    hourly_aggregates = (
        ranked.rows()
        .groupBy(*DEVICE_HOUR)
        .agg(
            count("*").alias("halvings"),
            F.sum(halve(col("reading_value"), col("age"))).alias("gain"),
            greatest(F.max("reading_value"), lit(0.0)).alias("peak"),
        )
        .union(
            prior_features.select(*DEVICE_HOUR, lit(0), "avg_reading", "max_reading")
        )
    )
    window = Window.partitionBy("device_id").orderBy("hour")
    cumulative = hourly_aggregates.withColumns(
        {
            "applied": F.sum("halvings").over(window),
            "max_reading": F.max("peak").over(window),
        }
    )
    opening_columns = {
        "opening_avg": lag("avg_reading").over(window),
        "opening_max": lag("max_reading").over(window),
    }
    features = with_decayed_sum(
        cumulative, ["device_id"], "applied", col("gain"), "avg_reading"
    )
    return features.withColumns(opening_columns).where(col("halvings") > 0)


class HourlyEnrichment(StreamJob):
    """Enrich each message with its device's features as of the start of its arrival hour.

    Late data for a past hour changes the features of all subsequent hours. A folder sink upserts
    the affected messages, so it holds each message once. Kafka is append-only, so there they are
    republished with a higher `revision`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, publish_to: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        target = publish_to or f"{folder}/processed_readings"
        self.topic = (open_topic if is_kafka(target) else UpsertMessageFolder)(
            spark, target
        )
        schema = f"device_id bigint, hour bigint, {MESSAGE_ORDER_SCHEMA}, reading_value double"
        self.messages = Journal(spark, f"{folder}/messages", schema, "device_id")
        self.features = HourlyHistory(spark, f"{folder}/features", _FEATURE_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        return decode_measurements(source).withColumn(
            "hour", epoch_hour(col("arrived_at"))
        )

    def process(self, batch: DataFrame, batch_key: str) -> None:
        new_messages = self.messages.record(batch, batch_key)
        replay_window = ReplayWindow(self.messages, new_messages)
        affected = replay_window.reopened()
        updated_features = compute_hourly_features(
            affected, replay_window.settled(self.features)
        )
        hourly_features = self.features.record(updated_features, batch_key)

        revision = self.messages.version() - 1
        is_outdated = (col("write_no") < revision) & (col("hour") > col("first_hour"))
        outdated = affected.where(is_outdated).drop("first_hour")
        if not isinstance(self.topic, UpsertMessageFolder):
            enriched = conform_to_schema(
                _enrich_messages(new_messages.unionByName(outdated), hourly_features),
                _PUBLISHED_SCHEMA,
            )
            versioned = enriched.withColumn("revision", lit(revision))
            self.topic.append(encode_json(versioned), batch_key)
            return
        to_publish = new_messages
        if revision and not outdated.isEmpty():
            earlier_writes = semi_join(
                self.messages.read(), outdated, ["write_no"], "write_no"
            )
            to_publish = new_messages.unionByName(earlier_writes)
            hourly_features = self.features.hours.read(
                among=to_publish.select(*DEVICE_HOUR)
            )
        self.topic.publish(
            _enrich_messages(to_publish, hourly_features), _PUBLISHED_SCHEMA
        )

    def result(self) -> DataFrame:
        return read_published(self.topic, _PUBLISHED_SCHEMA)


def _enrich_messages(messages: DataFrame, hourly_features: DataFrame) -> DataFrame:
    opening_features = hourly_features.select(
        *DEVICE_HOUR,
        col("opening_avg").alias("avg_reading"),
        col("opening_max").alias("max_reading"),
    )
    return add_enrichment_columns(lookup(messages, opening_features, DEVICE_HOUR))
