"""Message topic sources and sinks. Jobs read partition_no, log_offset, arrived_at and payload."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct

from flowline import filesystem
from flowline.operators.cleaning import conform_to_schema
from flowline.operators.messages import encode_json
from flowline.sources.files import BatchFolder, create_overwrite_writer
from flowline.sources.tables import Sink

CONNECTOR = "kafka"

# Sort columns that define message arrival order across all partitions.
MESSAGE_ORDER = ("arrived_at", "partition_no", "log_offset")
MESSAGE_ORDER_SCHEMA = "arrived_at timestamp, partition_no bigint, log_offset bigint"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source and sink. Requires Spark's Kafka connector package.

    `options`, such as maxOffsetsPerTrigger or security settings, are passed to the connector as is.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, starting_offsets: str = "latest") -> DataFrame:
        """Read the topic as a stream. An existing checkpoint overrides `starting_offsets`."""
        reader = self.spark.readStream.format(CONNECTOR)
        return from_kafka_records(
            reader.options(**self.read_options(starting_offsets)).load()
        )

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        reader = self.spark.read.format(CONNECTOR)
        return from_kafka_records(
            reader.options(**self.read_options("earliest")).load()
        )

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the connector options for reading the topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # Split offset ranges so a topic with few partitions still uses every core.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def append(self, df: DataFrame, batch_key: str) -> None:
        """Publish the payloads without a message key.

        Delivery is at-least-once: a replayed batch is published again with the same `batch_key`
        header.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        writer = to_kafka_records(df, batch_key).write.format(CONNECTOR).mode("append")
        writer.options(**options).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame, batch_key: str) -> DataFrame:
    """Convert messages to Kafka records with a `batch_key` header."""
    header = struct(
        lit("batch_key").alias("key"), lit(batch_key).cast("binary").alias("value")
    )
    value = col("payload").cast("binary")
    return messages.select(value.alias("value"), array(header).alias("headers"))


def open_message_folder(spark: SparkSession, path: str) -> BatchFolder:
    """Open a file-backed output topic: UTF-8 text files with one payload per line."""
    return BatchFolder(spark, path, "payload string", "text")


@dataclass(frozen=True)
class UpsertMessageFolder:
    """A file-backed topic that supports updating messages without creating duplicates.

    Messages are partitioned by the `write_no` that first published them, and an update
    overwrites that partition.
    """

    spark: SparkSession
    path: str

    def publish(self, df: DataFrame, schema: str) -> None:
        """Write the DDL `schema` columns as JSON. `df` must contain whole `write_no` partitions."""
        messages = encode_json(
            conform_to_schema(df, f"write_no bigint, {schema}"), beside=["write_no"]
        )
        writer = create_overwrite_writer(messages).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("write_no").save(self.path, "text")

    def read(self) -> DataFrame:
        """Read all message payloads."""
        paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        return self.spark.read.load(paths, "text", "payload string").select("payload")


def read_published(topic: Sink | UpsertMessageFolder, schema: str) -> DataFrame:
    """Read the JSON payloads published to `topic` and parse them with the DDL `schema`."""
    return topic.read().select(inline(array(from_json("payload", schema))))
