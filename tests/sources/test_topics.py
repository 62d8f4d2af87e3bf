"""Tests for Kafka record mapping and options. No broker or real connector is used."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from flowline.session import settings
from flowline.sources import topics
from flowline.sources.jdbc import JdbcTable
from flowline.sources.locations import open_table, open_topic, subscribe
from flowline.sources.topics import from_kafka_records, to_kafka_records
from flowline.streaming.enrichment import Enrichment, SnapshotCache
from tests.support import assert_rows_equal, utc_from_epoch, create_df

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


class SingleMessageReader(SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        records = [
            (None, b'{"device_id": 1, "reading_value": 20}', 0, 0, utc_from_epoch(5))
        ]
        return iter(records[start["next"] :]), {"next": 1}

    def readBetweenOffsets(self, start, end):
        return self.read(start)[0]


class FilePerMessageWriter(DataSourceWriter):
    def __init__(self, options):
        self.prefix = f"{options['outbox']}/{options['topic']}"

    def write(self, records):
        for record in records:
            Path(f"{self.prefix}-{uuid.uuid4()}").write_bytes(record.value)
        return WriterCommitMessage()


class FakeKafkaDataSource(DataSource):
    """Fake source and sink that use the Kafka connector's columns."""

    @classmethod
    def name(cls):
        return "fake_kafka"

    def schema(self):
        return KAFKA_RECORD_SCHEMA

    def simpleStreamReader(self, schema):
        return SingleMessageReader()

    def writer(self, schema, overwrite):
        return FilePerMessageWriter(self.options)


def test_streaming_job_consumes_and_publishes_kafka_messages(
    spark, tmp_path, monkeypatch
):
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "CONNECTOR", FakeKafkaDataSource.name())
    output_topic = topics.KafkaTopic(
        spark, "host", "processed", {"outbox": str(tmp_path)}
    )
    features_df = create_df(spark, "feature_writes", [(1, 1, 30.0, 80.0, 0)])
    cache = SnapshotCache(spark, str(tmp_path / "cache"), lambda: features_df)
    job = Enrichment(spark, str(tmp_path), cache, output_topic)
    query = job.start(
        subscribe(spark, "kafka://host/readings"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    [message_file] = tmp_path.glob("processed-*")
    assert list(json.loads(message_file.read_text()).values()) == [1, 20.0, 0.25, 30.0]


def test_converts_between_kafka_records_and_messages(spark):
    records_df = create_df(
        spark, KAFKA_RECORD_SCHEMA, [(None, "é".encode(), 2, 2**40, utc_from_epoch(5))]
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == create_df(spark, "sensor_messages", []).dtypes
    assert_rows_equal(messages_df, [(2, 2**40, utc_from_epoch(5), "é")])
    assert to_kafka_records(messages_df, "b7").first() == (
        "é".encode(),
        [("batch_key", b"b7")],
    )


def test_open_topic_parses_bootstrap_servers_and_topic_from_url(spark):
    with settings(spark, {"spark.flowline.topic.maxOffsetsPerTrigger": "500"}):
        topic = open_topic(spark, "kafka://one:9092,two:9092/sensor_readings")
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "sensor_readings",
        "startingOffsets": "latest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "500",
    }


def test_open_table_uses_settings_for_jdbc_dialect(spark):
    jdbc_conf = {
        "spark.flowline.jdbc.mysql.user": "shop",
        "spark.flowline.jdbc.postgresql.user": "bi",
    }
    with settings(spark, jdbc_conf):
        table = open_table(spark, "jdbc:mysql://host/shop#orders", "id bigint")
    assert table == JdbcTable(
        spark, "jdbc:mysql://host/shop", "orders", {"user": "shop"}
    )
    with pytest.raises(ValueError, match="#<table>"):
        open_table(spark, "jdbc:mysql://host/shop", "id bigint")
