"""Resolve location strings, such as command-line arguments, to tables and topics.

jdbc:postgresql://host/database#table    a database table
kafka://host:9092,host2:9092/topic       a Kafka topic
anything else                            a folder on any file system that Spark can access
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from flowline.sources.catalog import SCHEMAS
from flowline.sources.files import stream_files
from flowline.sources.jdbc import JdbcTable
from flowline.sources.tables import Sink, Table, VersionedTable
from flowline.sources.topics import KafkaTopic, open_message_folder


def _get_connector_options(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Read connector options from the Spark config, which keeps secrets off the command line."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def _open_jdbc_table(
    spark: SparkSession, location: str, split_column: str | None
) -> JdbcTable:
    url, _, table_name = location.rpartition("#")
    if not url:
        raise ValueError("a database location ends in #<table>")
    properties = _get_connector_options(
        spark, f"spark.flowline.jdbc.{url.split(':')[1]}."
    )
    return JdbcTable(spark, url, table_name, properties, split_column)


def _open_kafka_topic(spark: SparkSession, location: str) -> KafkaTopic:
    parsed_url = urlsplit(location)
    options = _get_connector_options(spark, "spark.flowline.topic.")
    return KafkaTopic(spark, parsed_url.netloc, parsed_url.path.lstrip("/"), options)


def is_kafka(location: str) -> bool:
    """Return whether `location` refers to a Kafka topic."""
    return location.startswith("kafka://")


def read_source(
    spark: SparkSession, location: str, split_column: str | None = None
) -> DataFrame:
    """Read all rows from a JDBC table or plain Parquet files."""
    if location.startswith("jdbc:"):
        return _open_jdbc_table(spark, location, split_column).read()
    return spark.read.parquet(location)


def open_table(
    spark: SparkSession, location: str, schema: str, split_column: str | None = None
) -> Table:
    """Open `location` as a JDBC table, or as a versioned Parquet table with the DDL `schema`."""
    if location.startswith("jdbc:"):
        return _open_jdbc_table(spark, location, split_column)
    return VersionedTable(spark, location, schema)


def subscribe(
    spark: SparkSession, location: str, starting_offsets: str = "latest"
) -> DataFrame:
    """Stream messages from a Kafka topic, or from the beginning of a landing folder."""
    if is_kafka(location):
        return _open_kafka_topic(spark, location).stream(starting_offsets)
    return stream_files(spark, location, SCHEMAS["sensor_messages"])


def open_topic(spark: SparkSession, location: str) -> Sink:
    """Open a Kafka topic or a message folder for publishing."""
    if is_kafka(location):
        return _open_kafka_topic(spark, location)
    return open_message_folder(spark, location)
