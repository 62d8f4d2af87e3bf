"""Entry points that run the main jobs against live databases, Kafka topics and landing directories.

See `flowline.sources.locations` for the table and topic location format. A streaming job with a
trigger `interval` such as "30 seconds" runs until it is stopped; without one it processes the
available data and exits.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowline.operators.cleaning import TimePolicy
from flowline.plans.consumers.offsets import LAG_THRESHOLD, group_backlog
from flowline.plans.features.store import MAX_FEATURE_AGE
from flowline.plans.models.device_regression import (
    SEED,
    TEST_FRACTION,
    build_labelled_examples,
    train,
)
from flowline.plans.orders.daily_load import run_daily_load, snapshot_table
from flowline.plans.orders.deliveries import (
    land_deliveries,
    read_deliveries,
    transform_deliveries,
    validate_files,
)
from flowline.plans.orders.processing import OrderZones, cast_order_columns
from flowline.plans.orders.warehouse import WAREHOUSE_SCHEMA, export_for_bi
from flowline.plans.sensors.readings import (
    ANOMALY_THRESHOLD,
    encode_readings,
    to_documents,
)
from flowline.plans.series.points import (
    SENSOR_FIELDS,
    SENSOR_MEASUREMENT,
    export_recent,
)
from flowline.sources.catalog import table_path
from flowline.sources.files import read_documents
from flowline.sources.locations import open_table, open_topic, read_source, subscribe
from flowline.sources.models import ModelStore
from flowline.sources.snapshots import write_extract
from flowline.streaming.base import stream_to_files
from flowline.streaming.enrichment import DeviceCache, Enrichment
from flowline.streaming.features import FeatureUpkeep
from flowline.streaming.hourly_enrichment import HourlyEnrichment
from flowline.streaming.ingest import (
    PointIngest,
    SensorIngest,
    SensorSinks,
    dead_letters,
)
from flowline.streaming.monitoring import IngestProgress, QualityMonitor


def load_orders(
    spark: SparkSession,
    source: str,
    warehouse: str,
    out_dir: str,
    run_time: datetime,
    split_column: str = "order_id",
) -> None:
    """Refresh a warehouse table from the source orders table."""
    orders = read_source(spark, source, split_column)
    table = open_table(spark, warehouse, WAREHOUSE_SCHEMA)
    run_daily_load(orders, OrderZones.under(out_dir, "orders"), table, run_time)


def take_in_order_files(
    spark: SparkSession, files: str, data_dir: str, multiline: bool = True
) -> DataFrame:
    """Ingest delivered CSV files, overwriting the `raw_orders` table."""
    return land_deliveries(spark, files, table_path(data_dir, "raw_orders"), multiline)


def transform_order_files(
    spark: SparkSession,
    files: str,
    out_dir: str,
    run_time: datetime,
    single_file: str | None = None,
    multiline: bool = True,
) -> None:
    """Clean the orders in delivered CSV files and write them to the processed zone."""
    records = read_deliveries(spark, files, multiline)
    transform_deliveries(
        records, OrderZones.under(out_dir, "deliveries"), run_time, single_file
    )


def validate_order_files(
    spark: SparkSession, files: str, out_dir: str, multiline: bool = True
) -> DataFrame:
    """Validate delivered CSV files, write a report and fail on the first violated rule."""
    typed_orders = cast_order_columns(read_deliveries(spark, files, multiline))
    return validate_files(typed_orders, f"{out_dir}/reports", enforce=True)


def snapshot_source(
    spark: SparkSession,
    source: str,
    table: str,
    out_dir: str,
    run_time: datetime,
    split_column: str | None = None,
) -> None:
    """Snapshot the source orders or customers table as JSON, with a validation report."""
    snapshot_table(
        lambda _: read_source(spark, source, split_column), table, out_dir, run_time
    )


def export_warehouse(
    spark: SparkSession, warehouse: str, out_dir: str, single_file: str | None = None
) -> None:
    """Export a warehouse table as CSV for BI tools."""
    orders = open_table(spark, warehouse, WAREHOUSE_SCHEMA, "order_id").read()
    export_for_bi(orders, f"{out_dir}/bi_orders", single_file)


def archive_collection(
    spark: SparkSession,
    out_dir: str,
    run_time: datetime,
    source_format: str = "parquet",
    path: str | None = None,
) -> None:
    """Archive a document collection as a timestamped CSV extract.

    Database connectors such as "mongodb" read their connection URI from the Spark configuration.
    """
    documents = read_documents(
        spark, source_format, {} if path is None else {"path": path}
    )
    write_extract(documents, out_dir, run_time)


def report_backlog(
    spark: SparkSession,
    partitions: str,
    commits: str,
    log_ends: str,
    out_dir: str,
    threshold: int = LAG_THRESHOLD,
) -> DataFrame:
    """Compute consumer group lag from the partition, committed offset and log end offset tables."""
    tables = (
        read_source(spark, location) for location in (partitions, commits, log_ends)
    )
    return group_backlog(*tables, f"{out_dir}/reports/backlog_warnings", threshold)


def republish_readings(
    spark: SparkSession, source: str, topic: str, replay_name: str
) -> None:
    """Replay stored readings to a topic as device messages."""
    open_topic(spark, topic).append(
        encode_readings(read_source(spark, source)), replay_name
    )


def ingest_topic(
    spark: SparkSession,
    topic: str,
    out_dir: str,
    clean_files: str | None = None,
    anomaly_files: str | None = None,
    anomaly_table: str | None = None,
    checkpoint: str | None = None,
    threshold: float = ANOMALY_THRESHOLD,
    strict: bool = False,
    starting_offsets: str = "latest",
    interval: str | None = None,
) -> None:
    """Ingest the sensor topic into the clean and anomaly sinks, recording per-batch progress.

    Sink and checkpoint locations default to paths under the output directory.
    """
    sinks = SensorSinks.under(spark, out_dir, clean_files, anomaly_files, anomaly_table)
    job = IngestProgress(SensorIngest(spark, out_dir, sinks, threshold, strict))
    job.run(subscribe(spark, topic, starting_offsets), interval, checkpoint)


def collect_documents(
    spark: SparkSession,
    topic: str,
    out_dir: str,
    starting_offsets: str = "latest",
    interval: str | None = None,
) -> None:
    """Append measurements from the sensor topic to the document collection."""
    documents = to_documents(subscribe(spark, topic, starting_offsets))
    query = stream_to_files(
        documents, f"{out_dir}/rows", f"{out_dir}/checkpoint", interval
    )
    query.awaitTermination()


def collect_points(
    spark: SparkSession,
    topic: str,
    out_dir: str,
    starting_offsets: str = "latest",
    interval: str | None = None,
) -> None:
    """Write measurements from the sensor topic to the time-series table."""
    messages = subscribe(spark, topic, starting_offsets)
    PointIngest(spark, out_dir).run(messages, interval)


def export_points(
    spark: SparkSession,
    points_dir: str,
    out_dir: str,
    run_time: datetime,
    lookback_hours: float = 24.0,
    fields: Sequence[str] = SENSOR_FIELDS,
) -> None:
    """Export recent points from the time-series table maintained by `collect_points`."""
    # The table stores only the latest write per point, so a constant write_id is enough.
    writes = PointIngest(spark, points_dir).result().withColumn("write_id", lit(0))
    lookback = timedelta(hours=lookback_hours)
    export_recent(writes, out_dir, run_time, SENSOR_MEASUREMENT, lookback, fields)


def collect_dead_letters(
    spark: SparkSession,
    topic: str,
    out_dir: str,
    starting_offsets: str = "latest",
    interval: str | None = None,
) -> None:
    """Append invalid sensor messages and their rejection reasons to a dead-letter directory."""
    invalid_messages = dead_letters(subscribe(spark, topic, starting_offsets))
    query = stream_to_files(
        invalid_messages, f"{out_dir}/rows", f"{out_dir}/checkpoint", interval
    )
    query.awaitTermination()


def monitor_topic(
    spark: SparkSession,
    topic: str,
    out_dir: str,
    starting_offsets: str = "latest",
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly message, error and anomaly counts for the sensor topic."""
    job = QualityMonitor(spark, out_dir)
    job.run(subscribe(spark, topic, starting_offsets), interval)
    return job.result()


def keep_features(
    spark: SparkSession,
    topic: str,
    out_dir: str,
    time_policy: str = TimePolicy.OWN_OR_ZERO.value,
    starting_offsets: str = "latest",
    interval: str | None = None,
) -> None:
    """Incrementally update device features from the sensor topic."""
    job = FeatureUpkeep(spark, out_dir, TimePolicy(time_policy))
    job.run(subscribe(spark, topic, starting_offsets), interval)


def train_on_features(
    spark: SparkSession,
    features_dir: str,
    labels: str,
    out_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train the device regression model on the features maintained by `keep_features`."""
    features = FeatureUpkeep(spark, features_dir).result()
    examples = build_labelled_examples(features, read_source(spark, labels))
    return train(examples, ModelStore(spark, out_dir), test_share, seed).scored


def enrich_topic(
    spark: SparkSession,
    topic: str,
    features_dir: str,
    publish_to: str,
    out_dir: str,
    cache_seconds: int = MAX_FEATURE_AGE,
    starting_offsets: str = "latest",
    interval: str | None = None,
) -> None:
    """Enrich readings from the sensor topic with the features maintained by `keep_features`."""
    feature_store = FeatureUpkeep(spark, features_dir)
    cache = DeviceCache(spark, f"{out_dir}/cache", feature_store.result, cache_seconds)
    job = Enrichment(spark, out_dir, cache, open_topic(spark, publish_to))
    job.run(subscribe(spark, topic, starting_offsets), interval)


def keep_features_and_enrich(
    spark: SparkSession,
    topic: str,
    publish_to: str,
    out_dir: str,
    starting_offsets: str = "latest",
    interval: str | None = None,
) -> None:
    """Maintain hourly features and publish enriched readings from a single read of the topic."""
    job = HourlyEnrichment(spark, out_dir, publish_to)
    job.run(subscribe(spark, topic, starting_offsets), interval)


SERVICES = {
    service.__name__: service
    for service in (
        load_orders,
        take_in_order_files,
        transform_order_files,
        validate_order_files,
        snapshot_source,
        export_warehouse,
        archive_collection,
        report_backlog,
        republish_readings,
        ingest_topic,
        collect_documents,
        collect_points,
        export_points,
        collect_dead_letters,
        monitor_topic,
        keep_features,
        train_on_features,
        enrich_topic,
        keep_features_and_enrich,
    )
}
