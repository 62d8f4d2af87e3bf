"""Input tables and their declared schemas.

Each table is stored as a Parquet file or folder at `<data_dir>/<name>.parquet`. Timestamps are UTC,
and integer timestamps are epoch seconds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from flowline import filesystem
from flowline.sources.files import is_complete, create_overwrite_writer, stream_files

SCHEMAS = {
    "source_orders": (
        "order_id bigint, customer_id bigint, amount decimal(10,2), order_date timestamp"
    ),
    "shop_customers": "customer_id bigint, customer_name string, join_date timestamp",
    "raw_orders": (
        "file_name string, line_no bigint, "
        "order_id string, customer_id string, amount string, order_date string"
    ),
    "warehouse_orders": (
        "order_id bigint, customer_id bigint, amount decimal(10,2), processed_timestamp timestamp"
    ),
    "sensor_messages": (
        "partition_no bigint, log_offset bigint, arrived_at timestamp, payload string"
    ),
    "sensor_readings": (
        "event_id string, event_time bigint, device_id bigint, reading_value double, "
        "arrived_at timestamp"
    ),
    "sensor_points": (
        "write_id bigint, measurement string, device_tag string, field_name string, "
        "field_value double, point_time timestamp"
    ),
    "feature_writes": (
        "device_id bigint, write_id bigint, avg_reading float, max_reading float, "
        "feature_time bigint"
    ),
    "device_labels": "device_id bigint, label_value double",
    "consumer_offsets": (
        "polled_at timestamp, consumer_group string, topic string, partition_no bigint, "
        "committed_offset bigint, latest_offset bigint"
    ),
    "catalog_datasets": "dataset_name string, registered_at timestamp",
    "lineage_edges": (
        "source_name string, target_name string, "
        "attrs array<struct<attr_name: string, attr_value: string>>, requested_at timestamp"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the storage path of a table."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream from the beginning."""
    return stream_files(spark, table_path(data_dir, table), SCHEMAS[table])


def stream_in_batches(
    spark: SparkSession, data_dir: str, table: str, num_batches: int, staging_dir: str
) -> DataFrame:
    """Stream a table's backlog in about `num_batches` micro-batches, or more if it is large.

    A micro-batch cannot be smaller than a file, so a single-file table is first split into
    multiple files under `staging_dir`. The staged copy is reused on restart.
    """
    if filesystem.is_file(spark, table_path(data_dir, table)):
        if not is_complete(spark, table_path(staging_dir, table)):
            df = load(spark, data_dir, table)
            rows_per_file = math.ceil(df.count() / num_batches)
            writer = create_overwrite_writer(df).option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet(table_path(staging_dir, table))
        data_dir = staging_dir
    path = table_path(data_dir, table)
    bytes_per_batch = math.ceil(filesystem.size_in_bytes(spark, path) / num_batches)
    return stream_files(spark, path, SCHEMAS[table], bytes_per_batch)
