"""Parquet, CSV and JSON I/O. Folder write functions read their output back and return it."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StringType, StructType

from flowline import filesystem
from flowline.session import get_parallelism

_BATCH_BYTES_PER_TASK = 2**30
_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Quotes are escaped by doubling, as in RFC 4180, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed write."""
    return filesystem.exists(spark, f"{folder}/_SUCCESS")


def validate_path_component(name: str) -> str:
    """Return `name` if it is valid within a folder name, rejecting paths and glob patterns."""
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(
            f"use only letters, digits, dots, dashes and underscores, not {name!r}"
        )
    return name


def create_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an overwrite-mode writer that adds a `_SUCCESS` marker on completion."""
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return rows.write.mode("overwrite").option(marker_option, "true")


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `folder` with `rows`, partitioned by the low-cardinality `partition_by` columns."""
    writer = create_overwrite_writer(rows).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)
    return _read_with_same_schema(rows, folder)


def _read_with_same_schema(rows: DataFrame, folder: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def write_by_day(
    rows: DataFrame,
    folder: str,
    date_col: str,
    covered_dates_df: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the partitions for the dates in `date_col`, leaving other partitions unchanged.

    Rows are rebalanced, so a small partition becomes one file and a large one is split across
    tasks. Dates in `covered_dates_df` are overwritten even if `rows` has no data for them.
    """
    existing_names = filesystem.list_names(rows.sparkSession, folder)
    if covered_dates_df is not None and existing_names:
        partition_name = concat(
            lit(f"{date_col}="), col(date_col).cast("string")
        ).alias("name")
        empty_partitions_df = (
            covered_dates_df.select(date_col)
            .subtract(rows.select(date_col))
            .select(partition_name)
        )
        for partition in empty_partitions_df.where(
            col("name").isin(existing_names)
        ).collect():
            create_overwrite_writer(rows.drop(date_col).limit(0)).parquet(
                f"{folder}/{partition.name}"
            )
    writer = create_overwrite_writer(rows.hint("rebalance", date_col)).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(date_col).parquet(folder)
    return _read_with_same_schema(rows, folder)


def stream_files(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder from the beginning, picking up new files as they arrive.

    The micro-batch size limit scales with cluster parallelism, capped at `max_batch_bytes`.
    """
    byte_limit = get_parallelism(spark) * _BATCH_BYTES_PER_TASK
    reader = spark.readStream.schema(schema)
    reader = reader.option(
        "maxBytesPerTrigger", min(byte_limit, max_batch_bytes or byte_limit)
    )
    if filesystem.is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer: bool = False,
    multiline: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV with a header. Without `schema` or `infer`, all columns are read as strings.

    With `multiline`, quoted values may contain line breaks, but files cannot be split across
    tasks. Additional `options` are passed to Spark's CSV reader.
    """
    reader = spark.read.options(**{**_CSV_OPTIONS, "timeZone": "UTC", **options})
    return reader.csv(path, schema, inferSchema=infer, multiLine=multiline)


def write_csv(
    rows: DataFrame,
    folder: str,
    *,
    read_as_text: bool = False,
    header: Sequence[str] = (),
) -> DataFrame:
    """Overwrite `folder` with CSV part files, each with a header. Values round-trip losslessly.

    `header` renames columns only in the files, so its names need not be valid in a DataFrame.
    """
    output_df = rows.toDF(*header) if header else rows
    create_overwrite_writer(output_df).options(**_CSV_OPTIONS, **_TIME_OPTIONS).csv(
        folder, lineSep="\n"
    )
    string_schema = ", ".join(f"`{name}` string" for name in rows.columns)
    return read_csv(
        rows.sparkSession,
        folder,
        string_schema if read_as_text else rows.schema,
        multiline=any(isinstance(field.dataType, StringType) for field in rows.schema),
        lineSep="\n",
        # Use a unique null marker so that quoted empty strings are not read as null.
        nullValue=uuid.uuid4().hex,
    )


def write_single_csv(rows: DataFrame, path: str) -> None:
    """Write materialized `rows` to a single CSV file, for tools that cannot read part files.

    A single task writes the file, regardless of size. It is staged in a hidden folder next to
    `path` and moved into place only once complete.
    """
    spark = rows.sparkSession
    parent, separator, _ = path.rpartition("/")
    with filesystem.temporary_folder(
        spark, f"{parent}{separator}_staging-"
    ) as staging_dir:
        rows.coalesce(1).write.options(**_CSV_OPTIONS, **_TIME_OPTIONS).csv(staging_dir)
        names = filesystem.list_names(spark, staging_dir)
        [part_file] = (name for name in names if name.startswith("part-"))
        filesystem.replace_file(spark, f"{staging_dir}/{part_file}", path)


def write_json(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with `rows` as JSON Lines, including null fields."""
    create_overwrite_writer(rows).options(**_TIME_OPTIONS).json(
        folder, ignoreNullFields=False
    )
    return rows.sparkSession.read.schema(rows.schema).json(folder)


def read_documents(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    internal_fields: tuple[str, ...] = ("_id",),
) -> DataFrame:
    """Read a document collection through any Spark connector and drop its internal fields."""
    return (
        spark.read.format(source_format)
        .options(**options)
        .load()
        .drop(*internal_fields)
    )


class BatchFolder:
    """An idempotent, append-only file sink that stores each micro-batch once, even if replayed.

    Each batch has a subfolder `batch_key=<key>`, so any engine can read it as a partitioned table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format

    def append(self, rows: DataFrame, batch_key: str) -> None:
        """Write a batch, unless a previous attempt already completed it."""
        folder = f"{self.path}/batch_key={validate_path_component(batch_key)}"
        if not is_complete(self.spark, folder):
            create_overwrite_writer(rows).save(folder, self.file_format)

    def read(self) -> DataFrame:
        """Read all completed batches."""
        markers = filesystem.glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        completed_paths = [marker.rpartition("/")[0] for marker in markers]
        return self.spark.read.load(completed_paths, self.file_format, self.schema)
