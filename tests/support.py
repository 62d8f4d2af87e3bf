"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import importlib
import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowline.registry import JOBS
from flowline.session import settings
from flowline.sources.catalog import SCHEMAS

RUN_EPOCH = 1_751_328_000


def utc_from_epoch(epoch_seconds: float) -> datetime:
    """Convert Unix epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=epoch_seconds)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`, given a DDL schema or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet, leaving those not in `tables` empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def get_reference_sql(job: str) -> str | None:
    """Return the reference SQL query for a job, or None if it has none."""
    package = JOBS[job].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job.upper(), None)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to sorted tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(_values(column) for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _values(column: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    micros = column.cast(pa.int64()).to_pylist()
    return [
        None if n is None else utc_from_epoch(0) + timedelta(microseconds=n)
        for n in micros
    ]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error cannot reorder rows."""

    def value_key(value: object) -> tuple:
        if value is None or value != value:
            return (0, str(value))
        return (1, repr(value) if isinstance(value, list) else value)

    exact_keys = [
        value_key(None if isinstance(value, float) else value) for value in row
    ]
    return exact_keys, [
        value_key(float(f"{value:.9g}")) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
) -> None:
    """Assert that the rows match in any order, comparing floats with a 1e-9 tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, job: str, data_dir: str) -> None:
    """Assert that a job's result matches its reference SQL in columns, types and rows."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, get_reference_sql(job))
    assert actual.column_names == expected.column_names
    for field, ref_field in zip(actual.schema, expected.schema):
        exact = not (
            pa.types.is_nested(field.type) or pa.types.is_timestamp(field.type)
        )
        assert (
            field.type == ref_field.type
            if exact
            else field.type.id == ref_field.type.id
        ), (field, ref_field)
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_rows_scanned(df: DataFrame) -> int:
    """Execute `df` and return the number of rows its first scan read from storage."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
    scan = replanned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows all its stages read from files and caches."""
    return _measure_metric_delta(spark, "recordsRead", action)


def measure_result_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the bytes its tasks sent to the driver, including for broadcasts."""
    return _measure_metric_delta(spark, "resultSize", action)


def _measure_metric_delta(
    spark: SparkSession, metric_name: str, action: Callable[[], object]
) -> int:
    context = spark.sparkContext._jsc.sc()

    def read_metric() -> int:
        source = context.env().metricsSystem().getSourcesByName("executor").head()
        return source.metricRegistry().counter(metric_name).getCount()

    before = read_metric()
    action()
    return read_metric() - before
