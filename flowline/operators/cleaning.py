"""Row-level cleaning transformations for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    unix_seconds,
)
from pyspark.sql.types import StructType

from flowline.functions.logic import all_of, evaluate_once
from flowline.functions.parsing import parse_id, parse_local_time, parse_number
from flowline.functions.times import as_utc, epoch_seconds

_TEXT_PARSERS = {
    "int": parse_id,
    "bigint": parse_id,
    "double": parse_number,
    "timestamp_ntz": parse_local_time,
}


class TimePolicy(Enum):
    """Policy for assigning an event's timestamp."""

    OWN_OR_RUN_TIME = "own-or-run-time"
    OWN_OR_ZERO = "own-or-zero"
    RUN_TIME = "run-time"


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types. Unparseable values become null.

    Supported types are "int", "bigint", "double" and "timestamp_ntz". Other columns pass through.
    """
    values = (
        _TEXT_PARSERS[dtype](col(name)).try_cast(dtype).alias(name)
        for name, dtype in types.items()
    )
    parsed = df.withColumn("_parsed", evaluate_once(struct(*values)))
    return parsed.withColumns({name: col("_parsed")[name] for name in types}).drop(
        "_parsed"
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select exactly the columns of the DDL `schema`, in its order and cast to its types."""
    fields = StructType.fromDDL(schema)
    return df.select(*(col(field.name).cast(field.dataType) for field in fields))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all `columns` are non-null. Zero, NaN and empty strings count as non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this keeps NaN."""
    return df.where(all_not_null(columns))


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, float | str | bool]
) -> DataFrame:
    """Replace null and NaN with the given per-column defaults."""
    return df.fillna(dict(defaults))


def with_run_time(
    df: DataFrame, run_time: datetime, column: str = "processed_timestamp"
) -> DataFrame:
    """Add the run time as a literal, so that all outputs of a run have the same timestamp."""
    return df.withColumn(column, lit(as_utc(run_time)))


def resolve_event_time(
    df: DataFrame,
    policy: TimePolicy,
    run_time: datetime | None = None,
    column: str = "event_time",
) -> DataFrame:
    """Set the event time in `column` (epoch seconds) according to `policy`.

    If `run_time` is None, use Spark's current timestamp, which is re-evaluated per micro-batch.
    """
    if run_time is None:
        now = unix_seconds(current_timestamp())
    else:
        now = lit(epoch_seconds(run_time)).cast("bigint")
    time_by_policy = {
        TimePolicy.OWN_OR_RUN_TIME: coalesce(column, now),
        TimePolicy.OWN_OR_ZERO: coalesce(column, lit(0)),
        TimePolicy.RUN_TIME: now,
    }
    return df.withColumn(column, time_by_policy[policy])
