"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

from flowline.functions.numbers import floor_to, int_div

HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

# Default for jobs called without a run time. It is fixed to keep those runs reproducible;
# the CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2025, 7, 1, tzinfo=timezone.utc)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC, treating a naive datetime as already in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def epoch_seconds(dt: datetime) -> int:
    """Convert `dt` to whole seconds since the Unix epoch."""
    return math.floor(as_utc(dt).timestamp())


def epoch_hour(time: Column) -> Column:
    """Truncate a timestamp to the UTC hour and return it as epoch seconds."""
    return floor_to(unix_seconds(time), HOUR)


def utc_hour(time: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(epoch_hour(time))


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        int_div(floor_to(unix_seconds(time), DAY), DAY).cast("int")
    )


def utc_month(time: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(time), "month")
