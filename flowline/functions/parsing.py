"""Strict parsers for numbers and timestamps in string columns.

Spark's casts accept values that are invalid in delivered files ("NaN", "1d", tabs) and depend on
ANSI mode, so each parser first validates the format with a regex. Invalid values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, when

from flowline.functions.numbers import finite_or_default

_INTEGER = r"\A[+-]?[0-9]++\z"
_DIGITS_WITH_POINT = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_DECIMAL = rf"\A[+-]?{_DIGITS_WITH_POINT}\z"
_DECIMAL_WITH_EXPONENT = rf"\A[+-]?{_DIGITS_WITH_POINT}(?:[eE][+-]?[0-9]++)?\z"
_DATE_AND_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    trimmed = trim(text)
    return when(trimmed.rlike(_INTEGER), trimmed.try_cast("bigint"))


def parse_id(text: Column) -> Column:
    """Parse a plain decimal as a 64-bit integer, truncating the fraction that spreadsheets add.

    For example, " 7 ", "7.0", "-1.9", ".5" and "3." parse to 7, 7, -1, 0 and 3.
    """
    trimmed = trim(text)
    int_part = substring_index(trimmed, ".", 1)
    parsed = when(int_part.isin("", "+", "-"), 0).otherwise(int_part.try_cast("bigint"))
    return when(trimmed.rlike(_PLAIN_DECIMAL), parsed)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent as a double."""
    trimmed = trim(text)
    return finite_or_default(
        when(trimmed.rlike(_DECIMAL_WITH_EXPONENT), trimmed.try_cast("double"))
    )


def parse_local_time(text: Column) -> Column:
    """A real date and time written like "2025-06-30 23:59:59", as a timestamp without a zone."""
    trimmed = trim(text)
    return when(trimmed.rlike(_DATE_AND_TIME), trimmed.try_cast("timestamp_ntz"))
