"""Numeric expressions that correctly handle NaN, infinities and the full 64-bit range."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    rint,
    try_divide,
    when,
    xxhash64,
)

EXACT_DECIMAL = "decimal(38,18)"


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither NaN nor infinite, or null for null input."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_default(value: Column, default: float | None = None) -> Column:
    """Return `value` if it is a finite number, otherwise `default`."""
    return when(is_finite(value), value).otherwise(lit(default))


def floor_to(value: Column, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - pmod(value, lit(step))


def int_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero and avoiding the cast to double that `/` applies."""
    return call_function("div", dividend, lit(divisor))


def normalize(value: Column, maximum: Column, digits: int = 4) -> Column:
    """Return `value` as a fraction of `maximum`, rounded half to even.

    The result is null when `maximum` is null, zero or not finite.
    """
    scale = 10.0**digits
    return (
        rint(try_divide(value, finite_or_default(maximum.cast("double"))) * scale)
        / scale
    )


def hash_fraction(key: Column, seed: int) -> Column:
    """Hash `key` and `seed` to a deterministic, approximately uniform value in [0, 1)."""
    num_buckets = 2**32
    return pmod(xxhash64(lit(seed).cast("bigint"), key), lit(num_buckets)) / num_buckets
