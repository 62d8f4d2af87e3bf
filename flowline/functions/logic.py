"""Helpers for combining conditions and controlling expression evaluation."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, explode, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; the result is true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; the result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the label of the first matching `(condition, label)` pair, or null if none match."""
    return coalesce(*(when(condition, label) for condition, label in cases), lit(None))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive `expr` so it is evaluated once per row. Use only as a top-level column.

    The optimizer inlines a projected expression into every downstream filter that references it,
    but never inlines generator output. This generator yields exactly one row per input row.
    """
    return explode(array(expr))
