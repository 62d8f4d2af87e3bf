"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from flowline.functions.logic import evaluate_once

# Matches one or more characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame,
    expr: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from `derive_columns(expr)`, evaluating the expensive `expr` once per row."""
    temp_col = unique_column_name(df, "value")
    evaluated_df = df.withColumn(temp_col, evaluate_once(expr))
    return evaluated_df.withColumns(dict(derive_columns(col(temp_col)))).drop(temp_col)


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once even if array functions in `func` reuse it."""
    return transform(array(expr), lambda x: func(x))[0]


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def digest(text: Column | str) -> Column:
    """Return a 128-bit hash to shuffle instead of the full text; null is treated as empty."""
    return unhex(substring(sha2(text_or_empty(text), 256), 1, 32))


def document_key(id_col: str, text_col: str) -> Column:
    """Return a struct key of the document's `id` and text `digest` that sorts null ids last."""
    return struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        digest(text_col).alias("digest"),
    )
