"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    trim,
    when,
)

from flowline.functions.logic import first_matching_label
from flowline.functions.parsing import parse_integer, parse_local_time, parse_number
from flowline.operators.literals import literal_table
from flowline.operators.sequences import Sequences

# Candidate types for inference, narrowest first, mapped to their parsers.
_INFERABLE_TYPES = {
    "bigint": parse_integer,
    "double": parse_number,
    "timestamp": parse_local_time,
}


def sum_if(condition: Column, column: str) -> Column:
    """Sum `column` over the rows matching `condition`, defaulting to 0."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact statistics per string column, even if the input is empty.

    Columns: column_name, row_count, null_count, blank_count, distinct_count, max_length, top_value
    (the mode, with ties broken by the smallest value) and top_count.
    """
    value = col("value")
    frequency = col("frequency")
    frequencies = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("frequency"))
    )
    placeholder_rows = literal_table(
        df.sparkSession,
        "column_name string, value string, frequency bigint",
        [(name, None, 0) for name in columns],
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rank"), value))
    )
    return (
        frequencies.unionByName(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_if(value.isNull(), "frequency").alias("null_count"),
            sum_if(trim(value) == "", "frequency").alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
        )
    )


def infer_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type fitting all non-blank values of each string column, per `by` group.

    Columns: `by`, column_name, value_count and inferred_type.
    """
    is_non_blank = trim("value") != ""
    type_checks = [
        (bool_and(when(is_non_blank, parse(col("value")).isNotNull())), name)
        for name, parse in _INFERABLE_TYPES.items()
    ]
    return (
        df.unpivot(list(by), list(columns), "column_name", "value")
        .groupBy(*by, "column_name")
        .agg(
            count_if(is_non_blank).alias("value_count"),
            coalesce(first_matching_label(type_checks), lit("string")).alias(
                "inferred_type"
            ),
        )
    )


def check_key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return a single row of uniqueness metrics for the `key` column.

    Columns: row_count, null_keys, distinct_keys, repeated_keys, surplus_rows and passed.
    """
    has_key = col(key).isNotNull()
    duplicate_count = sum_if(has_key, "count") - count(key)
    return (
        df.groupBy(key)
        .count()
        .agg(
            sum_if(lit(True), "count").alias("row_count"),
            sum_if(~has_key, "count").alias("null_keys"),
            count(key).alias("distinct_keys"),
            count_if(has_key & (col("count") > 1)).alias("repeated_keys"),
            duplicate_count.alias("surplus_rows"),
            (duplicate_count == 0).alias("passed"),
        )
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
    **count_conditions: Column,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `column` for each key.

    `percentiles` maps output column names to percentages. Spark's exact percentile holds a whole
    group in memory, so this uses a cumulative histogram instead. Each entry in `count_conditions`
    is a predicate on `column` and adds a column with the number of matching rows.
    """
    histogram = df.groupBy(*keys, column).agg(count("*").alias("_rows"))
    cumulative_counts = (
        Sequences.of(histogram, keys, [column], sized_by=df)
        .running_sum(_up_to=col("_rows"))
        .totals(_all=col("_rows"))
        .rows()
    )
    rank_conditions = {
        name: col("_up_to") * 100 >= col("_all") * p for name, p in percentiles.items()
    }
    return cumulative_counts.groupBy(*keys).agg(
        *(
            sum_if(condition, "_rows").alias(name)
            for name, condition in count_conditions.items()
        ),
        *(
            F.min(when(condition, col(column))).alias(name)
            for name, condition in rank_conditions.items()
        ),
    )
