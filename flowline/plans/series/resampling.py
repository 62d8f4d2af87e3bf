"""Resample irregular time series. Each point's latest write is used, and dropped if non-finite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from flowline.functions.numbers import floor_to, is_finite
from flowline.functions.times import HOUR, MICROS, utc_hour
from flowline.operators.sequences import Sequences
from flowline.plans.series.points import SERIES_KEY, get_latest_points


def _get_latest_finite_points(writes_df: DataFrame) -> DataFrame:
    return (
        get_latest_points(writes_df).where(is_finite(col("field_value"))).drop("writes")
    )


def downsample_hourly(writes_df: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, open and close values per series and UTC hour."""
    return (
        _get_latest_finite_points(writes_df)
        .groupBy(*SERIES_KEY, utc_hour(col("point_time")).alias("hour_start"))
        .agg(
            count("*").alias("points"),
            F.min("field_value").alias("min_value"),
            F.max("field_value").alias("max_value"),
            avg("field_value").alias("mean_value"),
            min_by("field_value", "point_time").alias("open_value"),
            max_by("field_value", "point_time").alias("close_value"),
        )
    )


def resample_to_grid(
    writes_df: DataFrame, step_seconds: int = 300, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Resample each series at multiples of `step_seconds`, linearly interpolating missing values.

    Gaps longer than `max_gap_seconds` are not filled and series are not extrapolated, so each
    point yields at most one row per step of the maximum gap.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_time": lead("point_time").over(window),
            "next_value": lead("field_value").over(window),
        }

    series = Sequences.of(
        _get_latest_finite_points(writes_df),
        SERIES_KEY,
        ["point_time"],
        sized_by=writes_df,
    )
    step_micros = step_seconds * MICROS
    time = unix_micros("point_time")
    next_time = unix_micros("next_time")
    grid_time = col("tick")
    within_max_gap = next_time - time <= max_gap_seconds * MICROS
    grid_start = floor_to(time + (step_micros - 1), step_micros)
    grid_end = floor_to(
        when(within_max_gap, next_time - 1).otherwise(time), step_micros
    )
    value = col("field_value")
    interpolated = value + (col("next_value") - value) * (
        (grid_time - time) / (next_time - time)
    )
    return (
        series.sliding(build_lead_columns, after=1)
        .rows()
        .where(grid_start <= grid_end)
        .withColumn("tick", explode(sequence(grid_start, grid_end, lit(step_micros))))
        .select(
            *SERIES_KEY,
            timestamp_micros(grid_time).alias("grid_time"),
            when(grid_time == time, value).otherwise(interpolated).alias("field_value"),
            (grid_time != time).alias("interpolated"),
        )
    )
