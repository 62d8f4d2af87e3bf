"""Gaps-and-islands operators for finding runs of consecutive rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, when

from flowline.operators.sequences import Sequences


def find_episodes(
    sequences: Sequences, in_alarm: Column, time_col: str, value_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows where `in_alarm` is true.

    Columns: the keys, episode_no (1-based), start_time, end_time, length, peak (the maximum of
    `value_col`) and cleared_time (the time of the row after the run, or null while it is open).
    """

    def neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_was_alarmed": lag(in_alarm, 1, False).over(window),
            "_next_time": lead(time_col).over(window),
        }

    is_closed = count("_next_time") == count("*")
    episodes = (
        sequences.sliding(neighbour_columns, before=1, after=1)
        .where(in_alarm)
        .segments(
            ~col("_was_alarmed"),
            start_time=F.min(time_col),
            end_time=F.max(time_col),
            length=count("*"),
            peak=F.max(value_col),
            cleared_time=when(is_closed, F.max("_next_time")),
        )
    )
    return episodes.rows().withColumnRenamed("segment_no", "episode_no")


def find_constant_runs(
    sequences: Sequences, value_col: str, time_col: str, min_length: int
) -> DataFrame:
    """Return one row per maximal run of at least `min_length` rows with the same `value_col`.

    Columns: the keys, run_no (1-based), `value_col`, start_time, end_time and length.
    """

    def boundary_flags(window: WindowSpec) -> dict[str, Column]:
        return {
            "_opens": ~lag(value_col).over(window).eqNullSafe(col(value_col)),
            "_closes": ~lead(value_col).over(window).eqNullSafe(col(value_col)),
        }

    # Most rows form single-row runs, so filter them out before the aggregation.
    too_short = col("_opens") & col("_closes") & lit(min_length > 1)
    runs = (
        sequences.sliding(boundary_flags, before=1, after=1)
        .where(~too_short)
        .segments(
            col("_opens"),
            start_time=F.min(time_col),
            end_time=F.max(time_col),
            length=count("*"),
            **{value_col: F.max(value_col)},
        )
        .where(col("length") >= min_length)
        .numbered("run_no")
    )
    return runs.rows().select(
        *sequences.keys, "run_no", value_col, "start_time", "end_time", "length"
    )
