"""Consumer metrics derived from periodic offset polls.

Each poll records a consumer group's `committed_offset` for a partition and the log end offset,
`latest_offset`. Polls are sequenced per consumer group and partition. Duplicate rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from flowline.functions.numbers import int_div
from flowline.functions.times import MICROS
from flowline.operators.joins import lookup
from flowline.operators.lookback import find_last_outside_range
from flowline.operators.runs import find_episodes
from flowline.operators.sequences import Sequences
from flowline.operators.unions import union_all
from flowline.session import settings
from flowline.sources.files import write_parquet
from flowline.workspace import materialize

CONSUMER_PARTITION_KEY = ("consumer_group", "topic", "partition_no")
POLL_KEY = ("polled_at", *CONSUMER_PARTITION_KEY)

# A partition raises an alert when its lag exceeds this many messages.
LAG_THRESHOLD = 10

_OFFSET_BLOCK_SIZE = 4096
_PARTITION_BLOCK_SIZE = 16
# Avoids another shuffle when the inputs are already co-partitioned on a subset of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def assemble_polls(
    assigned: DataFrame, committed: DataFrame, latest: DataFrame
) -> DataFrame:
    """Join a broker's partition assignments, committed offsets and log end offsets into polls.

    Each input has a `polled_at` column. Offsets that the broker did not return are null.
    """

    def repartition_by_block(df: DataFrame, alias: str) -> DataFrame:
        return df.alias(alias).repartition(*_block(alias))

    def join_conditions(alias: str, *keys: str) -> list[Column]:
        key_conditions = (
            col(f"assigned.{key}") == col(f"{alias}.{key}") for key in keys
        )
        return [
            *(left == right for left, right in zip(_block("assigned"), _block(alias))),
            *key_conditions,
        ]

    # With `_COPARTITIONED_JOIN_CONF`, each table is shuffled and sorted only once for both joins.
    commit_conditions = join_conditions("committed", "partition_no", "consumer_group")
    polls = (
        repartition_by_block(assigned, "assigned")
        .join(repartition_by_block(committed, "committed"), commit_conditions, "left")
        .join(
            repartition_by_block(latest, "latest"),
            join_conditions("latest", "partition_no"),
            "left",
        )
    )
    keys = (f"assigned.{key}" for key in POLL_KEY)
    return polls.select(*keys, "committed_offset", "latest_offset")


def _block(alias: str) -> list[Column]:
    """Return the shuffle key for a block of adjacent topic partitions in one poll.

    Each block is aggregated together, while a topic with many partitions still spans tasks.
    """
    block_no = int_div(col(f"{alias}.partition_no"), _PARTITION_BLOCK_SIZE)
    return [col(f"{alias}.polled_at"), col(f"{alias}.topic"), block_no]


def _poll_sequences(polls: DataFrame) -> Sequences:
    return Sequences.of(polls, CONSUMER_PARTITION_KEY, ["polled_at"], distinct=True)


def _compute_lag(polls: DataFrame) -> DataFrame:
    lag = zeroifnull("latest_offset") - col("committed_offset")
    return polls.select(*POLL_KEY, lag.alias("lag_messages"))


def consumer_lag(polls: DataFrame, threshold: int = LAG_THRESHOLD) -> DataFrame:
    """Return each poll's lag in messages and its status: "no_commit", "alert" or "ok".

    A null log end offset is treated as 0, so the lag can be negative.
    """
    return _with_status(_compute_lag(polls).distinct(), threshold)


def group_backlog(
    partitions: DataFrame,
    commits: DataFrame,
    end_offsets: DataFrame,
    warnings_dir: str,
    threshold: int = LAG_THRESHOLD,
) -> DataFrame:
    """Compute the backlog per group, topic and poll in `commits`, across all topic `partitions`.

    All three inputs must have one row per key. Partitions with an alert or no commit are written
    to `warnings_dir`. `worst_partition` has the highest lag, with ties going to the lowest number.
    """
    report_key = ["polled_at", "consumer_group", "topic"]
    assigned = lookup(
        commits.select(*report_key).distinct(), partitions, ["topic"], "inner"
    )
    polls = assemble_polls(assigned, commits, end_offsets)
    with settings(polls.sparkSession, _COPARTITIONED_JOIN_CONF):
        lags = materialize(_with_status(_compute_lag(polls), threshold))
    lag = col("lag_messages")
    status = col("status")
    write_parquet(lags.where(status != "ok"), warnings_dir)
    severity = when(lag.isNotNull(), struct(lag, bitwise_not("partition_no")))
    return lags.groupBy(*report_key).agg(
        count("*").alias("partitions"),
        count_if(status == "no_commit").alias("uncommitted"),
        count_if(status == "alert").alias("alerts"),
        F.sum(greatest(lag, lit(0))).alias("backlog"),
        F.max(lag).alias("max_lag"),
        max_by("partition_no", severity).alias("worst_partition"),
    )


def _with_status(lags: DataFrame, threshold: int) -> DataFrame:
    lag = col("lag_messages")
    status = (
        when(lag.isNull(), "no_commit").when(lag > threshold, "alert").otherwise("ok")
    )
    return lags.withColumn("status", status)


def lag_incidents(polls: DataFrame, threshold: int = LAG_THRESHOLD) -> DataFrame:
    """Merge consecutive alerts for a consumer group and partition into one incident.

    Polls without a committed offset do not end an incident.
    """
    lag = col("lag_messages")
    sequences = _poll_sequences(_compute_lag(polls).where(lag.isNotNull()))
    incidents = find_episodes(sequences, lag > threshold, "polled_at", "lag_messages")
    return incidents.select(
        *CONSUMER_PARTITION_KEY,
        col("start_time").alias("first_alert"),
        col("end_time").alias("last_alert"),
        col("length").alias("polls"),
        col("peak").alias("peak_lag"),
        col("cleared_time").alias("cleared_at"),
    )


def throughput(polls: DataFrame) -> DataFrame:
    """Count messages produced and consumed since the last known offsets, per group, topic and poll.

    A decrease in an offset is counted as a reset, not as negative throughput.
    """

    def timestamped_offset(offset_col: str) -> Column:
        return when(col(offset_col).isNotNull(), struct("polled_at", offset_col))

    sequences = _poll_sequences(polls).earlier_max(
        last_end=timestamped_offset("latest_offset"),
        last_commit=timestamped_offset("committed_offset"),
    )
    produced = col("latest_offset") - col("last_end.latest_offset")
    consumed = col("committed_offset") - col("last_commit.committed_offset")
    return (
        sequences.rows()
        .groupBy("consumer_group", "topic", "polled_at")
        .agg(
            count("*").alias("partitions_polled"),
            F.sum(greatest(produced, lit(0))).alias("messages_in"),
            F.sum(greatest(consumed, lit(0))).alias("messages_out"),
            count_if((produced < 0) | (consumed < 0)).alias("resets"),
        )
    )


def time_behind(polls: DataFrame) -> DataFrame:
    """Compute the minimum age of the oldest unconsumed message for each poll with both offsets.

    That message already existed at every earlier poll whose log end offset exceeded this poll's
    committed offset. The lookback stops at a log end offset greater than this poll's, which
    indicates that the topic was recreated.
    """
    committed = col("committed_offset")
    latest = col("latest_offset")

    def flag_prior_backlog(window: WindowSpec) -> dict[str, Column]:
        previous_end = F.lag(latest).over(window)
        in_range = (committed < previous_end) & (previous_end <= latest)
        return {"waited_before": in_range.eqNullSafe(True)}

    sequences = _poll_sequences(polls.where(committed.isNotNull() & latest.isNotNull()))
    numbered = (
        sequences.numbered("poll_no").sliding(flag_prior_backlog, before=1).rows()
    )
    history = materialize(
        numbered.withColumn("position", col("poll_no") - 1).drop("poll_no")
    )

    # A healthy consumer has reached the previous poll's end offset, so few polls need a lookback.
    end_offsets = history.select(
        *CONSUMER_PARTITION_KEY, "position", latest.alias("value")
    )
    lookback = find_last_outside_range(
        history.where("waited_before"),
        end_offsets,
        CONSUMER_PARTITION_KEY,
        committed,
        latest,
    )
    start_times = history.select(
        *CONSUMER_PARTITION_KEY,
        col("position").alias("start"),
        col("polled_at").alias("waiting_since"),
    )
    run_start = zeroifnull(col("found") + 1)
    stalled = lookup(
        lookback.withColumn("start", run_start),
        start_times,
        [*CONSUMER_PARTITION_KEY, "start"],
    )
    not_stalled = history.where(~col("waited_before")).withColumn(
        "waiting_since", when(latest > committed, col("polled_at"))
    )

    lag_seconds = int_div(
        unix_micros("polled_at") - unix_micros("waiting_since"), MICROS
    )
    return union_all([stalled, not_stalled]).select(
        *POLL_KEY, "waiting_since", zeroifnull(lag_seconds).alias("seconds_behind")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between the ingested messages of each partition.

    A topic has few partitions, each far too large for one task. Messages are therefore compared
    within blocks of offsets first, and only those missing an adjacent offset are sorted across
    the whole partition.
    """
    offset = col("log_offset")
    block_window = Window.partitionBy(
        "partition_no", int_div(offset, _OFFSET_BLOCK_SIZE)
    ).orderBy(offset)
    flagged = messages.select(
        "partition_no",
        offset,
        "arrived_at",
        (offset - F.lag(offset).over(block_window)).eqNullSafe(1).alias("follows"),
        (lead(offset).over(block_window) - offset).eqNullSafe(1).alias("is_followed"),
    )
    boundaries = materialize(flagged.where(~(col("follows") & col("is_followed"))))

    def gap_end_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_missing": lead(offset).over(window) - 1,
            "after_gap_at": lead("arrived_at").over(window),
        }

    return (
        Sequences.of(boundaries, ["partition_no"], ["log_offset"])
        .sliding(gap_end_columns, after=1)
        .rows()
        .where(~col("is_followed") & (col("last_missing") > offset))
        .select(
            "partition_no",
            (offset + 1).alias("first_missing"),
            "last_missing",
            (col("last_missing") - offset).alias("missing_count"),
            col("arrived_at").alias("before_gap_at"),
            "after_gap_at",
        )
    )
