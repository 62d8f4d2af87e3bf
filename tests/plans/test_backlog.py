"""Tests for the backlog report built from partition, commit and log end offset tables."""

import pytest

from flowline import workspace
from flowline.plans.consumers.offsets import group_backlog
from flowline.session import settings
from tests.support import (
    assert_rows_equal,
    utc_from_epoch,
    create_df,
    get_physical_plan,
)

PARTITION_KEY_SCHEMA = "topic string, partition_no bigint"
COMMIT_SCHEMA = f"polled_at timestamp, consumer_group string, {PARTITION_KEY_SCHEMA}, committed_offset bigint"
LOG_END_SCHEMA = f"polled_at timestamp, {PARTITION_KEY_SCHEMA}, latest_offset bigint"
POLL_TIME = utc_from_epoch(0)


@pytest.fixture
def report(spark, tmp_path):
    """Yield a function that returns the backlog report and its warnings.

    Automatic broadcast joins are disabled to simulate large tables.
    """

    def run_report(partitions, commits, log_end_offsets):
        tables = zip(
            (PARTITION_KEY_SCHEMA, COMMIT_SCHEMA, LOG_END_SCHEMA),
            (partitions, commits, log_end_offsets),
        )
        warnings_path = str(tmp_path / "warnings")
        backlog_df = group_backlog(
            *(create_df(spark, *table) for table in tables), warnings_path
        )
        return backlog_df, spark.read.parquet(warnings_path)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield run_report


def test_joined_offsets_are_not_shuffled_or_sorted_again(spark, report, monkeypatch):
    plans = []
    original_store = workspace._store
    original_conf = spark.conf.getAll

    def capture_plan_and_store(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(workspace, "_store", capture_plan_and_store)
    report(
        [("t", 0)],
        [(POLL_TIME, group, "t", 0, 1) for group in "gh"],
        [(POLL_TIME, "t", 0, 2)],
    )
    # Listing each group's partitions takes three shuffles and two sorts; each join adds one of each.
    assert [(plan.count(" Exchange "), plan.count(" Sort ")) for plan in plans] == [
        (6, 5)
    ]
    assert spark.conf.getAll == original_conf


def test_backlog_is_summed_across_all_partitions_of_large_topic(report):
    partition_ids = range(-20, 80)
    backlog_df, warnings_df = report(
        [("t", n) for n in partition_ids],
        [(POLL_TIME, "g", "t", n, 0) for n in partition_ids if n != 70],
        [(POLL_TIME, "t", n, 11 if n in (40, 60) else 1) for n in partition_ids],
    )
    assert_rows_equal(backlog_df, [(POLL_TIME, "g", "t", 100, 1, 2, 119, 11, 40)])
    assert_rows_equal(warnings_df.select("partition_no"), [(40,), (60,), (70,)])


def test_null_join_keys_do_not_match_and_duplicates_are_counted(report):
    commits = [
        *[(POLL_TIME, "g", "t", 0, 5)] * 2,
        (POLL_TIME, "g", "t", 0, 19),
        (POLL_TIME, "g", "t", None, 1),
        (POLL_TIME, "g", "t", 7, 1),
        (POLL_TIME, None, "t", 0, 1),
        (None, "g", "t", 0, 1),
        (POLL_TIME, "g", None, 0, 1),
        (POLL_TIME, "g", "", 0, 3),
        (POLL_TIME, "g", "unlisted", 0, 1),
    ]
    log_end_offsets = [
        (POLL_TIME, "t", 0, 20),
        (POLL_TIME, "t", None, 20),
        (POLL_TIME, None, 0, 20),
        (None, "t", 0, 20),
    ]
    backlog_df, warnings_df = report(
        [("t", 0), ("t", None), (None, 0), ("", 0)], commits, log_end_offsets
    )
    assert_rows_equal(
        backlog_df,
        [
            (POLL_TIME, "g", "t", 4, 1, 2, 31, 15, 0),
            (POLL_TIME, None, "t", 2, 2, 0, 0, None, None),
            (None, "g", "t", 2, 2, 0, 0, None, None),
            (POLL_TIME, "g", None, 1, 1, 0, 0, None, None),
            (POLL_TIME, "g", "", 1, 0, 0, 0, -3, 0),
        ],
    )
    assert_rows_equal(
        warnings_df.groupBy("status").count(), [("alert", 2), ("no_commit", 6)]
    )


def test_report_is_empty_without_commits(report):
    assert [df.count() for df in report([("t", 0)], [], [])] == [0, 0]
