import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from flowline.operators.asof import asof_join
from flowline.operators.joins import semi_join, anti_join, lookup
from flowline.operators.ranking import keep_first, keep_last, top_k
from flowline.session import settings
from tests.support import assert_rows_equal, create_df, get_physical_plan


def test_joins_are_null_safe(spark):
    df = create_df(spark, "key int", [(1,), (2,), (None,), (None,)])
    lookup_df = create_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert_rows_equal(
        lookup(df, lookup_df, ["key"]), [(1, "one"), (2, None)] + [(None, "none")] * 2
    )
    assert_rows_equal(semi_join(df, lookup_df, ["key"]), [(1,), (None,), (None,)])
    assert_rows_equal(anti_join(df, lookup_df, ["key"]), [(2,)])


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", when(col("id") % 10 > 0, 0).otherwise(col("id"))
    )
    with settings(spark, skew_join_conf):
        total_df = lookup(df, df.groupBy("key").count(), ["key"]).agg(
            F.sum(expr("id * count"))
        )
        total_df.collect()
        assert "skew=true" in get_physical_plan(total_df)


@pytest.mark.usefixtures("cut_heavy_keys")
def test_asof_join_matches_latest_fact_within_lookback_window(spark):
    events = [(1, time) for time in range(-40, 80)] + [(1, 10), (2, 99)]
    facts = [
        (1, 10, 2, "b"),
        (1, 10, 1, "z"),
        (1, 50, 0, "c"),
        (1, -30, 0, "a"),
        (3, 0, 0, "x"),
    ]
    fact_labels = {-30: "a", 10: "b", 50: "c"}
    event_labels = {
        since + age: label for since, label in fact_labels.items() for age in range(26)
    }
    joined_df = asof_join(
        create_df(spark, "key int, time int", events),
        create_df(spark, "key int, since int, revision int, label string", facts),
        ["key"],
        event_time=col("time"),
        fact_time=col("since"),
        max_age=25,
        ties=["revision"],
    )
    expected = [(key, time, event_labels.get(time)) for key, time in events]
    assert_rows_equal(joined_df.select("key", "time", "match.label"), expected)


def test_deduplication_ranks_nulls_lowest_and_breaks_ties_by_remaining_columns(spark):
    df = create_df(
        spark,
        "note string, key int, version int",
        [("a", 1, 2), ("b", 1, 2), ("c", 1, None), ("d", None, 0)],
    )
    assert_rows_equal(
        keep_last(df, ["key"], ["version"], copies=count("*")),
        [("b", 1, 2, 3), ("d", None, 0, 1)],
    )
    assert_rows_equal(
        keep_first(df, ["key"], ["version"]), [("c", 1, None), ("d", None, 0)]
    )


def test_top_k_limits_rows_before_the_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", col("id") % 2)
    top_df = top_k(df, ["key"], [desc("id")], 2, "rank")
    assert "Partial" in get_physical_plan(top_df)
    assert_rows_equal(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
