"""Splitting skewed keys into chunks must give the same results as a standard window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from flowline.operators.sequences import Sequences
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    measure_rows_read,
)

pytestmark = pytest.mark.usefixtures("cut_heavy_keys")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 100 + [f"k{n % 20}" for n in range(100)]
    values = [None, None, 1, 1, 1, 5, -2, 9]
    records = [(key, time, rng.choice(values)) for time, key in enumerate(keys)]
    rng.shuffle(records)
    return create_df(spark, "key string, time int, value bigint", records)


def build_reference_window(descending=False):
    return Window.partitionBy("key").orderBy(
        desc("time") if descending else asc("time")
    )


def test_only_skewed_keys_are_split(rows):
    sequences = Sequences.of(rows, ["key"], ["time"])
    assert_rows_equal(sequences.heavy.select("key").distinct(), [("hot",), (None,)])


def test_skew_detection_scans_input_once(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert measure_rows_read(spark, lambda: Sequences.of(df, ["id"], ["id"])) == 1000


def test_non_skewed_keys_are_deduplicated_and_ordered_in_one_shuffle(rows):
    non_skewed_df = rows.where(col("key").startswith("k"))
    sequences = Sequences.of(
        non_skewed_df.union(non_skewed_df), ["key"], ["time"], distinct=True
    )
    result = sequences.numbered("n").running_sum(total=col("value")).rows()
    assert sequences.heavy is None
    assert get_physical_plan(result).count("Exchange") == 1
    assert result.count() == non_skewed_df.count()


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_functions(rows, descending):
    value = col("value")
    window = build_reference_window(descending)
    sequences = Sequences.of(rows, ["key"], ["time"], descending=descending)
    assert_rows_equal(
        sequences.numbered("n").running_sum(total=value).totals(overall=value).rows(),
        rows.select(
            "*",
            row_number().over(window),
            F.sum(value).over(window),
            F.sum(value).over(Window.partitionBy("key")),
        ),
    )
    weighted = value * col("time")
    assert_rows_equal(
        sequences.running_max(peak=weighted).earlier_max(record=weighted).rows(),
        rows.select(
            "*",
            F.max(weighted).over(window),
            F.max(weighted).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
    )


def test_sliding_frames_can_exceed_chunk_size_after_filter(rows):
    def build_window_columns(window):
        return {
            "recent": F.sum("time").over(window.rowsBetween(-20, -1)),
            "ahead": lead("time", 9).over(window),
        }

    has_value = col("value").isNotNull()
    sequences = Sequences.of(rows, ["key"], ["time"]).where(has_value)
    assert sequences.piece_length < 9
    assert_rows_equal(
        sequences.sliding(build_window_columns, before=20, after=9).rows(),
        rows.where(has_value).withColumns(
            build_window_columns(build_reference_window())
        ),
    )


def test_segments_span_chunk_boundaries(rows):
    is_start = col("time") % 37 == 0
    segments = Sequences.of(rows, ["key"], ["time"]).segments(is_start, size=count("*"))
    numbered_df = rows.withColumn(
        "segment_no", count_if(is_start).over(build_reference_window())
    )
    assert_rows_equal(segments.rows(), numbered_df.groupBy("key", "segment_no").count())


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=8).selectExpr(
        "1 AS key", "2 AS time"
    )
    result = Sequences.of(duplicates_df, ["key"], ["time"]).running_sum(n=lit(1)).rows()
    assignments = result.select("n", spark_partition_id().alias("task")).toPandas()
    assert sorted(assignments.n) == list(range(1, 8001))
    assert assignments.task.value_counts().max() < 8000 / 3


@pytest.mark.usefixtures("cut_heavy_keys")
def test_precomputed_counts_identify_skewed_keys(spark):
    keys = [None] * 200 + [1] * 20 + [2]
    df = create_df(spark, "time int, key int", enumerate(keys))
    counts_df = df.groupBy("key").agg(count("*").alias("size"))
    sequences = Sequences.of(df, ["key"], ["time"], sizes=counts_df)
    assert_rows_equal(sequences.heavy.groupBy("key").count(), [(None, 200)])
    assert sequences.light.count() == 21
    assert (
        Sequences.of(df.limit(0), ["key"], ["time"], sizes=counts_df.limit(0)).heavy
        is None
    )
