"""Window computations that stay parallel under key skew.

A standard window shuffles all rows of a key to one task. `Sequences` does that only for light
keys, which fit in a task. Rows of heavy (skewed) keys are sorted across tasks, numbered and split
into equal-sized chunks. Each chunk is computed independently, using a few overlapping rows or the
running aggregate of the preceding chunks. The results match those of a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from flowline.functions.numbers import int_div
from flowline.operators.joins import lookup
from flowline.session import get_parallelism
from flowline.workspace import materialize

# Keys with fewer rows than this are not worth splitting, regardless of their share of the table.
MIN_HEAVY_ROWS_SETTING = "spark.flowline.minHeavyKeyRows"
MIN_HEAVY_ROWS = 40_000

_SAMPLED_ROWS_PER_HEAVY_KEY = 200
_CHUNKS_PER_TASK = 8
_POSITION_COL = "_position"
_CHUNK_COL = "_piece"

_Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sequences:
    """Ordered rows per key. Create with `of`, chain transformations and finish with `rows`."""

    keys: Sequence[str]
    order: Sequence[Column]
    light: DataFrame
    heavy: DataFrame | None = None
    piece_length: int = 1
    # Whether the positions in `heavy` are still contiguous (1, 2, 3, ...).
    gapless: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        descending: bool = False,
        distinct: bool = False,
        sized_by: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ) -> Sequences:
        """Build ordered sequences per key, sampling `df` once to detect heavy keys.

        `distinct` deduplicates rows, with no extra shuffle for light keys. `sized_by` is a
        DataFrame that is cheaper to sample than `df` and has similar row counts per key. If the
        counts are already known, pass `sizes` (the keys and a `size` column) to skip the scan.
        """
        sort_cols = [desc(name) if descending else asc(name) for name in order]
        heavy_keys = _find_heavy_keys(df if sized_by is None else sized_by, keys, sizes)
        is_heavy = (
            xxhash64(*keys).isin(heavy_keys.hashes) if heavy_keys.hashes else lit(False)
        )
        light = df.where(~is_heavy)
        heavy = df.where(is_heavy)
        if distinct:
            light = light.repartition(*keys).distinct()
            heavy = heavy.distinct()
        if not heavy_keys.hashes:
            return cls(keys, sort_cols, light)
        numbered = _with_positions(materialize(heavy), keys, sort_cols)
        return cls(keys, sort_cols, light, numbered, heavy_keys.piece_length)

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including any added columns."""
        if self.heavy is None:
            return self.light
        return self.light.unionByName(self.heavy.drop(_POSITION_COL))

    def where(self, condition: Column) -> Sequences:
        """Filter rows by `condition`."""
        filtered = self._apply(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )
        return replace(filtered, gapless=False)

    def numbered(self, output_col: str) -> Sequences:
        """Add a 1-based row number within each sequence."""
        position = row_number().over(self._window()).cast("bigint")
        return self._without_gaps()._apply(
            lambda df: df.withColumn(output_col, position),
            lambda df: df.withColumn(output_col, col(_POSITION_COL)),
        )

    def running_sum(self, **values: Column) -> Sequences:
        """Add the running sum of each value, including the current row."""
        return self._running(values, F.sum, _null_safe_add, Window.currentRow)

    def running_max(self, **values: Column) -> Sequences:
        """Add the running maximum of each value, including the current row."""
        return self._running(values, F.max, greatest, Window.currentRow)

    def earlier_max(self, **values: Column) -> Sequences:
        """Add the running maximum of each value, excluding the current row."""
        return self._running(values, F.max, greatest, -1)

    def totals(self, **values: Column) -> Sequences:
        """Add the sum of each value over the whole sequence."""

        def transform_light(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: F.sum(v).over(window) for name, v in values.items()}
            )

        def transform_heavy(df: DataFrame) -> DataFrame:
            sums = [F.sum(value).alias(name) for name, value in values.items()]
            return _join_summary(df, df.groupBy(*self.keys).agg(*sums), self.keys)

        return self._apply(transform_light, transform_heavy)

    def sliding(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
    ) -> Sequences:
        """Add window columns that read at most `before` preceding and `after` following rows."""

        def transform_light(df: DataFrame) -> DataFrame:
            return df.withColumns(build_columns(self._window()))

        def transform_heavy(df: DataFrame) -> DataFrame:
            target_chunks = sequence(self._piece(-after), self._piece(before))
            padded = self._spread(df.withColumn(_CHUNK_COL, explode(target_chunks)))
            computed = padded.withColumns(build_columns(self._piece_window()))
            return computed.where(col(_CHUNK_COL) == self._piece()).drop(_CHUNK_COL)

        return self._without_gaps()._apply(transform_light, transform_heavy)

    def segments(self, is_start: Column, **aggregates: Column) -> Sequences:
        """Reduce each segment to one row of `aggregates`, ordered by `segment_no`.

        A new segment begins at every row where `is_start` is true.
        """
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]

        def transform_light(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys, "segment_no").agg(*agg_exprs)

        def transform_heavy(df: DataFrame) -> DataFrame:
            position = F.min(_POSITION_COL).alias(_POSITION_COL)
            return materialize(
                df.groupBy(*self.keys, "segment_no").agg(*agg_exprs, position)
            )

        labelled = self.running_sum(segment_no=when(is_start, 1).otherwise(0))
        aggregated = labelled._apply(transform_light, transform_heavy)
        return replace(aggregated, order=[asc("segment_no")], gapless=False)

    def _apply(self, transform_light: _Step, transform_heavy: _Step) -> Sequences:
        heavy = None if self.heavy is None else transform_heavy(self.heavy)
        return replace(self, light=transform_light(self.light), heavy=heavy)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _piece(self, offset: int = 0) -> Column:
        """Return the chunk index of the row `offset` positions from the current row."""
        return int_div(col(_POSITION_COL) + offset, self.piece_length)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition by key and chunk; an explicit partition count prevents AQE coalescing."""
        return df.repartition(get_parallelism(df.sparkSession), *self.keys, _CHUNK_COL)

    def _piece_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _CHUNK_COL).orderBy(_POSITION_COL)

    def _without_gaps(self) -> Sequences:
        if self.heavy is None or self.gapless:
            return self
        counted = self.running_sum(_count=lit(1)).heavy
        renumbered = counted.drop(_POSITION_COL).withColumnRenamed(
            "_count", _POSITION_COL
        )
        return replace(self, heavy=renumbered, gapless=True)

    def _running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> Sequences:
        def accumulate(
            value: Column, window: WindowSpec, end: int = frame_end
        ) -> Column:
            return aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )

        def transform_light(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {name: accumulate(v, self._window()) for name, v in values.items()}
            )

        def transform_heavy(df: DataFrame) -> DataFrame:
            df = df.withColumn(_CHUNK_COL, self._piece())
            chunk_keys = [*self.keys, _CHUNK_COL]
            chunk_aggs = df.groupBy(*chunk_keys).agg(
                *(aggregate(v).alias(n) for n, v in values.items())
            )
            across_chunks = Window.partitionBy(*self.keys).orderBy(_CHUNK_COL)
            carry = struct(
                *(
                    accumulate(col(name), across_chunks, -1).alias(name)
                    for name in values
                )
            )
            with_carry = _join_summary(
                df, chunk_aggs.select(*chunk_keys, carry.alias("_carry")), chunk_keys
            )
            results = {
                name: combine(
                    col("_carry")[name], accumulate(value, self._piece_window())
                )
                for name, value in values.items()
            }
            return (
                self._spread(with_carry).withColumns(results).drop("_carry", _CHUNK_COL)
            )

        return self._apply(transform_light, transform_heavy)


def min_heavy_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is always processed in a single task."""
    return int(spark.conf.get(MIN_HEAVY_ROWS_SETTING, str(MIN_HEAVY_ROWS)))


class _HeavyKeys(NamedTuple):
    hashes: list[int]
    piece_length: int


def _find_heavy_keys(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> _HeavyKeys:
    """Find keys with more rows than the per-task average; there is at most one per task."""
    num_tasks = get_parallelism(df.sparkSession)
    min_rows = min_heavy_rows(df.sparkSession)
    key_hash = xxhash64(*keys).alias("key_hash")

    def take_largest(counts: DataFrame) -> list[Row]:
        large_keys = counts.where(col("size") > min_rows)
        return large_keys.orderBy(desc("size"), "key_hash").take(num_tasks + 1)

    if sizes is None:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HEAVY_KEY / min_rows)
        sample = df.select(key_hash).sample(fraction, seed=0)
        # The rollup's grand total row sorts first.
        estimates = sample.rollup("key_hash").agg((count("*") / fraction).alias("size"))
        total, *candidates = take_largest(estimates) or [None]
    else:
        candidates = take_largest(sizes.select(key_hash, "size"))
        total = sizes.agg(F.sum("size").alias("size")).first() if candidates else None
    if not candidates:
        return _HeavyKeys([], 1)
    rows_per_task = total.size / num_tasks
    hashes = [key.key_hash for key in candidates if key.size > rows_per_task]
    return _HeavyKeys(hashes, math.ceil(rows_per_task / _CHUNKS_PER_TASK))


def _with_positions(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[Column]
) -> DataFrame:
    """Add a 1-based row number per key using a distributed sort.

    Tied rows are distributed by input partition ID, which is stable across task retries. They
    compress so well that Spark would coalesce them again without an explicit partition count.
    Range boundaries come from sampling, so the result is materialized for all readers to share.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_parallelism(df.sparkSession), *keys, *sort_cols, "_origin"
        )
        .sortWithinPartitions(*keys, *sort_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    materialized = materialize(sorted_df.drop("_origin"))
    partition_stats = materialized.groupBy(*keys, "_slice").agg(
        count("*").alias("_size"), F.max("_row").alias("_last_row")
    )
    last_position = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (last_position - col("_last_row")).alias("_shift")
    )
    with_offsets = _join_summary(materialized, offsets, [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias(_POSITION_COL)
    )


def _join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Broadcast join a summary per heavy key or chunk; its size is bounded by the task count."""
    return lookup(df, broadcast(summary), join_keys)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
