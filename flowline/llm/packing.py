"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks by the binary representation of its length, and chunks are
bucketed by length. Every chunk is a complete training sequence, so sequences need no padding and
never cross document boundaries.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    concat,
    count,
    create_map,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from flowline.functions.logic import evaluate_once
from flowline.functions.numbers import int_div
from flowline.llm.token_ids import ID_TYPE
from flowline.workspace import materialize


def pack_documents(
    docs: DataFrame,
    ids: Column,
    max_length: int = 4096,
    batch_tokens: int = 2**19,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per training sequence, given each document's `ids` from `token_ids`.

    Each document is split into as many `max_length` chunks as fit, then into decreasing powers of
    two. The output has `doc_id`, `doc_tokens` and the chunk's `start` offset, `length` and `ids`.
    `sequence_id` is contiguous from 0, longest bucket first, and `batch` indexes groups of
    `batch_tokens` tokens within a bucket. Numbering does not shuffle token data: within a bucket,
    sequences are ordered by input partition, then `doc_id` and `start`.

    Every input row is packed, including duplicates and rows with a null id. Null or empty `ids`
    produce no chunks, empty input produces empty output, and other input columns are dropped.
    """
    if max_length < 1 or max_length & (max_length - 1) or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    length = col("length")
    bytes_per_token = ID_TYPE.itemsize
    doc_tokens = int_div(F.length("ids"), bytes_per_token)
    chunks = materialize(
        docs.select(col(id_col).alias("doc_id"), evaluate_once(ids).alias("ids"))
        .select(
            "*",
            doc_tokens.alias("doc_tokens"),
            inline(_chunk_spans(doc_tokens, max_length)),
        )
        .withColumn(
            "ids",
            substring(
                "ids", col("start") * bytes_per_token + 1, length * bytes_per_token
            ),
        )
        .sortWithinPartitions(length.desc(), "doc_id", "start")
        .withColumns(
            {"task": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    offsets = _partition_offsets(chunks)
    bucket_position = col("row") + col("shift")
    return chunks.join(offsets, ["length", "task"]).select(
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
        (_bucket_start_ids(offsets)[length] + bucket_position).alias("sequence_id"),
        int_div(bucket_position * length, batch_tokens).alias("batch"),
    )


def _chunk_spans(n_tokens: Column, max_length: int) -> Column:
    """Return the `start` and `length` of each chunk of a document with `n_tokens` tokens."""

    def make_span(start: Column, length: int) -> Column:
        return struct(start, lit(length)).cast("struct<start: long, length: long>")

    placeholders = array_repeat(lit(0), int_div(n_tokens, max_length).cast("int"))
    full_spans = transform(
        placeholders, lambda _, i: make_span(i * max_length, max_length)
    )
    powers = [2**bit for bit in reversed(range(max_length.bit_length() - 1))]
    tail_spans = (
        when(n_tokens.bitwiseAND(n) > 0, make_span(n_tokens - n_tokens % (2 * n), n))
        for n in powers
    )
    return array_compact(concat(full_spans, array(*tail_spans)))


def _partition_offsets(chunks: DataFrame) -> DataFrame:
    """Return the chunk count and the offset from row id to bucket position, per bucket and partition."""
    partition_stats = chunks.groupBy("length", "task").agg(
        count("*").alias("pieces"), F.min("row").alias("first_row")
    )
    running_total = F.sum("pieces").over(Window.partitionBy("length").orderBy("task"))
    offset = running_total - col("pieces") - col("first_row")
    return materialize(
        partition_stats.select("length", "task", "pieces", offset.alias("shift"))
    )


def _bucket_start_ids(offsets: DataFrame) -> Column:
    """Return a map from each bucket's sequence length to its first sequence id."""
    bucket_sizes = sorted(
        offsets.groupBy("length").sum("pieces").collect(), reverse=True
    )
    starts = itertools.accumulate((size for _, size in bucket_sizes), initial=0)
    entries = [
        lit(n)
        for (length, _), start in zip(bucket_sizes, starts)
        for n in (length, start)
    ]
    return create_map(*entries).cast("map<long, long>")
