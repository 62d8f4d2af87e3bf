"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Exact duplicates are detected by digest. The distinct lines are then filtered by blocking key, and
the remaining candidates are matched with a deletion-neighbourhood join. The result is exact, and
groups of identical or similar lines are never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flowline.functions.numbers import int_div
from flowline.llm.columns import WORD, bind, digest, document_key, unique_column_name
from flowline.llm.deletion_variants import (
    VARIANT_SCHEMA,
    deletion_variants,
    within_edit_distance,
)
from flowline.llm.prefilter import prefilter_by_keys
from flowline.llm.workers import decode_utf8_lossy
from flowline.operators.joins import lookup
from flowline.workspace import materialize, releases_scratch

_VARIANTS_PER_BATCH = 100_000


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    removed_col: str | None = "removed_lines",
) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus.

    Lines are split on line feeds and ordered by document id, then position. A line is removed if it
    equals any earlier line, or if both have at least `min_chars` characters and their Levenshtein
    distance is at most `max_edits`. Blank lines are kept. If set, `removed_col` holds the zero-based
    numbers of the removed lines. A line of n characters has about `n ** max_edits` deletion
    variants, so `max_edits` above 1 is only practical for short lines.

    Lines are compared without truncation. A null text stays null, and a text with all lines removed
    becomes empty. Null ids sort last, and different texts with the same id are ordered by digest.
    Rows with the same id and text count as one document and get the same result. Empty input
    produces empty output, and all other columns pass through regardless of their names.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    key_col = unique_column_name(docs, "doc")
    numbers_col = unique_column_name(docs, "removed")
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    texts = keyed_docs.select(key_col, text_col).toDF("doc", "text")
    removals = _find_lines_to_remove(texts, max_edits, min_chars).toDF(
        key_col, numbers_col
    )
    line_numbers = coalesce(numbers_col, array().cast("array<int>"))
    output_cols = {
        text_col: coalesce(_remove_lines(col(text_col), col(numbers_col)), text_col)
    }
    if removed_col:
        output_cols[removed_col] = line_numbers
    return (
        keyed_docs.join(removals, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, numbers_col)
    )


@releases_scratch
def _find_lines_to_remove(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the sorted line numbers to remove for each `doc` that has duplicate lines."""
    line = col("line")
    lines = materialize(
        texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
        .where(line.rlike(WORD))
        .select(
            struct("doc", "number").alias("place"),
            digest(line).alias("digest"),
            when(F.length(line) >= min_chars, _blocking_keys(line, max_edits)).alias(
                "pieces"
            ),
        )
    )
    distinct_lines = materialize(
        lines.groupBy("digest").agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            first("pieces").alias("pieces"),
        )
    )
    repeated_lines = distinct_lines.where(col("copies") > 1).select("digest", "first")
    duplicates = (
        lines.join(repeated_lines, "digest")
        .where(col("place") != col("first"))
        .select("place")
    )
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicates(
                _find_candidate_lines(texts, distinct_lines), max_edits
            )
        )
    line_numbers = sort_array(collect_set("place.number"))
    return duplicates.groupBy("place.doc").agg(line_numbers.alias("numbers"))


def _blocking_keys(line: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within `max_edits` edits share at least one.

    If the shorter line is split into k + 1 segments, k edits leave at least one intact. That segment
    is a common prefix, a common suffix, or an inner segment shifted by at most k characters.
    """

    def build_keys(length: Column) -> Column:
        keys = []
        for shorter_len in (
            length - length_diff for length_diff in range(max_edits + 1)
        ):
            width = int_div(shorter_len, max_edits + 1)
            starts = [(0, lit(0)), (max_edits, length - width)]
            shifts = range(-max_edits, max_edits + 1)
            starts += [
                (n, n * width + shift) for n in range(1, max_edits) for shift in shifts
            ]
            keys += [
                xxhash64(shorter_len, lit(n), line.substr(start + 1, width))
                for n, start in starts
            ]
        return array_distinct(array(*keys))

    return bind(F.length(line), build_keys)


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return `line_id`, `place` and `line` for distinct lines that share a blocking key."""
    blocking_keys = distinct_lines.select(
        xxhash64("digest").alias("tag"), explode("pieces").alias("piece")
    )
    shared_keys = materialize(
        blocking_keys.groupBy("piece").count().where("count > 1").select("piece")
    )
    candidate_hashes = materialize(
        blocking_keys.join(shared_keys, "piece", "left_semi").select("tag")
    )
    candidates_by_doc = materialize(
        distinct_lines.join(
            candidate_hashes, xxhash64("digest") == col("tag"), "left_semi"
        )
        .groupBy("first.doc")
        .agg(collect_list("first.number").alias("numbers"))
    )

    def select_candidates(lines: Column) -> Column:
        return transform(
            "numbers", lambda n: struct(n.alias("number"), lines[n].alias("line"))
        )

    return materialize(
        prefilter_by_keys(texts, candidates_by_doc, "doc")
        .join(candidates_by_doc, "doc")
        .select("doc", inline(bind(split("text", "\n"), select_candidates)))
        .select(struct("doc", "number").alias("place"), "line")
        .distinct()
        .withColumn("line_id", monotonically_increasing_id())
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the position (`place`) of each line within `max_edits` edits of an earlier line.

    Lines with the same variant and layout are equally close to any other line with that variant,
    so the earliest one is used as the group's representative.
    """
    variants = _find_shared_variants(lines, max_edits)
    representatives = variants.groupBy(
        "variant", "layout", "deleted", "first_gap", "last_gap"
    ).agg(F.min("place").alias("place"))
    representatives_by_variant = representatives.select(
        "variant", struct("*").alias("leader")
    )
    within_edit_budget = col("deleted") + col("leader.deleted") <= max_edits
    gaps_overlap = greatest("first_gap", "leader.first_gap") <= least(
        "last_gap", "leader.last_gap"
    )
    candidate_pairs = (
        lookup(variants, representatives_by_variant, ["variant"], "inner")
        .where(
            (col("leader.place") < col("place")) & (within_edit_budget | gaps_overlap)
        )
        .select("place", col("leader.place").alias("earlier"))
        .distinct()
        .join(lines.select("place", "line"), "place")
        .join(lines.select("place", "line").toDF("earlier", "earlier_line"), "earlier")
    )

    @arrow_udf("boolean")
    def is_near_duplicate(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        pairs = zip(decode_utf8_lossy(left_lines), decode_utf8_lossy(right_lines))
        return pa.array(
            [within_edit_distance(left, right, max_edits) for left, right in pairs],
            pa.bool_(),
        )

    return candidate_pairs.where(is_near_duplicate("line", "earlier_line")).select(
        "place"
    )


def _find_shared_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the deletion variants shared by multiple lines, with each line's `place`.

    The lines are distinct, so line length and alphabet size bound the number of lines per variant.
    """

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for line_id, line in zip(
                batch["line_id"].to_pylist(), decode_utf8_lossy(batch["line"])
            ):
                columns = deletion_variants(line, max_edits)
                count = len(columns["variant"])
                buffer.append(
                    pa.record_batch({"line_id": np.full(count, line_id), **columns})
                )
                if (buffered_rows := buffered_rows + count) >= _VARIANTS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
        yield from buffer

    variants = lines.select("line_id", "line").mapInArrow(
        generate_variants, f"line_id long, {VARIANT_SCHEMA}"
    )
    lines_per_variant = F.count("*").over(Window.partitionBy("variant"))
    shared_variants = (
        variants.withColumn("sharers", lines_per_variant)
        .where("sharers > 1")
        .drop("sharers")
    )
    return materialize(
        shared_variants.join(lines.select("line_id", "place"), "line_id").drop(
            "line_id"
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`, or return null if `line_numbers` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_numbers, lambda n: lines[n]), "\n")

    return when(line_numbers.isNotNull(), bind(split(text, "\n"), join_remaining_lines))
