"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words and
binary-searches it for every benchmark suffix. The corpus is never shuffled for the search.
The benchmark is broadcast in blocks of bounded size, and each block costs one corpus scan.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    zip_with,
)

from flowline.functions.logic import evaluate_once
from flowline.llm.columns import bind, digest, unique_column_name, with_derived_columns
from flowline.llm.suffix_array import SEPARATOR, SuffixArray
from flowline.llm.workers import map_slices, to_utf8_bytes
from flowline.operators.joins import lookup
from flowline.operators.unions import union_all
from flowline.workspace import materialize

_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_LONGEST_MATCHES_SCHEMA = (
    "array<struct<item_id: string, length: long, doc_start: long, item_start: long>>"
)
_HITS_SCHEMA = (
    "struct<n_words: long, starts: array<long>, ends: array<long>, item_ids: array<string>, "
    f"matches: {_LONGEST_MATCHES_SCHEMA}>"
)
_HIT_ARRAY_FIELDS = ("starts", "ends", "item_ids", "matches")


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, match thresholds and per-task size limits.

    A window is `window_words` consecutive words of an item. A shorter item forms a single window,
    and an item with null text or no words has none. Rows with the same id belong to the same item.
    An item with a null id produces hits but is omitted from `item_ids`.
    """

    items: DataFrame
    id_col: str = "item_id"
    text_col: str = "text"
    window_words: int = 13
    min_hit_percent: int = 5
    block_bytes: int = 16 * 1024**2
    shard_bytes: int = 4 * 1024**2


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    A word is a hit if it falls within any occurrence of a window. Adds `n_words`, `n_hit`,
    `hit_spans` (maximal runs of hits, with zero-based `start` and exclusive `end`), `item_ids`
    (sorted strings) and `contaminated` (true if there are hits and they cover at least
    `min_hit_percent` of the words).

    `longest_match` is the longest exact match with an item that contains one of its windows, or
    null. It holds `item_id`, `length` and the word offsets `doc_start` and `item_start`. Ties are
    broken by ascending `doc_start`, `item_id` (nulls last) and `item_start`.

    Texts are never truncated, and null text has no words. Duplicate rows get identical results and
    document ids are not read. An empty corpus returns no rows, and an empty benchmark produces no
    hits. Input columns with the same names as output columns are overwritten.
    """
    hits_col = unique_column_name(docs, "hits")
    hits_df = _with_hits(docs, benchmark, text_col, hits_col)
    return with_derived_columns(
        hits_df, col(hits_col), lambda hits: _contamination_columns(hits, benchmark)
    ).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text_col: str = "text"
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving the schema."""
    hits_col = unique_column_name(docs, "hits")
    contaminated = _contamination_columns(col(hits_col), benchmark)["contaminated"]
    return (
        _with_hits(docs, benchmark, text_col, hits_col)
        .where(~contaminated)
        .drop(hits_col)
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the longest exact match in the corpus for each `item_id`, with no minimum length.

    Each row has the `length` in words, the `doc_id`, and the offsets `doc_start` and `item_start`.
    Ties are broken by the last three in ascending order, null ids last. Items that share no words
    with the corpus are omitted.
    """

    def find_shard_matches(block: Broadcast) -> DataFrame:
        shard_bytes = benchmark.shard_bytes
        matches = map_slices(
            text_col,
            _LONGEST_MATCHES_SCHEMA,
            lambda: _deserialize_block(block).longest,
            shard_bytes,
        )
        return docs.select(col(id_col).alias("doc_id"), inline(matches))

    location_cols = ["doc_id", "doc_start", "item_start"]
    sort_key = struct(-col("length"), col("doc_id").isNull(), *location_cols)
    return (
        union_all([find_shard_matches(block) for block in _broadcast_blocks(benchmark)])
        .groupBy("item_id")
        .agg(min_by(struct("length", *location_cols), sort_key).alias("best"))
        .select("item_id", "best.*")
    )


class _BenchmarkBlock:
    """A block of benchmark items encoded as one sequence of word ids for suffix array search."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        self.numbers: dict[bytes, int] = {}
        self.item_ids = [item_id for item_id, _ in items]
        symbols, widths, starts = [], [], [0]
        for _, text in items:
            words = text.translate(_WORD_BYTES).split()
            symbols += [
                self.numbers.setdefault(word, len(self.numbers) + 1) for word in words
            ]
            symbols.append(SEPARATOR)
            width = min(window_words, len(words))
            widths += [width] * (len(words) - width + 1) + [0] * width
            starts.append(len(symbols))
        self.symbols = np.array(symbols, np.int32)
        self.widths = np.array(widths, np.int32)
        self.starts = np.array(starts)
        self.window_words = window_words
        self.suffixes = SuffixArray(self.symbols)

    def hits(self, texts: pa.Array) -> list[tuple]:
        """Return the word count, hit spans, item ids and longest matches per text in a shard."""
        index, starts = self._index(texts)
        ranges = index.search(self.symbols, self.widths).window
        matched_suffixes = np.flatnonzero(ranges[:, 0] < ranges[:, 1])
        items_by_window = defaultdict(set)
        for suffix, item in zip(
            matched_suffixes, _find_text_indices(self.starts, matched_suffixes)
        ):
            items_by_window[*ranges[suffix].tolist(), self.widths[suffix]].add(
                self.item_ids[item]
            )

        coverage_deltas = np.zeros(starts[-1], np.int32)
        items_by_doc = defaultdict(set)
        matches = defaultdict(list)
        for (low, high, width), item_ids in items_by_window.items():
            positions = index.order[low:high]
            coverage_deltas[positions] += 1
            coverage_deltas[positions + width] -= 1
            for doc, doc_start in _first_offset_per_text(starts, positions):
                items_by_doc[doc] |= item_ids
                if width < self.window_words:
                    matches[doc] += [
                        (item_id, width, doc_start, 0) for item_id in item_ids
                    ]
        hit_mask = np.cumsum(coverage_deltas) > 0
        for doc, match in self._extended(index.symbols, starts, hit_mask):
            matches[doc].append(match)

        results = [(size - 1, [], [], [], []) for size in np.diff(starts).tolist()]
        boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False))
        for doc, item_ids in items_by_doc.items():
            start, stop = np.searchsorted(boundaries, starts[doc : doc + 2])
            offsets = (boundaries[start:stop] - starts[doc]).tolist()
            non_null_ids = list(item_ids - {None})
            results[doc] = (
                results[doc][0],
                offsets[::2],
                offsets[1::2],
                non_null_ids,
                matches[doc],
            )
        return results

    def longest(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each item's longest matches in a shard, grouped by the text containing them."""
        index, starts = self._index(texts)
        matches = index.search(self.symbols, self.widths)
        results = [[] for _ in range(len(texts))]
        for item_id, start, stop in zip(self.item_ids, self.starts, self.starts[1:]):
            length = matches.length[start:stop].max()
            if item_id is None or not length:
                continue
            for suffix in start + np.flatnonzero(matches.length[start:stop] == length):
                low, high = matches.longest[suffix]
                positions = index.order[low:high] - matches.lead[suffix]
                for doc, doc_start in _first_offset_per_text(starts, positions):
                    results[doc].append((item_id, length, doc_start, suffix - start))
        return results

    def _extended(
        self, symbols: np.ndarray, starts: np.ndarray, hit_mask: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield each text's first longest match of at least a full window, once per matching item.

        Such a match is fully covered by `hit_mask`, so only hit words are looked up in the
        benchmark's suffix array. Unlike extending every occurrence of every window, this stays
        cheap when both sides are repetitive.
        """
        positions = np.flatnonzero(hit_mask | np.roll(hit_mask, 1))
        query = np.where(hit_mask[positions], symbols[positions], SEPARATOR)
        matches = self.suffixes.search(query, np.zeros_like(query))
        for doc in np.unique(
            _find_text_indices(starts, positions[matches.length >= self.window_words])
        ):
            start, stop = np.searchsorted(positions, starts[doc : doc + 2])
            best = start + matches.length[start:stop].argmax()
            length = matches.length[best]
            doc_start = positions[best] - starts[doc]
            item_positions = (
                self.suffixes.order[slice(*matches.longest[best])] - matches.lead[best]
            )
            for item, item_start in _first_offset_per_text(self.starts, item_positions):
                yield doc, (self.item_ids[item], length, doc_start, item_start)

    def _index(self, texts: pa.Array) -> tuple[SuffixArray, np.ndarray]:
        """Build a shard's suffix array and return it with the start offset of each text."""
        symbols, starts = [], [0]
        for text in to_utf8_bytes(texts):
            words = text.translate(_WORD_BYTES).split()
            symbols += map(self.numbers.get, words, itertools.repeat(SEPARATOR))
            symbols.append(SEPARATOR)
            starts.append(len(symbols))
        return SuffixArray(np.array(symbols, np.int32)), np.array(starts)


def _find_text_indices(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, positions, side="right") - 1


def _first_offset_per_text(
    starts: np.ndarray, positions: np.ndarray
) -> Iterable[tuple[int, int]]:
    """Return (text index, first relative offset) for each text containing any of `positions`."""
    descending = np.sort(positions)[::-1]
    text_indices = _find_text_indices(starts, descending)
    return dict(
        zip(text_indices.tolist(), (descending - starts[text_indices]).tolist())
    ).items()


def _broadcast_blocks(benchmark: Benchmark) -> Iterator[Broadcast]:
    """Broadcast the benchmark in one or more blocks, each within `block_bytes` or a single item."""
    sc = benchmark.items.sparkSession.sparkContext
    items_df = benchmark.items.select(
        col(benchmark.id_col).cast("string").alias("item_id"),
        col(benchmark.text_col).cast("binary").alias("raw"),
    )
    items, block_size = [], 0
    for item_id, text in items_df.where(F.length("raw") > 0).toLocalIterator():
        item_size = len(text) + len(item_id or "")
        if items and block_size + item_size > benchmark.block_bytes:
            yield sc.broadcast(
                cloudpickle.dumps(_BenchmarkBlock(items, benchmark.window_words))
            )
            items, block_size = [], 0
        items.append((item_id, bytes(text)))
        block_size += item_size
    yield sc.broadcast(
        cloudpickle.dumps(_BenchmarkBlock(items, benchmark.window_words))
    )


def _deserialize_block(block: Broadcast) -> _BenchmarkBlock:
    return cloudpickle.loads(block.value)


def _with_hits(
    docs: DataFrame, benchmark: Benchmark, text_col: str, hits_col: str
) -> DataFrame:
    """Add `hits_col` to `docs` with the combined hits from all benchmark blocks."""

    def search_block(block: Broadcast) -> Column:
        hits = map_slices(
            text_col,
            _HITS_SCHEMA,
            lambda: _deserialize_block(block).hits,
            benchmark.shard_bytes,
        )
        return evaluate_once(hits)

    def find_matching_texts(block: Broadcast) -> DataFrame:
        block_hits = docs.select(
            digest(text_col).alias("digest"), search_block(block).alias("hits")
        )
        return materialize(
            block_hits.where(F.size("hits.starts") > 0).dropDuplicates(["digest"])
        )

    first_block, *other_blocks = _broadcast_blocks(benchmark)
    hits_df = docs.withColumn(hits_col, search_block(first_block))
    if not other_blocks:
        return hits_df
    join_key = unique_column_name(hits_df, "digest")
    extra_hits_col = unique_column_name(hits_df, "more")
    by_text = union_all([find_matching_texts(block) for block in other_blocks]).groupBy(
        "digest"
    )
    extra_hits_df = by_text.agg(collect_list("hits")).toDF(join_key, extra_hits_col)
    merged = col(hits_col)
    for field in _HIT_ARRAY_FIELDS:
        extra_values = coalesce(flatten(col(extra_hits_col)[field]), array())
        merged = merged.withField(field, concat(col(hits_col)[field], extra_values))
    joined = lookup(
        hits_df.withColumn(join_key, digest(text_col)), extra_hits_df, [join_key]
    )
    return joined.withColumn(hits_col, merged).drop(join_key, extra_hits_col)


def _contamination_columns(hits: Column, benchmark: Benchmark) -> dict[str, Column]:
    bounds = arrays_zip(
        sort_array(hits["starts"]).alias("start"), sort_array(hits["ends"]).alias("end")
    )
    spans = bind(bounds, _merge_spans)
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return {
        "n_words": hits["n_words"],
        "n_hit": n_hit,
        "hit_spans": spans,
        "item_ids": sort_array(array_distinct(hits["item_ids"])),
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= benchmark.min_hit_percent * hits["n_words"]),
        "longest_match": array_min(transform(hits["matches"], _match_sort_key))[
            "match"
        ],
    }


def _match_sort_key(match: Column) -> Column:
    tiebreakers = (match["doc_start"], match["item_id"].isNull(), match.alias("match"))
    return struct(-match["length"], *tiebreakers)


def _merge_spans(bounds: Column) -> Column:
    """Merge overlapping or adjacent spans, given starts and ends sorted separately and zipped."""

    def has_gap_before(i: Column) -> Column:
        return coalesce(get(bounds, i)["start"] > get(bounds, i - 1)["end"], lit(True))

    return zip_with(
        F.filter(bounds, lambda _, i: has_gap_before(i)),
        F.filter(bounds, lambda _, i: has_gap_before(i + 1)),
        lambda first_span, last_span: first_span.withField("end", last_span["end"]),
    )
