"""Task-local step of the Jaccard similarity join, run on a bounded number of sets.

Implements both skipping techniques from Wang, Qin, Lin, Zhang and Chang (2017). Index-level
skipping splits each posting list into blocks by set size, sorted by token position, so a probe can
skip the rest of a block once an entry fails the position filter. Answer-level skipping avoids
probing a set that is very similar to one already probed: its overlaps are computed incrementally
from that set's overlaps and the differences between the two sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np


class SkippingIndex:
    """Inverted index over sets whose tokens follow one global order, rarest first.

    Set i has `sizes[i]` elements, of which `tokens[offsets[i]:offsets[i + 1]]` are indexed. Any
    omitted elements must be unique to that set.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._offsets, self._sizes = offsets, sizes
        self._marked = np.zeros(len(vocabulary), bool)
        lengths = np.diff(offsets)
        set_ids = np.repeat(np.arange(len(sizes)), lengths)
        # Positions are stored as suffix lengths: the number of tokens from there to the end of the set.
        suffix_lengths = offsets[set_ids + 1] - np.arange(len(tokens))
        order = np.lexsort((-suffix_lengths, sizes[set_ids], self._tokens))
        self._entries = set_ids[order]
        entry_tokens = self._tokens[order]
        entry_sizes = sizes[self._entries]
        is_block_start = (
            np.diff(entry_tokens, prepend=-1) | np.diff(entry_sizes, prepend=-1)
        ) != 0
        self._block_starts = np.append(np.flatnonzero(is_block_start), len(tokens))
        self._block_sizes = entry_sizes[is_block_start]
        self._first_blocks = entry_tokens[is_block_start].searchsorted(
            np.arange(len(vocabulary) + 1)
        )
        self._stride = int(lengths.max()) + 1
        self._entry_keys = (
            np.cumsum(is_block_start) - 1
        ) * self._stride - suffix_lengths[order]

    def answers(
        self, query_mask: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set id selected by `query_mask` with all others of similarity >= `threshold`.

        Jaccard distance satisfies the triangle inequality, so one probe at `threshold - slack`
        finds all matches for every set within distance `slack` of the probed set.
        """
        slack = min(1 - threshold, threshold / 4)
        pending = query_mask.copy()
        for anchor in np.flatnonzero(query_mask).tolist():
            if not pending[anchor]:
                continue
            candidate_ids = self.candidates(anchor, threshold - slack)
            overlaps = self._overlaps(anchor, candidate_ids)
            neighbours = self._similar(anchor, candidate_ids, overlaps, 1 - slack)
            for query in [anchor, *neighbours[pending[neighbours]].tolist()]:
                pending[query] = False
                query_overlaps = (
                    overlaps + self._overlap_changes(anchor, query)[candidate_ids]
                )
                yield query, self._similar(
                    query, candidate_ids, query_overlaps, threshold
                )

    def candidates(self, query: int, threshold: Fraction) -> np.ndarray:
        """Return `query` and the ids of sets that pass the prefix and position filters for `threshold`."""
        tokens = self._set(query)
        size = self._sizes[query]
        prefix = tokens[: max(0, len(tokens) - _ceil_fraction(size, threshold) + 1)]
        starts = self._first_blocks[prefix]
        stops = self._first_blocks[prefix + 1]
        blocks = _concat_ranges(starts, stops)
        min_overlaps = _ceil_fraction(
            size + self._block_sizes[blocks], threshold / (1 + threshold)
        )
        is_feasible = min_overlaps <= np.repeat(
            len(tokens) - np.arange(len(prefix)), stops - starts
        )
        blocks = blocks[is_feasible]
        min_overlaps = min_overlaps[is_feasible]
        cutoffs = np.searchsorted(
            self._entry_keys, blocks * self._stride - min_overlaps, side="right"
        )
        return np.unique(
            np.append(
                self._entries[_concat_ranges(self._block_starts[blocks], cutoffs)],
                query,
            )
        )

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _held_by(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marked[self._set(set_id)] = True
        is_member = self._marked[tokens]
        self._marked[self._set(set_id)] = False
        return is_member

    def _overlaps(self, query: int, candidate_ids: np.ndarray) -> np.ndarray:
        starts = self._offsets[candidate_ids]
        stops = self._offsets[candidate_ids + 1]
        in_query = self._held_by(query, self._tokens[_concat_ranges(starts, stops)])
        return np.add.reduceat(
            in_query, np.cumsum(stops - starts) - (stops - starts), dtype=np.int64
        )

    def _overlap_changes(self, anchor: int, query: int) -> np.ndarray:
        """Return each set's overlap with `query` minus its overlap with `anchor`."""
        deltas = np.zeros(len(self._sizes), np.int64)
        if query != anchor:
            for sign, left, right in ((1, query, anchor), (-1, anchor, query)):
                tokens = self._set(left)[~self._held_by(right, self._set(left))]
                bounds = self._block_starts[self._first_blocks[[tokens, tokens + 1]]]
                postings = self._entries[_concat_ranges(*bounds)]
                deltas += sign * np.bincount(postings, minlength=len(deltas))
        return deltas

    def _similar(
        self,
        query: int,
        candidate_ids: np.ndarray,
        overlaps: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        union_sizes = self._sizes[query] + self._sizes[candidate_ids] - overlaps
        meets_threshold = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        return candidate_ids[meets_threshold & (candidate_ids != query)]


def _ceil_fraction(count: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-count * fraction.numerator // fraction.denominator)


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, stop) into one array."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
