"""Suffix array over the word ids of one shard, with batched pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Sentinel that matches nothing, including itself. Terminates each text and replaces unmatchable words.
SEPARATOR = 0


class Matches(NamedTuple):
    """The longest match and the window occurrences for each suffix of a pattern sequence."""

    length: np.ndarray
    # [start, stop) ranges into `SuffixArray.order`. A longest match starts `lead` symbols before
    # each suffix in its range.
    longest: np.ndarray
    lead: np.ndarray
    window: np.ndarray


class SuffixArray:
    """Suffix array over positive symbols and separators; `order` holds the sorted suffixes' offsets."""

    def __init__(self, symbols: np.ndarray):
        """Sort by prefix doubling (Manber and Myers, 1993), re-sorting only tied suffixes."""
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        rank = np.empty(size, np.int64)
        slots = np.arange(size)
        keys = np.where(symbols == SEPARATOR, slots - size, symbols)
        depth = 1
        while slots.size:
            sort_indices = np.argsort(keys)
            self.order[slots] = starts = self.order[slots][sort_indices]
            keys = keys[sort_indices]
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            rank[starts] = np.maximum.accumulate(np.where(is_boundary[:-1], slots, 0))
            is_tied = ~(is_boundary[:-1] & is_boundary[1:])
            slots, starts = slots[is_tied], starts[is_tied]
            keys = rank[starts] * size + rank[starts + depth]
            depth *= 2

    def search(self, patterns: np.ndarray, widths: np.ndarray) -> Matches:
        """Binary-search every suffix of `patterns`, narrowing its range one symbol at a time.

        `widths` gives each suffix's window length, or 0 for no window. A suffix whose occurrences
        align exactly with the next suffix's reuses that result, keeping long matches linear in cost.
        """
        n_suffixes = len(patterns)
        length = np.zeros(n_suffixes, np.int64)
        ranges = np.tile([0, len(self.order)], (n_suffixes, 1))
        window_ranges = np.zeros_like(ranges)
        source = np.arange(n_suffixes)
        active = np.flatnonzero(patterns != SEPARATOR)
        depth = 0
        while active.size:
            targets = patterns[active + depth]
            low = self._lower_bound(
                ranges[active, 0], ranges[active, 1], depth, targets
            )
            high = self._lower_bound(low, ranges[active, 1], depth, targets + 1)
            aligns_with_next = (
                high - low == ranges[active + 1, 1] - ranges[active + 1, 0]
            )
            matched = (targets != SEPARATOR) & (low < high)
            active, depth = active[matched], depth + 1
            ranges[active], length[active] = (
                np.column_stack([low, high])[matched],
                depth,
            )
            window_matches = active[widths[active] == depth]
            window_ranges[window_matches] = ranges[window_matches]
            can_reuse_next = aligns_with_next[matched] & (widths[active] <= depth)
            source[active[can_reuse_next]] = n_suffixes
            active = active[~can_reuse_next]
        source = np.minimum.accumulate(source[::-1])[::-1]
        lead = source - np.arange(n_suffixes)
        return Matches(length[source] + lead, ranges[source], lead, window_ranges)

    def _lower_bound(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first suffix in each range whose symbol at `depth` is >= its target."""
        low, high = low.copy(), high.copy()
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
        return low
