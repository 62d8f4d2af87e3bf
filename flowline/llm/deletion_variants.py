"""Deletion neighbourhoods (Bocek, Hunt and Stiller, 2007) and bounded edit distance.

Two strings within k edits can be made equal by deleting at most k characters from each.
"""

from __future__ import annotations

import itertools
import os

import numpy as np

VARIANT_SCHEMA = "variant long, layout long, deleted int, first_gap int, last_gap int"


def deletion_variants(line: str, max_edits: int) -> dict[str, np.ndarray]:
    """Return `VARIANT_SCHEMA` columns for each distinct variant with up to `max_edits` deletions.

    `variant` is the hash of the resulting string, computed in constant time from prefix sums
    without building the string. A gap is a position in the variant where a character was deleted.
    `layout` hashes all gap combinations that produce the variant, and `first_gap` and `last_gap`
    are their minimum and maximum positions.
    """
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.int64)
    positional_codes = (code_points << 32) + np.arange(len(code_points))
    # Row s holds prefix sums of the character hashes, with positions shifted left by s deletions.
    prefix_sums = np.zeros((max_edits + 1, len(code_points) + 1), np.uint64)
    prefix_sums[:, 1:] = np.cumsum(
        _splitmix64(positional_codes - np.arange(max_edits + 1)[:, None]), axis=1
    )
    parts = [
        _hash_variants(prefix_sums, n_deleted)
        for n_deleted in range(min(max_edits, len(code_points)) + 1)
    ]
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check that the Levenshtein distance is at most `max_edits`, in time linear in the length."""
    if left == right:
        return True
    if max_edits < max(1, abs(len(left) - len(right))):
        return False
    prefix_len = len(os.path.commonprefix([left, right]))
    return any(
        within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _hash_variants(prefix_sums: np.ndarray, n_deleted: int) -> dict[str, np.ndarray]:
    length = prefix_sums.shape[1] - 1
    if n_deleted:
        flat_positions = itertools.chain.from_iterable(
            itertools.combinations(range(length), n_deleted)
        )
        positions = np.fromiter(flat_positions, np.int64).reshape(-1, n_deleted)
    else:
        positions = np.zeros((1, 0), np.int64)
    shifts = np.arange(n_deleted)
    hashes = (
        prefix_sums[shifts, positions] - prefix_sums[shifts + 1, positions + 1]
    ).sum(axis=1) + prefix_sums[n_deleted, length]
    order = np.argsort(hashes)
    hashes = hashes[order]
    gaps = positions[order] - shifts
    group_starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return {
        "variant": hashes[group_starts].view(np.int64),
        "layout": np.add.reduceat(
            _splitmix64(_splitmix64(gaps).sum(axis=1)), group_starts
        ).view(np.int64),
        "deleted": np.full(len(group_starts), n_deleted, np.int32),
        "first_gap": np.minimum.reduceat(
            gaps.min(axis=1, initial=length), group_starts
        ).astype(np.int32),
        "last_gap": np.maximum.reduceat(
            gaps.max(axis=1, initial=-1), group_starts
        ).astype(np.int32),
    }


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, using its published constants."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
