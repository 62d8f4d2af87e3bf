"""Word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from flowline.llm.workers import map_slices, to_utf8_bytes

# Odd multiplier (2**64 divided by the golden ratio) that makes the hash sensitive to word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of `width` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A non-blank text with fewer
    than `width` words produces a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not word_hashes.size:
        return word_hashes
    width = min(width, word_hashes.size)
    n_shingles = word_hashes.size - width + 1
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_shingles]
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def shingles(text: Column | str, width: int, sample_fraction: float = 1.0) -> Column:
    """Return a struct with the `size` and `hashes` of a text's shingle set.

    If `sample_fraction` is below 1, `hashes` is limited to that fixed fraction of the hash range.
    """
    max_hash = np.uint64(int(sample_fraction * 2**64) - 1)

    def shingle_batch(texts: pa.Array) -> pa.StructArray:
        shingle_sets = [shingle_hashes(text, width) for text in to_utf8_bytes(texts)]
        sampled_sets = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in shingle_sets
        ]
        offsets = np.cumsum([0, *map(len, sampled_sets)], dtype=np.int32)
        hash_lists = pa.ListArray.from_arrays(
            offsets, np.concatenate(sampled_sets).view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [list(map(len, shingle_sets)), hash_lists], ["size", "hashes"]
        )

    return map_slices(
        text, "struct<size: long, hashes: array<long>>", lambda: shingle_batch
    )
