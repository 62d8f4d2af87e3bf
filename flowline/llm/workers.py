"""Apply Python functions to a text column in Arrow slices of bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flowline.llm.columns import text_or_empty

SLICE_BYTES = 2 * 1024**2
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2

_CACHED_WORDS = 800_000
_CACHED_WORD_CHARS = 40


class WordCache(dict):
    """A bounded cache that memoizes `compute` for short words."""

    def __init__(self, compute: Callable[[str], object]):
        self._compute = compute

    def __missing__(self, word: str) -> object:
        value = self._compute(word)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _CACHED_WORD_CHARS:
            self[word] = value
        return value

    def lookup(self, words: pa.Array, value_type: pa.DataType) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        encoded = words.dictionary_encode()
        values = list(map(self.__getitem__, decode_utf8(encoded.dictionary)))
        return pa.array(values, value_type).take(encoded.indices)


def map_slices(
    text: Column | str,
    result_type: str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array | list]],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to a value of DDL type `result_type`. Null is treated as empty.

    Each task calls `mapper_factory` once and applies the returned function to every slice. Texts
    are never split, so a slice can exceed `slice_bytes` by at most one text.

    Spark keeps several off-heap copies of each Arrow batch, so if `BATCH_SETTING` is unset, it is
    set to the larger of `BATCH_BYTES` and `slice_bytes` for the rest of the session. A slice is
    never larger than a batch.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, max(BATCH_BYTES, slice_bytes))
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            for texts in _iter_slices(batch, slice_bytes):
                yield pa.array(mapper(texts), arrow_type)
        # Workers are reused, and `del` alone cannot free a cache in a reference cycle with its
        # owner, so force garbage collection.
        del mapper
        gc.collect()
        pa.default_memory_pool().release_unused()

    return map_batches(text_or_empty(text))


def map_texts(
    text: Column | str,
    result_type: str,
    mapper_factory: Callable[[], Callable[[str], object]],
) -> Column:
    """Like `map_slices`, for a function that takes one text at a time."""

    def make_slice_mapper() -> Callable[[pa.Array], list]:
        mapper = mapper_factory()
        return lambda texts: list(map(mapper, decode_utf8_lossy(texts)))

    return map_slices(text, result_type, make_slice_mapper)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text without decoding them."""
    return texts.cast(pa.large_binary()).to_pylist()


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings. The input must be valid UTF-8."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def decode_utf8_lossy(texts: pa.Array) -> Iterator[str]:
    """Decode an Arrow array to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return (raw.decode(errors="replace") for raw in to_utf8_bytes(texts))


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop]
