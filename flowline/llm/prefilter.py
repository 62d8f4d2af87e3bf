"""Prefilter a large table at scan time to reduce the data shuffled by a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from flowline.llm.columns import unique_column_name

# Maximum number of 64-bit words (one per row) in the bitmap, regardless of the number of keys.
_BITMAP_WORDS = 2**21


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Keep rows whose `key_col` occurs in `keys`, plus false positives that a later join must remove.

    The keys are hashed into a bounded-size broadcast bitmap (a single-hash Bloom filter). The false
    positive rate is the fraction of bits that are set.
    """
    key_hash = xxhash64(key_col)
    word_index = pmod(key_hash, _BITMAP_WORDS)
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bitmap = keys.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    is_set = (word_index == col(word_col)) & (getbit(bits_col, bit_index) == 1)
    return df.join(broadcast(bitmap), is_set, "left_semi")
