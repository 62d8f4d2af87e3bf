"""Encode text as token IDs, packed as little-endian uint32 values in a binary column."""

from __future__ import annotations

import json
import operator
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, make_valid_utf8
from tokenizers import Tokenizer

from flowline.llm.vocabularies import (
    LATIN_LETTERS,
    latin1_byte_level_tokens,
    read_tokenizer_definition,
)
from flowline.llm.workers import WordCache, map_slices, decode_utf8

ID_TYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer configs that identify tokenizers which lowercase the text, drop
# whitespace and encode each run of letters independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def token_ids(text: Column | str, tokenizer_file: str, eos_id: int) -> Column:
    """Encode the full text with a `tokenizers` file and append `eos_id`. Null is treated as empty.

    No other special token is added. If the tokenizer is known to encode words independently, only
    distinct words are encoded, which produces the same IDs several times faster.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    encoder = (
        _WordEncoder
        if _encodes_words_independently(json.loads(definition))
        else _TextEncoder
    )
    ids = map_slices(
        make_valid_utf8(text), "binary", lambda: encoder(definition).encode
    )
    return concat(ids, lit(np.array(eos_id, ID_TYPE).tobytes()))


class _TextEncoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array | list[bytes]:
        return list(map(self.ids, decode_utf8(texts)))

    def ids(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE).tobytes()


class _WordEncoder(_TextEncoder):
    """Encodes each distinct word once, caching its leading letters and suffix separately."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._tokenize = self._tokenizer.model.tokenize
        self._id_of = operator.attrgetter("id")
        self._pack = struct.Struct("<I").pack
        self._spellings = latin1_byte_level_tokens()
        self._letter_ids = WordCache(self._encode_letters)
        self._other_ids = WordCache(self.ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        letters, suffixes = pc.extract_regex(
            encoded.dictionary, LATIN_LETTERS
        ).flatten()
        ids = pc.binary_join_element_wise(
            self._letter_ids.lookup(pc.utf8_lower(letters.fill_null("")), pa.binary()),
            self._other_ids.lookup(
                pc.coalesce(suffixes, encoded.dictionary), pa.binary()
            ),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(encoded.indices)), b""
        )

    def _encode_letters(self, letters: str) -> bytes:
        symbols = letters if letters.isascii() else letters.translate(self._spellings)
        return b"".join(map(self._pack, map(self._id_of, self._tokenize(symbols))))


def _encodes_words_independently(config: dict) -> bool:
    special_tokens = (token["content"] for token in config["added_tokens"])
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and all(
            token.startswith("<") and token.split() == [token]
            for token in special_tokens
        )
    )
