"""Count byte-level BPE tokens without materializing them.

Each pre-token starts as a linked list with one symbol per byte. Adjacent pairs are popped from a
heap and merged, lowest rank first. The token count is the initial length minus the merge count.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from flowline.llm.columns import text_or_empty, with_derived_columns
from flowline.llm.vocabularies import (
    LATIN_LETTERS,
    latin1_byte_level_tokens,
    read_tokenizer_definition,
)
from flowline.llm.workers import WordCache, map_slices, decode_utf8

# A space that follows a non-whitespace character always starts a new token.
_WORD_END = re.compile(r" (?<=\S )")
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_SYMBOL = -1


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (byte-level BPE token count).

    Special tokens are not added, but each one already in the text counts as a single token. Text is
    never truncated, and both counts are 0 for null or empty text. Duplicate rows get the same
    result, no ID column is needed, and empty input gives empty output. Existing columns with the
    output names are overwritten. Raises ValueError unless the tokenizer is plain byte-level BPE.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    if not _is_plain_byte_level(json.loads(definition)):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return with_derived_columns(
        docs,
        map_slices(
            make_valid_utf8(text_col),
            "long",
            lambda: _TokenCounter(definition).of_texts,
        ),
        lambda n: {
            "n_bytes": octet_length(text_or_empty(text_col)).cast("long"),
            "n_tokens": n,
        },
    )


class MergeRules:
    """The ranked merge rules of a BPE model, with symbols mapped to integer IDs."""

    def __init__(self, merges: Sequence[Sequence[str]]):
        symbols = dict.fromkeys(
            symbol for pair in merges for symbol in (*pair, "".join(pair))
        )
        self._numbers = {symbol: symbol_id for symbol_id, symbol in enumerate(symbols)}
        self._results = [self._numbers[left + right] for left, right in merges]
        # Merge ranks indexed by left, then right symbol ID. The last entry is for _NO_SYMBOL.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(symbols) + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[self._numbers[left]][self._numbers[right]] = rank

    def merged_length(self, piece: str) -> int:
        """Return the symbol count of `piece` after all merges, breaking ties left to right."""
        size = len(piece)
        ranks = self._ranks
        merged_ids = self._results
        get_id = self._numbers.get
        # The trailing _NO_SYMBOL is a sentinel for both ends of the list.
        symbols = [get_id(character, _NO_SYMBOL) for character in piece] + [_NO_SYMBOL]
        next_index = list(range(1, size + 1))
        prev_index = list(range(-1, size))
        heap = [
            rank << _POSITION_BITS | left
            for left in range(size - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            rank, left = entry >> _POSITION_BITS, entry & _POSITION_MASK
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged = symbols[left] = merged_ids[rank]
            symbols[right] = _NO_SYMBOL
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            n_merges += 1
            if (rank := ranks[symbols[before]].get(merged)) is not None:
                heappush(heap, rank << _POSITION_BITS | before)
            if (rank := ranks[merged].get(symbols[after])) is not None:
                heappush(heap, rank << _POSITION_BITS | left)
        return size - n_merges


class _TokenCounter:
    """Counts tokens once per distinct word, caching its leading letters and suffix separately."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        merges = config["model"]["merges"]
        self._rules = MergeRules(
            [m.split(" ") if isinstance(m, str) else m for m in merges]
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spellings = latin1_byte_level_tokens()
        self._letter_counts = WordCache(self._count_letters)
        self._other_counts = WordCache(self._count)

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        counts, words, offsets = [], [], [0]
        for text in decode_utf8(texts):
            parts = self._specials.split(text)
            counts.append(len(parts) - 1)
            for first_word, *remaining_words in map(_WORD_END.split, parts):
                counts[-1] += self._other_counts[first_word]
                words += remaining_words
            offsets.append(len(words))
        encoded = pa.array(words, pa.string()).dictionary_encode()
        tokens_per_word = self._of_words(encoded.dictionary)[encoded.indices.to_numpy()]
        return counts + np.diff(np.append(0, np.cumsum(tokens_per_word))[offsets])

    def _of_words(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word when prefixed with a space."""
        letters, suffixes = pc.extract_regex(words, LATIN_LETTERS).flatten()
        suffixes = pc.coalesce(suffixes, pc.binary_join_element_wise(" ", words, ""))
        letter_counts = self._letter_counts.lookup(letters.fill_null(""), pa.int64())
        return pc.add(
            letter_counts, self._other_counts.lookup(suffixes, pa.int64())
        ).to_numpy()

    def _count_letters(self, letters: str) -> int:
        if not letters:
            return 0
        symbols = letters if letters.isascii() else letters.translate(self._spellings)
        return self._rules.merged_length(self._spellings[ord(" ")] + symbols)

    def _count(self, text: str) -> int:
        return sum(self._rules.merged_length(piece) for piece, _ in self._pieces(text))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added = config["added_tokens"]
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in unsupported)
        and not any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
