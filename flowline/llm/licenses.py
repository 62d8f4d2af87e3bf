"""Detect licence texts and notices using the Dice coefficient of word bigrams.

A passage is any run of consecutive lines and sentences. A passage with s distinct bigrams can reach
a coefficient of d against a template with t bigrams only if t*d/(2-d) <= s <= t*(2-d)/d and they
share at least t*d/(2-d) bigrams. These bounds prune nearly all comparisons.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_intersect, get, lit, sort_array

from flowline.llm.columns import with_derived_columns
from flowline.llm.license_templates import TEMPLATES, USAGES, Template
from flowline.llm.workers import map_texts

# Canonical forms of words that notices use interchangeably. Stop words map to "" and are dropped.
_SYNONYMS = {
    **dict.fromkeys(("licence", "licenses"), "license"),
    **dict.fromkeys(
        ("licenced", "released", "distributed", "available", "published"), "licensed"
    ),
    **dict.fromkeys(
        ("software", "program", "project", "library", "file", "content"), "work"
    ),
    **dict.fromkeys(("a", "an", "the", "of", "terms", "version", "v"), ""),
}
_WORD = re.compile(r"[^\W_]+")
_SEGMENT = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
_MATCHES_SCHEMA = "array<struct<start: long, end: long, license: string, usage: string, dice: double>>"
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add columns with each text's licence matches, licence ids and usage category.

    `license_matches` lists non-overlapping passages in text order, each with `start` and exclusive
    `end` character offsets, `license`, `usage` and `dice`. Overlaps are resolved by highest score
    (shared minus unshared bigrams), then shortest passage, then template order. `licenses` holds
    the distinct licence ids, and `usage` the most restrictive usage, or null if nothing matches.

    Texts are scanned without truncation; null or empty texts have no matches. Duplicate rows get
    the same result, ids are not read, and empty input produces empty output. Existing columns with
    the same names as the output columns are overwritten.
    """
    if not 0 < min_dice <= 1:
        raise ValueError(f"min_dice must be above 0 and at most 1, not {min_dice}")

    def summarise_matches(matches: Column) -> dict[str, Column]:
        usages = array_intersect(lit(list(reversed(USAGES))), matches["usage"])
        return {
            "licenses": sort_array(array_distinct(matches["license"])),
            "usage": get(usages, 0),
            "license_matches": matches,
        }

    license_matches = map_texts(
        text_col, _MATCHES_SCHEMA, lambda: _LicenseScanner(templates, min_dice).matches
    )
    return with_derived_columns(docs, license_matches, summarise_matches)


def normalised_words(text: str) -> list[str]:
    """Split text into lowercase words, mapping synonyms and dropping punctuation and stop words."""
    words = _WORD.findall(unicodedata.normalize("NFKC", text).lower())
    return list(filter(None, map(_SYNONYMS.get, words, words)))


class _Pattern(NamedTuple):
    template: Template
    bigrams: frozenset[tuple[str, str]]
    min_size: int
    max_size: int
    max_words: int


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_dice: float):
        self._min_dice = min_dice
        self._patterns: list[_Pattern] = []
        self._users = defaultdict(list)
        ratio = min_dice / (2 - min_dice)
        for pattern_id, template in enumerate(templates):
            words = normalised_words(template.text)
            bigrams = frozenset(pairwise(words))
            min_size = math.ceil(len(bigrams) * ratio - _ROUNDING_TOLERANCE)
            max_size = math.floor(len(bigrams) / ratio + _ROUNDING_TOLERANCE)
            max_words = math.ceil(2 * len(words) / ratio)
            self._patterns.append(
                _Pattern(template, bigrams, min_size, max_size, max_words)
            )
            for bigram in bigrams:
                self._users[bigram].append(pattern_id)
        self._known = frozenset(self._users)

    def matches(self, text: str) -> list[tuple[int, int, str, str, float]]:
        matched_bigrams = self._known.intersection(pairwise(normalised_words(text)))
        overlap_counts = Counter(
            chain.from_iterable(self._users[bigram] for bigram in matched_bigrams)
        )
        candidate_ids = [
            i
            for i, count in overlap_counts.items()
            if count >= self._patterns[i].min_size
        ]
        if not candidate_ids:
            return []
        all_segments = (
            (match.span(), normalised_words(match[0]))
            for match in _SEGMENT.finditer(text)
        )
        spans, segments = zip(*((span, words) for span, words in all_segments if words))
        passages = sorted(
            (-score, last - first, pattern_id, first, last, dice)
            for pattern_id in candidate_ids
            for first, last, score, dice in self._passages(
                segments, self._patterns[pattern_id]
            )
        )
        matched_segments, matches = set(), []
        for _, _, pattern_id, first, last, dice in passages:
            if matched_segments.isdisjoint(range(first, last + 1)):
                matched_segments.update(range(first, last + 1))
                license_id, usage, _ = self._patterns[pattern_id].template
                matches.append(
                    (spans[first][0], spans[last][1], license_id, usage, dice)
                )
        return sorted(matches)

    def _passages(
        self, segments: Sequence[list[str]], pattern: _Pattern
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield `(first, last, score, dice)` for each segment range that meets the Dice threshold.

        Repeated text adds words but no new bigrams, so a loose word limit also caps each range.
        """
        for first in range(len(segments)):
            bigrams, prev_tail, word_count = set(), [], 0
            for last in range(first, len(segments)):
                word_count += len(segments[last])
                bigrams.update(pairwise(prev_tail + segments[last]))
                if len(bigrams) > pattern.max_size or word_count > pattern.max_words:
                    break
                prev_tail = segments[last][-1:]
                overlap = len(bigrams & pattern.bigrams)
                total = len(bigrams) + len(pattern.bigrams)
                if len(bigrams) - overlap > pattern.max_size - len(pattern.bigrams):
                    break
                if 2 * overlap / total >= self._min_dice:
                    yield first, last, 3 * overlap - total, 2 * overlap / total
