"""Counts and ratios that describe a text, in built-in functions alone and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from flowline.llm.columns import WORD, bind, text_or_empty

_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
_POSITION_BITS = 32


def text_counts(text: Column | str) -> Column:
    """A struct of counts over the whole text; all are 0 for a null or empty one.

    - `n_words`, `n_distinct_words`: runs of anything but ASCII white space.
    - `word_chars`: the code points in words.
    - `n_symbols` (any of ``#*$%&|<>``), `n_uppercase`, `n_digits`, `n_punctuation`: characters.
    - `n_lines`: lines with a word; `n_dup_lines`: those of them that equal an earlier line.
    - `n_repeat_words`: words inside any occurrence of a three-word window that occurs twice.
    """
    text = text_or_empty(text)

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]

        def characters(kind: str) -> Column:
            return parts["length"] - length(regexp_replace(text, f"{kind}+", ""))

        fields = {
            "n_words": size(words),
            "n_distinct_words": size(array_distinct(words)),
            "word_chars": length(array_join(words, "")),
            "n_symbols": characters(_SYMBOL),
            "n_uppercase": characters(r"\p{Lu}"),
            "n_digits": characters(r"\p{Nd}"),
            "n_punctuation": characters(r"[\p{P}\p{S}]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        length(text).alias("length"),
    )
    return bind(parts, counts)


def text_statistics(counts: Column) -> dict[str, Column]:
    """The non-negative doubles that quality models read, by name, given `text_counts`."""

    def ratio(part: str, whole: str) -> Column:
        return counts[part] / greatest(counts[whole], lit(1))

    return {
        "word_count": counts["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "symbol_share": ratio("n_symbols", "word_chars"),
        "uppercase_share": ratio("n_uppercase", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
    }


def _count_repeated_words(words: Column) -> Column:
    """Sorting hashes narrows the windows down cheaply; those left are compared word by word."""

    def window(start: Column) -> list[Column]:
        return [get(words, start + step) for step in range(_REPEAT_WINDOW)]

    def spelled_out(key: Column) -> Column:
        start = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def words_covered(starts: Column) -> Column:
        steps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(steps, lit(0), lambda n, s: n + least(s, lit(_REPEAT_WINDOW)))

    # The windows cut short by the end of the text differ in length, so they never repeat.
    keys = transform(
        words, lambda _, i: shiftleft(xxhash64(*window(i)), _POSITION_BITS) + i
    )
    suspects = _duplicate_items(keys, lambda key: shiftright(key, _POSITION_BITS))
    repeats = _duplicate_items(
        transform(suspects, spelled_out), lambda found: found["words"]
    )
    return bind(sort_array(repeats["start"]), words_covered)


def _duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key occurs more than once; items must sort by their key first."""

    def beside_a_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return bind(sort_array(items), beside_a_twin)
