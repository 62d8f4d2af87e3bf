import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flowline.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from flowline.llm.suffix_array import SEPARATOR, SuffixArray
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_edge_case_rows,
    prose,
    words,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

LONG = words(40, "long item")
OTHER = words(20, "other item")
BENCHMARK_ITEMS = [
    (10, " ".join(LONG)),
    (9, " ".join(LONG[20:] + OTHER)),
    (2, "Quiz, TIME!"),
    (2, " ".join(["la"] * 15)),
    (3, "?!"),
    (4, None),
    (None, "nameless item"),
]
DOCS = [
    (1, f"{prose(30, 1)} {', '.join(LONG).upper()} {prose(30, 2)}"),
    (2, " ".join(LONG[:12] + ["break"] + LONG[12:24])),
    (3, " ".join(words(247, 3) + LONG[:13])),
    (4, " ".join(words(248, 4) + LONG[:13])),
    (5, "quiz time quiz time, a nameless item; " + "la " * 50),
    (6, " ".join(LONG[:7])),
    (7, " ".join(LONG[7:] + OTHER)),
    *generate_edge_case_rows(),
]


def split(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split(item)) for item_id, item in BENCHMARK_ITEMS if split(item)
    ):
        width = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for start in (
            i
            for i in range(len(doc_words))
            if tuple(doc_words[i : i + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(doc_words),
        len(hit_positions),
        frozenset(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


def brute_force_longest_match(text, items=BENCHMARK_ITEMS, window_words=13):
    doc_words, matches = split(text), []
    for item_id, item_words in ((item_id, split(item)) for item_id, item in items):
        positions = {
            word: [j for j, other in enumerate(item_words) if other == word]
            for word in item_words
        }
        for i, j in (
            (i, j) for i, word in enumerate(doc_words) for j in positions.get(word, ())
        ):
            length = len(
                os.path.commonprefix(
                    [doc_words[i : i + len(item_words)], item_words[j:]]
                )
            )
            if length >= min(window_words, len(item_words)):
                item_id_str = None if item_id is None else str(item_id)
                matches.append(
                    (-length, i, item_id_str is None, (item_id_str, length, i, j))
                )
    return min(matches)[-1] if matches else None


def benchmark(spark, items=BENCHMARK_ITEMS, **options):
    return Benchmark(create_df(spark, "item_id bigint, text string", items), **options)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 400, "shard_bytes": 1000}])
def test_matches_brute_force_regardless_of_block_and_shard_size(spark, options):
    docs_df = documents(spark, DOCS).withColumn("n_hit", lit("replaced"))
    rows = find_contamination(docs_df, benchmark(spark, **options)).collect()

    def to_result_tuple(row):
        hit_positions = frozenset(
            n for span in row.hit_spans for n in range(span.start, span.end)
        )
        return (
            row.doc_id,
            row.n_words,
            row.n_hit,
            hit_positions,
            tuple(row.item_ids),
            row.contaminated,
        )

    assert Counter(map(to_result_tuple, rows)) == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCS
    )
    assert all(
        a.end < b.start
        for row in rows
        for a, b in zip(row.hit_spans, row.hit_spans[1:])
    )
    assert all(row.longest_match == brute_force_longest_match(row.text) for row in rows)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 150, "shard_bytes": 300}])
def test_finds_longest_match_per_document_in_repetitive_text(spark, options):
    rng = random.Random(1)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices("aaabbc", k=num_words))

    items = [(n % 11 or None, generate_repetitive_text(3 + n * 2)) for n in range(12)]
    docs_df = documents(
        spark, [(n, generate_repetitive_text(n % 40)) for n in range(300)]
    )
    rows = find_contamination(
        docs_df, benchmark(spark, items, window_words=6, **options)
    ).collect()
    assert all(
        row.longest_match == brute_force_longest_match(row.text, items, 6)
        for row in rows
    )
    assert {3, 6, 10} <= {row.longest_match.length for row in rows if row.n_hit}


def test_drops_documents_with_at_least_five_percent_overlap_in_single_pass(spark):
    docs_df = create_df(spark, "doc_id bigint, text string", DOCS[:7])
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert get_physical_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)
    assert_rows_equal(clean_df, [DOCS[1], DOCS[3], DOCS[5]])


def test_reports_longest_match_and_position_per_item(spark):
    matches_df = find_longest_matches(
        documents(spark, DOCS[:7]), benchmark(spark, shard_bytes=500)
    )
    assert_rows_equal(
        matches_df,
        [(str(10), 40, 1, 30, 0), (str(9), 40, 7, 13, 0), (str(2), 15, 5, 7, 0)],
    )


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        drop_contaminated(documents(spark, DOCS[:7]), benchmark(spark, [])).count() == 7
    )


SYMBOL_LISTS = st.lists(st.sampled_from([SEPARATOR, 1, 1, 1, 2, 2, 3]), max_size=40)


@settings(max_examples=200, deadline=None, database=None)
@given(SYMBOL_LISTS, SYMBOL_LISTS)
def test_suffix_search_finds_all_longest_matches_and_windows(text, pattern):
    text, pattern = [*text, SEPARATOR], [*pattern, SEPARATOR]
    index = SuffixArray(np.array(text))
    matches = index.search(np.array(pattern), np.full(len(pattern), 3))

    def common_prefix_length(text_pos, pattern_pos):
        pairs = zip(text[text_pos:], pattern[pattern_pos:])
        return next(n for n, (a, b) in enumerate(pairs) if a != b or a == SEPARATOR)

    for pattern_pos in range(len(pattern)):
        lengths = np.array(
            [
                common_prefix_length(text_pos, pattern_pos)
                for text_pos in range(len(text))
            ]
        )
        longest_starts = (
            index.order[slice(*matches.longest[pattern_pos])]
            - matches.lead[pattern_pos]
        )
        window_starts = index.order[slice(*matches.window[pattern_pos])]
        assert matches.length[pattern_pos] == lengths.max()
        assert sorted(longest_starts) == list(np.flatnonzero(lengths == lengths.max()))
        assert sorted(window_starts) == list(np.flatnonzero(lengths >= 3))
