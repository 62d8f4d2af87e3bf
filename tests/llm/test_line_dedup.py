import hashlib
import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flowline.llm.deletion_variants import deletion_variants, within_edit_distance
from flowline.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_edge_case_rows,
    prose,
)
from tests.support import assert_rows_equal


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_chars):
    def is_duplicate(line, seen_line):
        meets_min_length = min(len(line), len(seen_line)) >= min_chars
        is_candidate = meets_min_length and abs(len(line) - len(seen_line)) <= max_edits
        return line == seen_line or (
            is_candidate and distance(line, seen_line) <= max_edits
        )

    seen = []
    for doc_id, text in sorted(rows):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            if line.strip() and any(
                is_duplicate(line, seen_line) for seen_line in seen
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.append(line)
        yield doc_id, "\n".join(retained_lines), removed_indices


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force(spark, max_edits):
    rng = random.Random(7)
    lines = ["".join(rng.choices("abé😀", k=size)) for size in (3, 6, 7, 9, 12, 15)] + [
        "",
        " ",
    ]
    while len(lines) < 300:
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(line))
            line[position : position + rng.randint(0, 1)] = rng.choice(["", *"abé😀"])
        lines.append("".join(line))
    rng.shuffle(lines)
    rows = [(100 - n, "\n".join(lines[n::60])) for n in range(60)]
    result = remove_repeated_lines(documents(spark, rows), max_edits, min_chars=6)
    assert_rows_equal(
        result.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, max_edits, 6),
    )


def test_handles_edge_case_rows_ties_and_very_long_lines(spark):
    footer = prose(9, "footer")
    long_line = prose(9000, 8).replace("\n", " ")
    char_run = "a" * 100_000
    tied_texts = sorted(
        (f"{name}\nshared by two texts" for name in ("one", "two")),
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    rows = [
        (None, f"{footer}\nunnamed", "unnamed", [0]),
        (1, f"{footer}\n\n{footer}\n\n{long_line}", f"{footer}\n\n\n{long_line}", [2]),
        (2, f"{long_line[:30_000]}{long_line[30_001:]}", "", [0]),
        (
            3,
            f"{char_run}\n{char_run[:500]}b{char_run[501:]}\nbb{char_run}",
            f"{char_run}\nbb{char_run}",
            [1],
        ),
        (4, tied_texts[0], tied_texts[0], []),
        (4, tied_texts[1], tied_texts[1][:3], [1]),
        *((doc_id, text, text, []) for doc_id, text in generate_edge_case_rows()),
    ]
    docs = documents(spark, [row[:2] for row in rows]).withColumn(
        "removed_lines", lit(0)
    )
    result = remove_repeated_lines(docs).collect()
    expected = [
        (doc_id, text, removed_indices) for doc_id, _, text, removed_indices in rows
    ]
    assert_rows_equal(
        [(row.doc_id, row.text, row.removed_lines) for row in result], expected
    )
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    result = remove_repeated_lines(docs, removed_col=None)
    assert result.columns == docs.columns and result.count() == 0


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_variant_hashes_and_bounded_edit_distance_match_brute_force(
    left, right, max_edits
):
    def enumerate_variants(line):
        sizes = range(max(0, len(line) - max_edits), len(line) + 1)
        return {variant for size in sizes for variant in combinations(line, size)}

    left_hashes, right_hashes = (
        deletion_variants(line, max_edits)["variant"] for line in (left, right)
    )
    assert len(left_hashes) == len(enumerate_variants(left))
    assert len(set(left_hashes) & set(right_hashes)) == len(
        enumerate_variants(left) & enumerate_variants(right)
    )
    assert within_edit_distance(left, right, max_edits) == (
        distance(left, right) <= max_edits
    )
