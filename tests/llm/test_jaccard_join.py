import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowline.llm.jaccard_join import drop_near_duplicates, jaccard_join
from flowline.llm.set_skipping import SkippingIndex
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_edge_case_rows,
    prose,
    words,
)
from tests.support import assert_rows_equal


def brute_force_jaccard_join(rows, shingle_size, threshold_percent):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        set(zip(*(t[i:] for i in range(min(shingle_size, len(t)))))) for t in tokenized
    ]
    link_counts = [0] * len(rows)
    components = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip([row[0] for row in rows], map(len, shingles), component_ids, link_counts)
    )


def generate_near_duplicate_docs():
    """Generate exact duplicates, near duplicates, edit chains, templated texts and very short texts."""
    rng, texts = random.Random(5), []
    for group_id, size in enumerate((20, 45, 70, 120, 300)):
        versions = [words(size, group_id)]
        for step in range(30):
            edited = list(versions[-1] if group_id % 2 else rng.choice(versions))
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = words(
                rng.randint(0, 2), step
            )
            versions.append(edited)
        texts += map(" ".join, versions)
    for size in (12, 22, 60):
        texts += [
            " ".join([*words(size, "form"), *[f"no{n}"] * (n > 0)]) for n in range(8)
        ]
    texts += [
        "Hi",
        "hi",
        "hi\tthere",
        "HI there",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, texts[3]),
        *generate_edge_case_rows(3000),
        (-5, prose(2990, "long")),
    ]


@pytest.mark.parametrize(("width", "percent", "block_sets"), [(3, 90, 512), (5, 80, 6)])
def test_matches_brute_force(spark, width, percent, block_sets):
    rows = generate_near_duplicate_docs()
    result = jaccard_join(
        documents(spark, rows), width, percent / 100, block_sets=block_sets
    )
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_rows_equal(result, brute_force_jaccard_join(rows, width, percent))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = prose(200, "original")
    edge_cases = generate_edge_case_rows()
    rows = [
        (7, text),
        (3, f"{text} more"),
        (None, text),
        (3, f"{text} more"),
        *edge_cases,
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert_rows_equal([row[:2] for row in deduplicated], {rows[1], *edge_cases})
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def build_index(sets, unindexed_counts):
    offsets = np.cumsum([0, *map(len, sets)])
    tokens = np.concatenate([sorted(tokens) for tokens in sets])
    return SkippingIndex(tokens, offsets, np.diff(offsets) + unindexed_counts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), max_size=8), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([Fraction(n, 10) for n in (2, 5, 7, 8, 9, 10)]),
)
def test_skipping_index_matches_brute_force(set_specs, threshold):
    sets = [set(range(10)) - excluded for excluded, _ in set_specs]
    unindexed_counts = [n for _, n in set_specs]

    def is_similar(a, b):
        union_size = len(sets[a] | sets[b]) + unindexed_counts[a] + unindexed_counts[b]
        return a != b and len(sets[a] & sets[b]) >= threshold * union_size

    results = build_index(sets, unindexed_counts).answers(
        np.ones(len(sets), bool), threshold
    )
    set_ids = range(len(sets))
    expected = [(a, [b for b in set_ids if is_similar(a, b)]) for a in set_ids]
    assert sorted((query, matches.tolist()) for query, matches in results) == expected


def test_near_duplicates_share_one_index_probe(monkeypatch):
    index = build_index([set(range(100)) - {n} for n in range(50)], 0)
    probe_calls = []
    original_candidates = index.candidates
    monkeypatch.setattr(
        index,
        "candidates",
        lambda *args: probe_calls.append(args) or original_candidates(*args),
    )
    results = list(index.answers(np.ones(50, bool), Fraction(9, 10)))
    assert [len(matches) for _, matches in results] == [49] * 50 and len(
        probe_calls
    ) == 1


def test_positional_filter_prunes_candidates():
    index = build_index([range(50, 60), range(45, 55), range(49, 59)], 0)
    assert index.candidates(0, Fraction(8, 10)).tolist() == [0, 2]
