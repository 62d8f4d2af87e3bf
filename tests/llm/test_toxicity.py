"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import pytest
from pyspark.sql.functions import lit

from flowline.llm.folding import TextNormalizer
from flowline.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_edge_case_rows,
    prose,
    words,
)
from tests.support import assert_rows_equal, create_df

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("written", "folded"),
    [
        ("ЅТUРІD Μοrοn", "stupid moron"),
        ("ｓｃüm, s\u200bcu\u0301m", "scum scum"),
        ("p4th3tic $cum tr@sh", "pathetic scum trash"),
        ("trash$$$ IDIOT!! room 455.", "trash idiot room"),
    ],
)
def test_text_normalization(written, folded):
    assert TextNormalizer().words(written) == folded.split()


def test_matches_whole_words_and_phrases_outside_exceptions(spark):
    cases = {
        "You 1d10t, you l0$er, you 1oser!": (3, ["idiot", "loser"]),
        "idiot idiot idiot": (3, ["idiot"]),
        "An oxymoron in Scumthorpe, said the ioser": (0, []),
        "Just SHUT\n  up.": (1, ["shut up"]),
        "Take out the trash can, you trash": (1, ["trash"]),
        "soap scum and garbage-collection": (0, []),
    }
    scored = score_toxicity(documents(spark, enumerate(cases)))
    assert {row.text: (row.n_matches, row.terms) for row in scored.collect()} == cases


def test_scores_use_weight_per_word_and_edge_case_rows_score_zero(spark):
    rows = [
        (1, f"{prose(78, 1)} grr bah"),
        (2, f"{prose(978, 2)} grr bah"),
        *generate_edge_case_rows(),
    ]
    docs = documents(spark, rows).withColumn("score", lit("replaced"))
    result = score_toxicity(
        docs, Lexicon({"grr": 1.5, "bah": 0.5}, threshold=0.02)
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.score, row.predicted) for row in result],
        [(1, 0.5, 1), (2, 1 / 11, 0), *((n, 0.0, 0) for n, _ in rows[2:])],
    )
    assert_conflicting_columns_preserved(result)


def test_learns_new_insults_without_overfitting_to_duplicate_documents(spark):
    insults = ["grobnik", "šlörp", "wazzock"]
    rows = [
        (
            (n, f"{prose(100, n)} {insults[n % 3]} {insults[(n + 1) % 3]}", 1)
            if n % 5 == 0
            else (n, prose(100, n), 0)
        )
        for n in range(500)
    ]
    duplicates = [(1000 + n, rows[0][1], 1) for n in range(20)]
    docs = documents(
        spark, [row[:2] for row in rows + duplicates] + generate_edge_case_rows(100)
    )
    labels = [(n, toxic) for n, _, toxic in rows[:350] + duplicates] + [
        (None, 1),
        (9001, 0),
        (1, None),
    ]
    lexicon = learn_lexicon(docs, create_df(spark, LABEL_SCHEMA, labels))
    assert lexicon.weights.keys() - ENGLISH_LEXICON.weights.keys() == {
        "grobnik",
        "slorp",
        "wazzock",
    }
    held_out_df = score_toxicity(docs, lexicon).where("doc_id BETWEEN 350 AND 499")
    assert_rows_equal(
        held_out_df.select("doc_id", "predicted"),
        [(n, toxic) for n, _, toxic in rows[350:]],
    )


def test_stem_matches_any_suffix_and_counts_each_word_once(spark):
    lexicon = Lexicon(
        {"grob*": 0.5, "grobnik": 1.0}, exceptions=("grobian*", "old grobs")
    )
    cases = {
        "Grob, gr0bs and GROBLING": (3, ["grob*"]),
        "grobnik": (1, ["grobnik"]),
        "grobniks": (1, ["grob*"]),
        "ungrob grobianism old grobs gro b": (0, []),
    }
    scored = score_toxicity(documents(spark, enumerate(cases)), lexicon)
    assert {row.text: (row.n_matches, row.terms) for row in scored.collect()} == cases


def test_learns_stem_only_from_multiple_word_forms(spark):
    insult_factories = {0: lambda n: f"wrzyx{words(1, n)[0]}", 5: lambda n: "grobnik"}
    rows = [
        (n, f"{prose(50, n)} {insult_factories.get(n % 10, str)(n)}")
        for n in range(400)
    ]
    labels = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 10 in insult_factories)) for n, _ in rows]
    )
    lexicon = learn_lexicon(documents(spark, rows), labels, seed=Lexicon({}))
    assert lexicon.weights.keys() == {"wrzyx*", "grobnik"}
    held_out_df = documents(
        spark, [(1, f"{prose(50, 1)} wrzyxling"), (2, f"{prose(50, 2)} grobnikal")]
    )
    assert_rows_equal(
        score_toxicity(held_out_df, lexicon).select("doc_id", "predicted"),
        [(1, 1), (2, 0)],
    )


def test_does_not_learn_benign_words_from_long_toxic_documents(spark):
    rows = [
        (n, f"{prose(50, n)} {'grobnik' * (n % 10 == 0)}", n % 10 == 0)
        for n in range(300)
    ]
    rows += [(1000 + n, f"{prose(8000, n)} appendix", True) for n in range(12)]
    labels = create_df(spark, LABEL_SCHEMA, [(n, int(toxic)) for n, _, toxic in rows])
    lexicon = learn_lexicon(
        documents(spark, [row[:2] for row in rows]), labels, seed=Lexicon({})
    )
    assert lexicon.weights.keys() == {"grobnik"}


def test_handles_empty_input_and_empty_lexicon(spark):
    empty_df = documents(spark, [])
    assert (
        learn_lexicon(empty_df, create_df(spark, LABEL_SCHEMA, [])) == ENGLISH_LEXICON
    )
    assert score_toxicity(empty_df).count() == 0
    assert (
        score_toxicity(documents(spark, [(1, "idiot")]), Lexicon({})).first().score == 0
    )
