import random
import re
from collections import Counter

from pyspark.sql.functions import col, expr, lit

from flowline.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from flowline.llm.quality_rules import (
    REPORTED_COUNTS,
    QualityRules,
    apply_quality_rules,
    drop_low_quality,
    learn_quality_rules,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_labelled_texts,
    generate_edge_case_rows,
    words,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

LABEL_SCHEMA = "doc_id bigint, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(text):
    text = text or ""
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "ab ", "A\n", "a\n", " \n", "#|", "é\r\n"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(90)]
    rows += [(100 + n, " ".join(words(n, n))) for n in (49, 50)]
    rows += [(200 + n, " ".join(["x"] * n + words(100 - n, n))) for n in (50, 51)]
    rows += generate_edge_case_rows()
    docs = documents(spark, rows).withColumn("kept", lit("replaced"))
    result = apply_quality_rules(docs, QualityRules()).collect()
    actual = [
        (r.doc_id, *(r[name] for name in REPORTED_COUNTS), r.base_failed)
        for r in result
    ]
    assert_rows_equal(
        actual, [(n, *brute_force_quality_metrics(text)) for n, text in rows]
    )
    assert all(row.kept is not row.base_failed for row in result)
    assert_conflicting_columns_preserved(result)


def test_learned_rules_filter_held_out_documents_without_udfs_or_shuffles(spark):
    labelled_rows = generate_labelled_texts(400)
    docs = create_df(
        spark,
        "doc_id bigint, text string",
        [row[:2] for row in labelled_rows] + generate_edge_case_rows(100),
    )
    labels = [(n, quality) for n, _, quality in labelled_rows[:240]]
    labels += [
        (None, 0),
        (300, None),
        (301, 0),
        (301, 1),
        (9001, 1),
        (9004, 1),
        labels[0],
    ]
    rules = learn_quality_rules(
        docs, create_df(spark, LABEL_SCHEMA, labels), max_examples=220
    )
    assert 2 <= len(rules.learned.rules) <= 3
    filtered_df = drop_low_quality(docs, rules)
    assert filtered_df.columns == docs.columns
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered_df))
    held_out_df = filtered_df.where("doc_id BETWEEN 240 AND 399").select("doc_id")
    assert_rows_equal(
        held_out_df, [(n,) for n, _, quality in labelled_rows[240:] if quality]
    )


def test_decision_list_learns_conjunctions_and_prunes_overfit_rules(spark):
    rng = random.Random(2)
    points = [(n, rng.random(), rng.random(), rng.random()) for n in range(3000)]
    rows = [(*p, (p[1] > 0.6 and p[2] <= 0.5) != (rng.random() < 0.03)) for p in points]
    examples = create_df(
        spark, "n int, a double, b double, c double, bad boolean", rows
    )
    features = {name: col(name) for name in "abc"}
    model = learn_decision_list(examples, features, col("bad"), col("n"))
    first_rule_conditions = model.rules[0].conditions
    assert {(c.feature, c.above) for c in first_rule_conditions[:2]} == {
        ("a", True),
        ("b", False),
    }
    is_misclassified = model.first_match(features).isNotNull() != expr(
        "a > 0.6 AND b <= 0.5"
    )
    assert len(model.rules) <= 4 and examples.where(is_misclassified).count() < 45


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        tuple(Rule((Condition("x", True, threshold),)) for threshold in (1.5, 0.5))
    )
    result = spark.range(3).select("id", rules.first_match({"x": col("id")}))
    assert_rows_equal(result, [(0, None), (1, "x > 0.5"), (2, "x > 1.5")])


def test_empty_and_single_class_labels_fall_back_to_base_rules(spark):
    docs = documents(spark, generate_edge_case_rows(100))
    empty_df = documents(spark, [])
    assert (
        learn_quality_rules(docs, create_df(spark, LABEL_SCHEMA, [(9004, 0)]))
        == QualityRules()
    )
    assert (
        learn_quality_rules(empty_df, create_df(spark, LABEL_SCHEMA, []))
        == QualityRules()
    )
    assert apply_quality_rules(empty_df, QualityRules()).count() == 0
