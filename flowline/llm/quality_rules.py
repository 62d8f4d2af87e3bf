"""Quality filtering by readable rules: two fixed ones, then a list learned from labels.

Learning and filtering use built-in functions only; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from flowline.functions.logic import evaluate_once
from flowline.llm.columns import unique_column_name, with_derived_columns
from flowline.llm.decision_list import DecisionList, learn_decision_list
from flowline.llm.labels import labelled_texts
from flowline.llm.text_statistics import text_counts, text_statistics
from flowline.workspace import materialize, short_lived_scratch

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits of the base rules, and the learned rules that reject further documents."""

    min_words: int = 50
    max_repeat_percent: int = 50
    learned: DecisionList = DecisionList()

    def base_failed(self, counts: Column) -> Column:
        """Whether a text with these `text_counts` is too short or too repetitive."""
        words = counts["n_words"]
        repetitive = 100 * counts["n_repeat_words"] > self.max_repeat_percent * words
        return (words < self.min_words) | repetitive

    def rejected_by(self, counts: Column) -> Column:
        """The reason to reject a text: "base" or a learned rule's text. Null keeps it."""
        learned = self.learned.first_match(text_statistics(counts))
        return when(self.base_failed(counts), "base").otherwise(learned)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    base: QualityRules = QualityRules(),
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityRules:
    """Learn rules for the documents labelled 0 that `base` lets through.

    At most `max_examples` labelled ids are used. Null and contradictory labels are ignored, and
    without examples of both classes only the base rules remain.
    """
    counts = col("counts")
    with short_lived_scratch(docs.sparkSession):
        sample = labelled_texts(docs, labels, label_col, max_examples, id_col, text_col)
        measured = sample.select(
            "key", "label", evaluate_once(text_counts("text")).alias("counts")
        )
        examples = materialize(
            measured.where(~base.base_failed(counts)).hint("rebalance")
        )
        low_quality = ~col("label")
        rules = learn_decision_list(
            examples, text_statistics(counts), low_quality, col("key")
        )
    return replace(base, learned=rules)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules, text_col: str = "text"
) -> DataFrame:
    """Add the `REPORTED_COUNTS`, `base_failed`, `kept` and the rule a text is `rejected_by`.

    Each row is judged alone on its whole text, so repeated rows agree and ids may be null. A null
    or empty text has no words and fails the base rules. An empty table gives an empty result, and
    input columns with the names of results are replaced.
    """

    def verdict(counts: Column) -> dict[str, Column]:
        reason = rules.rejected_by(counts)
        return {
            **{name: counts[name] for name in REPORTED_COUNTS},
            "base_failed": rules.base_failed(counts),
            "kept": reason.isNull(),
            "rejected_by": reason,
        }

    return with_derived_columns(docs, text_counts(text_col), verdict)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules, text_col: str = "text"
) -> DataFrame:
    """The rows that `apply_quality_rules` keeps, with their columns unchanged."""
    counts = unique_column_name(docs, "counts")
    measured = docs.withColumn(counts, evaluate_once(text_counts(text_col)))
    return measured.where(rules.rejected_by(col(counts)).isNull()).drop(counts)
