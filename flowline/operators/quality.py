"""Data-quality rules and single-pass validation of rule suites."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from flowline.errors import EmptyInputError, ValidationError
from flowline.functions.logic import all_of, first_matching_label


@dataclass(frozen=True)
class Rule(ABC):
    """A data-quality expectation on a single column."""

    column: str

    @property
    @abstractmethod
    def name(self) -> str:
        """The rule name used in validation reports."""

    @abstractmethod
    def applies(self) -> Column:
        """Return a predicate matching the rows that the rule checks."""

    @abstractmethod
    def failed_rows(self) -> Column:
        """Return an aggregate expression counting the rows that violate the rule."""


class RowRule(Rule):
    """A rule evaluated independently for each row."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate matching the rows that violate the rule; it is never null."""

    def failed_rows(self) -> Column:
        return count_if(self.broken())


class NotNull(RowRule):
    """Require non-null values. NaN and empty strings pass."""

    @property
    def name(self) -> str:
        return f"{self.column}_not_null"

    def applies(self) -> Column:
        return lit(True)

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Between(RowRule):
    """Require values within the bounds, which are inclusive unless `strict` is set.

    Null and NaN are treated as missing measurements and skipped.
    """

    low: float | None = None
    high: float | None = None
    strict: bool = False

    @property
    def name(self) -> str:
        return f"{self.column}_range"

    def applies(self) -> Column:
        return col(self.column).isNotNull() & ~isnan(self.column)

    def broken(self) -> Column:
        value = col(self.column)
        bound_checks = []
        if self.low is not None:
            bound_checks.append(value > self.low if self.strict else value >= self.low)
        if self.high is not None:
            bound_checks.append(
                value < self.high if self.strict else value <= self.high
            )
        return self.applies() & ~all_of(bound_checks)


class Unique(Rule):
    """Require unique values; every occurrence after the first fails. Nulls are skipped."""

    @property
    def name(self) -> str:
        return f"{self.column}_unique"

    def applies(self) -> Column:
        return col(self.column).isNotNull()

    def failed_rows(self) -> Column:
        return count(self.column) - count_distinct(self.column)


def passes_all_rules(suite: Sequence[RowRule]) -> Column:
    """Return a predicate matching the rows that pass every rule."""
    return all_of(~rule.broken() for rule in suite)


def broken_rule_names(suite: Sequence[RowRule]) -> Column:
    """Return the comma-separated names of the rules a row violates, or null if it passes all."""
    names = concat_ws(",", *(when(rule.broken(), rule.name) for rule in suite))
    return when(~passes_all_rules(suite), names)


def first_broken_rule_no(suite: Sequence[RowRule]) -> Column:
    """Return the 1-based index of the first rule a row violates, or null if it passes all."""
    return first_matching_label(
        (rule.broken(), number) for number, rule in enumerate(suite, start=1)
    )


def rule_name(suite: Sequence[Rule], rule_no: Column) -> Column:
    """Return the name of the rule at 1-based index `rule_no`, or null if `rule_no` is null."""
    return first_matching_label(
        (rule_no == number, rule.name) for number, rule in enumerate(suite, start=1)
    )


def first_failed_rule(suite: Sequence[RowRule]) -> Column:
    """Return an aggregate naming the first rule that any row violates, or null if all rows pass."""
    return rule_name(suite, F.min(first_broken_rule_no(suite)))


def validate(df: DataFrame, suite: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Report the result of every rule for the whole table, or for each `by` group.

    Columns: `by`, rule_no, rule_name, row_count, checked_rows, failed_rows, passed and
    first_failure, which flags the rule reported as the rejection reason.
    """
    counts = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        array(*(count_if(rule.applies()) for rule in suite)).alias("checked"),
        array(*(rule.failed_rows() for rule in suite)).alias("failed"),
    )
    passed = [col("failed")[index] == 0 for index in range(len(suite))]
    rule_results = [
        struct(
            lit(index + 1).alias("rule_no"),
            lit(rule.name).alias("rule_name"),
            col("row_count"),
            col("checked")[index].alias("checked_rows"),
            col("failed")[index].alias("failed_rows"),
            passed[index].alias("passed"),
            (~passed[index] & all_of(passed[:index])).alias("first_failure"),
        )
        for index, rule in enumerate(suite)
    ]
    return counts.select(*by, inline(array(*rule_results)))


def raise_first_failure(report: DataFrame, subject: Column) -> None:
    """Raise `ValidationError` for the failing `subject` that sorts first in a `validate` report."""
    failures = report.where("first_failure").select(
        subject.alias("subject"), "rule_name", "failed_rows"
    )
    failure = failures.orderBy("subject").first()
    if failure is not None:
        raise ValidationError(failure.subject, failure.rule_name, failure.failed_rows)


def enforce(df: DataFrame, suite: Sequence[Rule], subject: str = "batch") -> None:
    """Raise `ValidationError` for the first rule in `suite` that any row violates."""
    raise_first_failure(validate(df, suite), lit(subject))


def require_non_empty(df: DataFrame, subject: str = "batch") -> None:
    """Raise `EmptyInputError` if `df` is empty."""
    if df.isEmpty():
        raise EmptyInputError(f"{subject}: no rows")
