"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995).

Examples are never collected to the driver. Each condition is selected from a single aggregation
that computes a histogram of every feature over the remaining examples.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    log2,
    when,
)

from flowline.functions.numbers import hash_fraction

_PRUNING_SHARE = 1 / 3
_BINS_PER_DOUBLING = 32


@dataclass(frozen=True)
class Condition:
    """A threshold test: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"

    def holds(self, features: Mapping[str, Column]) -> Column:
        """Return the condition as a boolean expression over the `features` columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features: Mapping[str, Column]) -> Column:
        """Return the rule as a boolean expression over the `features` columns."""
        return reduce(
            Column.__and__, (c.holds(features) for c in self.conditions), lit(True)
        )


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that predict the positive class. Rows that match no rule are negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE WHEN that returns the first matching rule as a string, or null."""
        if not self.rules:
            return lit(None).cast("string")
        first, *rest = [(rule.holds(features), str(rule)) for rule in self.rules]
        return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))


class _ClassCounts(NamedTuple):
    """Counts of positive (hits) and negative (misses) examples in the growing and pruning sets."""

    grow_hits: int
    grow_misses: int
    prune_hits: int
    prune_misses: int

    def information(self) -> float:
        return math.log2(self.grow_hits / (self.grow_hits + self.grow_misses))

    def worth(self) -> float:
        return (self.prune_hits - self.prune_misses) / max(
            1, self.prune_hits + self.prune_misses
        )


class _CandidateSplit(NamedTuple):
    gain: float
    margin: float
    condition: Condition
    covered: _ClassCounts


def learn_decision_list(
    examples: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    split_key: Column,
    max_rules: int = 16,
    max_conditions: int = 4,
    seed: int = 42,
) -> DecisionList:
    """Learn rules that predict when `target` is true from non-negative `features`.

    A hash of `split_key` holds out a third of the examples as the pruning set. Each rule is grown
    on the rest by FOIL gain and pruned to the prefix that scores best on the pruning set; the
    examples it covers are then removed. Training stops at the first rule that covers no more
    positives than negatives in the pruning set, so empty or single-class input gives an empty
    list. `examples` is scanned once per condition and should be materialized.
    """
    is_holdout = hash_fraction(split_key, seed) < _PRUNING_SHARE
    masks = (
        ~is_holdout & target,
        ~is_holdout & ~target,
        is_holdout & target,
        is_holdout & ~target,
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        prefixes = list(
            itertools.islice(_grow_rule(examples, features, masks), max_conditions)
        )
        rule, coverage = max(
            prefixes, key=lambda prefix: prefix[1].worth(), default=(None, None)
        )
        if rule is None or coverage.worth() <= 0:
            break
        rules.append(rule)
        examples = examples.where(~rule.holds(features))
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: DataFrame, features: Mapping[str, Column], masks: Sequence[Column]
) -> Iterator[tuple[Rule, _ClassCounts]]:
    """Greedily add conditions to a rule, yielding each prefix with the class counts it covers.

    Stops when the rule is pure on the growing set or no condition has positive gain.
    """
    rule = Rule()
    while True:
        histograms = _build_histograms(
            examples.where(rule.holds(features)), features, masks
        )
        splits = (
            split
            for name, bins in histograms
            for split in _candidate_splits(name, bins)
        )
        best_split = max(
            splits, key=lambda split: (split.gain, split.margin), default=None
        )
        if best_split is None or best_split.gain <= 0:
            return
        rule = Rule((*rule.conditions, best_split.condition))
        yield rule, best_split.covered
        if not best_split.covered.grow_misses:
            return


def _build_histograms(
    examples: DataFrame, features: Mapping[str, Column], masks: Sequence[Column]
) -> list[tuple[str, list[Row]]]:
    """Return each feature's non-empty log-scale bins in ascending order.

    The number of bins is bounded by the feature's value range, regardless of the row count.
    """
    feature_map = create_map(
        *(c for name, col in features.items() for c in (lit(name), col))
    )
    flags = [mask.alias(name) for name, mask in zip(_ClassCounts._fields, masks)]
    bins_df = (
        examples.select(explode(feature_map).alias("feature", "value"), *flags)
        .groupBy("feature", floor(log2("value") * _BINS_PER_DOUBLING))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            array(*map(count_if, _ClassCounts._fields)).alias("tally"),
        )
    )
    bins = sorted(bins_df.collect(), key=lambda row: (row.feature, row.low))
    return [
        (name, list(rows))
        for name, rows in itertools.groupby(bins, lambda r: r.feature)
    ]


def _candidate_splits(feature: str, bins: Sequence[Row]) -> Iterator[_CandidateSplit]:
    """Yield the `<=` and `>` candidate splits between each pair of adjacent bins."""
    total = _ClassCounts(*map(sum, zip(*(row.tally for row in bins))))
    left_counts = _ClassCounts(0, 0, 0, 0)
    for lower_bin, upper_bin in itertools.pairwise(bins):
        left_counts = _ClassCounts(
            *(a + b for a, b in zip(left_counts, lower_bin.tally))
        )
        right_counts = _ClassCounts(*(a - b for a, b in zip(total, left_counts)))
        threshold = _round_midpoint(lower_bin.high, upper_bin.low)
        margin = (upper_bin.low - lower_bin.high) / (bins[-1].high - bins[0].low)
        for above, coverage in ((False, left_counts), (True, right_counts)):
            if coverage.grow_hits:
                gain = coverage.grow_hits * (
                    coverage.information() - total.information()
                )
                yield _CandidateSplit(
                    gain, margin, Condition(feature, above, threshold), coverage
                )


def _round_midpoint(low: float, high: float) -> float:
    """Return the value with the fewest significant digits near the midpoint of `low` and `high`."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (n for n in candidates if abs(n - midpoint) <= (high - low) / 8 and n < high),
        low,
    )
