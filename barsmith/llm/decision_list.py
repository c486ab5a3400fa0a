"""Decision lists, learned by sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the examples by greedily adding the threshold with the best FOIL gain,
then pruned on the remaining third. The examples it covers are removed, and the next rule is learned
from the rest (Fürnkranz and Widmer 1994; Cohen 1995).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from barsmith.functions.scalar import all_of

Values = TypeVar("Values", np.ndarray, Column)
Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: either ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def test(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of conjunctive rules. The first matching rule flags a row; unmatched rows pass."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a single ``CASE`` expression that returns the text of the first matching rule, or null."""
        case_expr = when(lit(False), "")
        for rule in self.rules:
            case_expr = case_expr.when(
                all_of(condition.test(features) for condition in rule), _text(rule)
            )
        return case_expr

    def __str__(self) -> str:
        return "\n".join(map(_text, self.rules))


def learn_decision_list(
    features: Features,
    labels: np.ndarray,
    *,
    min_support: int = 3,
    min_precision: float = 0.7,
) -> DecisionList:
    """Learn rules that predict the positive class of the boolean ``labels``. Examples should be shuffled.

    A rule is kept if it covers at least ``min_support`` previously uncovered positives with a smoothed
    precision of at least ``min_precision``. Learning stops at the first rule that fails either check. No rules
    are learned unless both classes are present.
    """
    uncovered = np.ones(len(labels), bool)
    is_holdout = np.arange(len(labels)) % 3 == 2
    rules = []
    while rule := _grow_rule(features, labels, uncovered & ~is_holdout):
        rule = _prune_rule(rule, features, labels, uncovered & is_holdout)
        covered = _coverage_mask(rule, features, uncovered)
        true_positives = labels[covered].sum()
        if (
            true_positives < min_support
            or (true_positives + 1) / (covered.sum() + 2) < min_precision
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(features: Features, labels: np.ndarray, mask: np.ndarray) -> Rule:
    rule = []
    while labels[mask].any() and not labels[mask].all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[mask], labels[mask])
        ]
        gain, condition = max(
            splits, key=lambda candidate: candidate[0], default=(0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        mask = mask & condition.test(features)
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return a feature's best ``<=`` and ``>`` conditions with their gains, trying every gap between values."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(np.diff(values) > 0)
    if not splits.size:
        return []
    side_counts = {
        False: (cum_positives[splits], splits + 1),
        True: (cum_positives[-1] - cum_positives[splits], len(values) - splits - 1),
    }
    best_splits = []
    for above, (true_positives, n_covered) in side_counts.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / labels.mean()
        )
        idx = splits[gains.argmax()]
        best_splits.append(
            (
                gains.max(),
                Condition(
                    name, above, _round_number_between(values[idx], values[idx + 1])
                ),
            )
        )
    return best_splits


def _round_number_between(low: float, high: float) -> float:
    """Pick the number with the fewest significant digits in the middle half of a range, to keep rules readable."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    in_range = (
        number
        for number in rounded
        if abs(number - midpoint) <= (high - low) / 4 and number < high
    )
    return next(in_range, float(low))


def _prune_rule(
    rule: Rule, features: Features, labels: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the best accuracy on the holdout examples."""

    def score_prefix(prefix: Rule) -> int:
        covered = _coverage_mask(prefix, features, mask)
        return 2 * labels[covered].sum() - covered.sum()

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix
    )
    # A later condition with the same feature and direction is tighter, so it replaces the earlier one.
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in best_prefix
        }.values()
    )


def _coverage_mask(
    rule: Sequence[Condition], features: Features, mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.test(features) for condition in rule)]
    )


def _text(rule: Rule) -> str:
    return " and ".join(map(str, rule))
