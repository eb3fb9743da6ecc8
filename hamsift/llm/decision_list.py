"""Ordered threshold rules learned by sequential covering.

Each rule is grown on two thirds of the examples by information gain and pruned on the other third.
The examples it covers are then removed, and the next rule is learned from the rest. This is
incremental reduced error pruning (IREP): J. Fürnkranz and G. Widmer, ICML 1994.
"""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray] | Mapping[str, Column]

MIN_COVERED = 3


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        values = features[self.feature]
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]

    def covers(self, features: Features) -> np.ndarray | Column:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a single CASE expression that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray
) -> list[Rule]:
    """Learn rules that cover the positive examples. Examples should be in random order.

    Learning stops at the first rule that misclassifies at least half of the pruning examples it
    covers, or covers fewer than ``MIN_COVERED`` remaining positives. Ties in gain are broken by the
    widest margin between values, then by feature order, then by the stricter threshold.
    """
    rules = []
    remaining = np.ones(len(is_positive), bool)
    while (remaining & is_positive).sum() >= MIN_COVERED:
        pruning_mask = np.zeros_like(remaining)
        for class_mask in (is_positive, ~is_positive):
            pruning_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        conditions = _grow_rule(features, is_positive, remaining & ~pruning_mask)
        rule = _prune_rule(conditions, features, is_positive, pruning_mask)
        if (
            rule is None
            or (rule.covers(features) & remaining & is_positive).sum() < MIN_COVERED
        ):
            break
        rules.append(rule)
        remaining &= ~rule.covers(features)
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while (covered & ~is_positive).any():
        candidates = (
            _find_best_condition(name, values[covered], is_positive[covered], is_above)
            for name, values in features.items()
            for is_above in (True, False)
        )
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_condition(
    feature: str, values: np.ndarray, is_positive: np.ndarray, is_above: bool
) -> tuple[float, float, Condition | None]:
    """Return the gain, normalised margin and condition of the highest-gain threshold."""
    order = np.argsort(-values if is_above else values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(is_positive[order])
    splits = np.flatnonzero((values[1:] != values[:-1]) & (cum_positives[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, None
    gains = cum_positives[splits] * np.log2(
        cum_positives[splits] / (splits + 1) / is_positive.mean()
    )
    last_covered, first_uncovered = values[splits[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / values.std()
    return (
        gains.max(),
        margin,
        Condition(feature, is_above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    covered: np.ndarray,
) -> Rule | None:
    """Prune to the shortest prefix of ``conditions`` maximising true minus false positives.

    Returns None if no prefix scores above 0.
    """
    best_rule, best_score = None, 0
    for length, condition in enumerate(conditions, 1):
        covered = covered & condition.holds(features)
        score = (covered & is_positive).sum() - (covered & ~is_positive).sum()
        if score > best_score:
            best_rule = Rule(tuple(conditions[:length]))
            best_score = score
    return best_rule
