"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", np.ndarray, Column)

# Costs are in units of true positives. A false positive is final, whereas a later rule can recover a false negative.
_FALSE_POSITIVE_COST = 3
_CONDITION_COST = 2
_SPLITS_PER_RULE = 8


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold}"

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition, returning a boolean mask for arrays or a Spark expression for columns."""
        return (
            features[self.measure] > self.threshold
            if self.above
            else features[self.measure] <= self.threshold
        )


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with match and true positive counts on examples not covered by earlier rules."""

    conditions: tuple[Condition, ...]
    n_matched: int
    n_right: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _evaluate_conditions(rule.conditions, features), str(rule)
        )
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> tuple[Rule, ...]:
    """Learn rules that cover the positive examples, fitting each on the examples not covered by earlier rules.

    Each rule is grown on two thirds of those examples and pruned on the held-out third. The best rule from several
    random splits is selected. Learning stops when no rule outweighs the cost of its false positives and conditions.

    Args:
        features: Feature values of the examples, keyed by feature name.
        labels: Boolean mask of the positive examples.
    """
    rules, rng = [], np.random.default_rng(0)
    while True:
        candidates = filter(
            None,
            (_grow_and_prune(features, labels, rng) for _ in range(_SPLITS_PER_RULE)),
        )
        gains = {
            rule: _score_matches(labels[_evaluate_conditions(rule, features)])
            - _CONDITION_COST * len(rule)
            for rule in candidates
        }
        best = max(gains, key=gains.get, default=None)
        if best is None or gains[best] <= 0:
            return tuple(rules)
        matched = _evaluate_conditions(best, features)
        rules.append(Rule(best, int(matched.sum()), int(labels[matched].sum())))
        features, labels = _select_examples(features, ~matched), labels[~matched]


def _grow_and_prune(
    features: Mapping[str, np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> tuple[Condition, ...]:
    """Grow and prune one rule. Return its conditions, or an empty tuple if its holdout score is not positive."""
    holdout = np.zeros(len(labels), bool)
    holdout[np.lexsort((rng.random(len(labels)), ~labels))[::3]] = True
    conditions = _grow_rule(_select_examples(features, ~holdout), labels[~holdout])
    scores = [
        _score_matches(
            labels[_evaluate_conditions(conditions[: i + 1], features) & holdout]
        )
        for i in range(len(conditions))
    ]
    tightest = {
        (condition.measure, condition.above): condition
        for condition in conditions[: np.argmax([0, *scores])]
    }
    return tuple(tightest.values())


def _score_matches(is_positive: np.ndarray) -> int:
    return is_positive.sum() - _FALSE_POSITIVE_COST * (~is_positive).sum()


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until only positive examples remain or there is no further gain."""
    conditions = []
    while labels.any() and not labels.all():
        candidates = (
            _find_best_split(name, features[name], above, labels)
            for name in features
            for above in (True, False)
        )
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 1e-9:
            break
        conditions.append(condition)
        matched = condition.holds(features)
        features, labels = _select_examples(features, matched), labels[matched]
    return conditions


def _find_best_split(
    name: str, values: np.ndarray, above: bool, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the FOIL gain, the relative margin between adjacent values, and the condition for the best threshold."""
    levels, level_ids = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return 0.0, 0.0, None
    n_matched, n_positive = (
        np.bincount(level_ids, weights).cumsum()[:-1] for weights in (None, labels)
    )
    if above:
        n_matched = len(labels) - n_matched
        n_positive = labels.sum() - n_positive
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_matched / labels.mean())
    low, high = levels[gains.argmax() : gains.argmax() + 2]
    return (
        gains.max(),
        (high - low) / (levels[-1] - levels[0]),
        Condition(name, above, _round_midpoint(low, high)),
    )


def _round_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of ``low`` and ``high`` with as few significant digits as possible."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    candidates = (
        value
        for value in rounded
        if abs(value - midpoint) < (high - low) / 4 and value < high
    )
    return next(candidates, float(low))


def _evaluate_conditions(
    conditions: Sequence[Condition], features: Mapping[str, Values]
) -> Values:
    return reduce(
        operator.and_, (condition.holds(features) for condition in conditions)
    )


def _select_examples(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}
