"""Column expressions for risk scores and risk categories."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.rules import Rules
from lendscope.schema import HIGH_RISK, LOW_RISK, MEDIUM_RISK, RISK_CATEGORIES


def weighted_sum(
    weights: Iterable[tuple[str, float]], values: Mapping[str, Column]
) -> Column:
    """Return the weighted sum, evaluated left to right, or null if any value is null."""
    return reduce(add, (values[name] * weight for name, weight in weights))


def risk_category(score: Column, rules: Rules) -> Column:
    """Map a score to its risk category. A score equal to a threshold falls in the lower-risk category."""
    low, medium = rules.risk_thresholds
    return (
        F.when(score <= low, LOW_RISK)
        .when(score <= medium, MEDIUM_RISK)
        .when(F.isnull(score), rules.unscored_category)
        .otherwise(HIGH_RISK)
    )


def category_order(category: Column) -> Column:
    """Return a category's ordinal: 1 for Low Risk, 2 for Medium Risk and 3 otherwise."""
    return F.when(category == LOW_RISK, 1).when(category == MEDIUM_RISK, 2).otherwise(3)


def category_name(ordinal: Column) -> Column:
    """Return the category name for a ``category_order`` ordinal."""
    return F.element_at(F.lit(list(RISK_CATEGORIES)), ordinal)
