"""Fit the risk weights to observed defaults with unregularized logistic regression.

Newton's method needs about a third of the passes that MLlib's optimizer takes, converges to full
precision, and detects when no optimum exists, such as when the factors separate the classes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models.features import all_in_domain
from lendscope.operators.backtest import with_outcomes
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.moments import is_singular
from lendscope.rules import DEFAULT_RULES
from lendscope.scratch import cached
from lendscope.session import create_small_dataframe

# A fit takes about eight passes, plus two for each factor of e by which an outlier exceeds all other values.
_MOST_PASSES = 1_000
# Newton's method converges quadratically, so only rounding error remains after a step this small.
_STEP_TOLERANCE = 1e-6
# A margin decrease smaller than this, relative to the step size, is treated as rounding error.
_SEPARATION_TOLERANCE = 1e-9


@dataclass(frozen=True)
class FittedWeights:
    """Intercept and weights in the factors' original units. Both are None if no unique finite optimum exists."""

    factors: Sequence[str]
    n_rows: int
    intercept: float | None = None
    weights: dict[str, float] | None = None

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as rows of (term, weight, n_rows)."""
        terms = {
            "intercept": self.intercept,
            **(self.weights or dict.fromkeys(self.factors)),
        }
        rows = [(term, weight, self.n_rows) for term, weight in terms.items()]
        return create_small_dataframe(
            spark, rows, "term string, weight double, n_rows bigint"
        )


def fit_risk_weights(
    loans: DataFrame,
    outcomes: DataFrame,
    factors: Sequence[str] = DEFAULT_RULES.weighted_fields,
) -> FittedWeights:
    """Fit weights on labelled loans whose factors are all in range. A higher weighted sum means higher default risk.

    Raises:
        ArithmeticError: If the fit neither converges nor establishes that no optimum exists.
    """
    valid_loans = nullify_non_finite(loans.select("loan_id", *factors)).filter(
        all_in_domain(factors)
    )
    with cached(
        with_outcomes(valid_loans, outcomes, "inner").drop("loan_id")
    ) as training:
        quantiles = (
            F.percentile_approx(name, [0.0, 0.25, 0.5, 0.75, 1.0]) for name in factors
        )
        [(n_rows, *summaries)] = training.agg(F.count("*"), *quantiles).collect()
        if not n_rows or any(summary[0] == summary[-1] for summary in summaries):
            return FittedWeights(factors, n_rows)

        # Centre on the median: with the mean, one extreme outlier would leave a factor nearly constant in other rows.
        minima, q1, medians, q3, maxima = np.array(summaries, dtype=float).T
        scales = np.where(
            q3 > q1, q3 - q1, np.minimum(maxima - minima, np.abs(medians) + 1)
        )
        terms = [
            (F.col(name) - float(median)) / float(scale)
            for name, median, scale in zip(factors, medians, scales)
        ]
        sign = F.when(F.col("defaulted"), 1.0).otherwise(-1.0)
        signed_terms = training.select(
            *((sign * term).alias(f"x{i}") for i, term in enumerate([1.0, *terms]))
        )
        fitted = _maximize_likelihood(
            signed_terms, extents=np.append(1, (maxima - minima) / scales)
        )
    if fitted is None:
        return FittedWeights(factors, n_rows)
    slopes = fitted[1:] / scales
    return FittedWeights(
        factors,
        n_rows,
        float(fitted[0] - slopes @ medians),
        dict(zip(factors, slopes.tolist())),
    )


class _LossEvaluation(NamedTuple):
    """The negative log-likelihood, with its negative gradient (``descent``) and Hessian (``curvature``).

    ``worst_change`` is the minimum signed change in any row's margin caused by the last step.
    """

    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    worst_change: float


def _maximize_likelihood(
    signed_terms: DataFrame, extents: np.ndarray
) -> np.ndarray | None:
    """Return the maximum-likelihood coefficients, or None if no unique finite optimum exists.

    ``signed_terms`` are negated for loans that did not default, and ``extents`` gives each term's approximate range.
    """
    evaluate = _LossEvaluator(signed_terms)
    coefficients = np.zeros(len(extents))
    step = np.zeros(len(extents))
    best_loss = math.inf
    for _ in range(_MOST_PASSES):
        result = evaluate(coefficients + step, step)
        if result.loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        if not np.isfinite(result.curvature).all():
            raise ArithmeticError("A factor has values too large to fit weights to")
        coefficients = coefficients + step
        best_loss = result.loss
        scale = np.sqrt(np.diag(result.curvature))
        # Detect separation: a misclassified row costs at least log 2, and a step lowering no margin can repeat forever.
        is_separable = (
            result.loss < math.log(2)
            or result.worst_change > -_SEPARATION_TOLERANCE * np.abs(step).max()
        )
        if (
            is_separable
            or not scale.all()
            or is_singular(result.curvature / np.outer(scale, scale))
        ):
            return None
        step = (
            np.linalg.solve(
                result.curvature / np.outer(scale, scale), result.descent / scale
            )
            / scale
        )
        if np.all(
            np.abs(step)
            <= _STEP_TOLERANCE * np.maximum(np.abs(coefficients), 1 / extents)
        ):
            return coefficients + step
    raise ArithmeticError(f"The weights have not converged in {_MOST_PASSES} passes")


class _LossEvaluator:
    """Computes the ``_LossEvaluation`` for given coefficients in a single pass."""

    def __init__(self, signed_terms: DataFrame) -> None:
        self._rows = signed_terms
        terms = list(map(F.col, signed_terms.columns))

        def dot_product(vector_column: str) -> Column:
            return sum(
                term * F.get(vector_column, index) for index, term in enumerate(terms)
            )

        self._margin = dot_product("coefficients")
        self._upper = np.triu_indices(len(terms))

        # Use exp(-|margin|) for numerical stability: it neither overflows nor rounds a small probability to 0.
        margin = F.col("margin")
        exp_term = F.exp(-F.abs(margin))
        self._per_row = {
            "loss": F.log1p(exp_term) - F.least(margin, F.lit(0.0)),
            "miss": F.when(margin > 0, exp_term).otherwise(1.0) / (exp_term + 1),
            "doubt": exp_term / ((exp_term + 1) * (exp_term + 1)),
        }
        self._sums = [
            F.sum("loss"),
            F.array(*(F.sum(F.col("miss") * term) for term in terms)),
            F.array(
                *(
                    F.sum(F.col("doubt") * terms[i] * terms[j])
                    for i, j in zip(*self._upper, strict=True)
                )
            ),
            F.min(dot_product("step")),
        ]

    def __call__(self, coefficients: np.ndarray, step: np.ndarray) -> _LossEvaluation:
        df = self._rows.withColumns(
            {"coefficients": F.lit(coefficients.tolist()), "step": F.lit(step.tolist())}
        )
        df = df.withColumn("margin", self._margin).withColumns(self._per_row)
        [(loss, neg_gradient, upper_triangle, min_margin_change)] = df.agg(
            *self._sums
        ).collect()
        hessian = np.zeros((len(neg_gradient), len(neg_gradient)))
        hessian[self._upper] = hessian.T[self._upper] = upper_triangle
        return _LossEvaluation(loss, np.array(neg_gradient), hessian, min_margin_change)
