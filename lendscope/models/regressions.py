"""Least-squares models that predict one loan field from the others. Each is fitted in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.values import any_null, clip
from lendscope.models.features import LOAN_FEATURES, valid_or_null, with_features
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.moments import Covariance, is_singular
from lendscope.schema import LOAN_PURPOSES, RANGES
from lendscope.session import create_small_dataframe

PRICING_FACTORS = (
    "credit_score",
    "debt_to_income_ratio",
    "loan_amount",
    "loan_duration_days",
)

# The start year controls for market rate changes, so a high rate is not always attributed to poor credit.
_CREDIT_SCORE_FEATURES = (
    *(name for name in LOAN_FEATURES if name != "credit_score"),
    "start_year",
)


def fit_pricing_by_purpose(
    scored: DataFrame, factors: Sequence[str] = PRICING_FACTORS
) -> DataFrame:
    """Regress the interest rate on ``factors`` per documented loan purpose. Coefficients are null if not unique."""
    columns = [*factors, "interest_rate"]
    covariances = (
        scored.filter(F.col("loan_purpose").isin(*LOAN_PURPOSES) & ~any_null(columns))
        .groupBy("loan_purpose")
        .agg(Covariance.measure(columns).alias("spread"))
        .collect()
    )
    rows = []
    for purpose, covariance_row in covariances:
        covariance = Covariance.from_row(covariance_row)
        rows.append((purpose, covariance.n_rows, *_solve_least_squares(covariance)))
    fit_schema = ", ".join(
        f"{name} double"
        for name in ("intercept", *(f"{x}_slope" for x in factors), "r_squared")
    )
    return create_small_dataframe(
        scored.sparkSession, rows, f"loan_purpose string, n_rows bigint, {fit_schema}"
    )


def estimate_credit_scores(loans: DataFrame, held_out: Column) -> DataFrame:
    """Return the loans without a valid credit score, with a ``predicted_score`` based on their other fields.

    Loans with a valid score that match ``held_out`` are excluded from training, predicted too and flagged
    with ``is_held_out``, so that the error can be measured. Predictions are null if there are no training rows.
    """
    has_score = F.isnotnull(valid_or_null("credit_score"))
    flagged = nullify_non_finite(loans).withColumn(
        "is_held_out", has_score & F.coalesce(held_out, F.lit(False))
    )
    is_training = has_score & ~F.col("is_held_out")
    if flagged.filter(is_training).isEmpty():
        return flagged.withColumn("predicted_score", F.lit(None).cast("double"))

    featurized = with_features(flagged, _CREDIT_SCORE_FEATURES)
    # LinearRegression gives the same fit, but scans all rows a second time to compute a summary.
    model = GeneralizedLinearRegression(labelCol="credit_score", regParam=1e-3).fit(
        featurized.filter(is_training)
    )
    prediction = clip(F.col("prediction"), *RANGES["credit_score"])
    return model.transform(featurized.filter(~is_training)).select(
        *flagged.columns, prediction.alias("predicted_score")
    )


def _solve_least_squares(covariance: Covariance) -> list[float | None]:
    """Regress the last column on the others and return the intercept, slopes and R-squared."""
    factor_corr = covariance.correlations[:-1, :-1]
    target_corr = covariance.correlations[:-1, -1]
    if is_singular(factor_corr):
        return [None] * (len(covariance.means) + 1)
    standardized_slopes = np.linalg.solve(factor_corr, target_corr)
    slopes = (
        standardized_slopes * covariance.deviations[-1] / covariance.deviations[:-1]
    )
    r_squared = (
        float(standardized_slopes @ target_corr)
        if covariance.deviations[-1] > 0
        else None
    )
    return [
        float(covariance.means[-1] - slopes @ covariance.means[:-1]),
        *slopes.tolist(),
        r_squared,
    ]
