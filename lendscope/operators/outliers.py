"""Detect outliers that the portfolio-wide three-sigma check misses."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.statistics import Moments
from lendscope.functions.values import any_null, any_of
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.histograms import Histogram, evaluate_exact_statistic
from lendscope.operators.moments import (
    Covariance,
    is_singular,
    compute_table_moments,
    with_group_moments,
)
from lendscope.operators.shaping import explode_records
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.session import create_small_dataframe

# Ratio of the standard deviation to the median absolute deviation (MAD) for a normal distribution.
MAD_SCALE_FACTOR = 1.4826

# For four normally distributed columns, this squared distance has the same tail probability as three sigmas for one.
SQUARED_DISTANCE_LIMIT = 16.25


def has_outlier(moments: Mapping[str, Moments], sigmas: float) -> Column:
    """Return whether a row has an outlier in any of the columns."""
    return any_of(moments[name].is_outlier(F.col(name), sigmas) for name in moments)


def find_outliers(
    df: DataFrame, moments: Mapping[str, Moments], sigmas: float, keep: Sequence[str]
) -> DataFrame:
    """Return one row of (``keep``, column_name, column_value, z_score) per outlier. Supports streaming DataFrames."""
    exploded_values = explode_records(
        {
            "column_name": name,
            "column_value": F.col(name).cast("double"),
            "z_score": F.when(
                col_moments.is_outlier(F.col(name), sigmas),
                col_moments.z_score(F.col(name)),
            ),
        }
        for name, col_moments in moments.items()
    )
    return (
        df.filter(has_outlier(moments, sigmas))
        .select(*keep, exploded_values)
        .filter(F.isnotnull("z_score"))
    )


def find_outliers_by_group(
    loans_df: DataFrame, group_col: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find outliers within each group; ``book_outlier`` flags those that are also portfolio-wide outliers."""
    loans_df = nullify_non_finite(loans_df)
    global_moments = compute_table_moments(loans_df, rules.numerical_fields)
    enriched_df, group_moments = with_group_moments(
        loans_df, rules.numerical_fields, by=group_col
    )
    is_global_outlier = any_of(
        (F.col("column_name") == name)
        & global_moments[name].is_outlier(F.col("column_value"), rules.outlier_sigmas)
        for name in global_moments
    )
    outliers_df = find_outliers(
        enriched_df, group_moments, rules.outlier_sigmas, keep=["loan_id", group_col]
    )
    return outliers_df.withColumn("book_outlier", is_global_outlier)


def compute_robust_fences(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute limits from the exact median and median absolute deviation, which are robust to outliers."""

    def compute_fences(histogram: Histogram) -> tuple:
        if not histogram.n_values:
            return 0, None, None, None, None, 0
        median = histogram.median()
        mad = histogram.median_distance(median)
        margin = rules.outlier_sigmas * MAD_SCALE_FACTOR * mad
        lower, upper = median - margin, median + margin
        n_outliers = (
            histogram.n_values - histogram.between(lower, upper).count if mad else 0
        )
        return histogram.n_values, median, mad, lower, upper, n_outliers

    return create_small_dataframe(
        df.sparkSession,
        [
            (name, *stats)
            for name, stats in evaluate_exact_statistic(
                df, rules.numerical_fields, compute_fences
            ).items()
        ],
        "column_name string, n_values bigint, median_value double, median_deviation double,"
        " lower_limit double, upper_limit double, n_outliers bigint",
    )


def multivariate_outliers(
    loans_df: DataFrame,
    columns: Sequence[str] = DEFAULT_RULES.numerical_fields,
    limit: float = SQUARED_DISTANCE_LIMIT,
) -> DataFrame:
    """Return complete rows whose squared Mahalanobis distance exceeds ``limit``; empty if the columns are collinear."""
    complete_df = nullify_non_finite(loans_df.select("loan_id", *columns)).filter(
        ~any_null(columns)
    )
    covariance = Covariance.of(complete_df, columns)
    if is_singular(covariance.correlations):
        return complete_df.withColumn(
            "squared_distance", F.lit(None).cast("double")
        ).filter(F.lit(False))

    whitening = (
        np.linalg.inv(np.linalg.cholesky(covariance.correlations))
        / covariance.deviations
    )
    centred = [
        F.col(name) - mean
        for name, mean in zip(columns, covariance.means.tolist(), strict=True)
    ]
    whitened = [
        sum(centred[j] * row[j] for j in range(i + 1))
        for i, row in enumerate(whitening.tolist())
    ]
    distances_df = complete_df.withColumn(
        "squared_distance", sum(value * value for value in whitened)
    )
    return distances_df.filter(F.col("squared_distance") > limit)


def trim_outliers(
    df: DataFrame, rules: Rules = DEFAULT_RULES, max_trims: int = 50
) -> DataFrame:
    """Sigma-clip each column until convergence or ``max_trims`` iterations, and summarize the remaining values.

    The retained range is always an interval whose moments come from a histogram, so only a few scans are needed in total.
    """

    def sigma_clip(histogram: Histogram) -> tuple:
        lower, upper, n_trims = -math.inf, math.inf, 0
        inliers = histogram.between(lower, upper)
        while inliers.std_dev and n_trims < max_trims:
            margin = rules.outlier_sigmas * inliers.std_dev
            lower = max(lower, inliers.mean - margin)
            upper = min(upper, inliers.mean + margin)
            if lower <= inliers.least and inliers.greatest <= upper:
                break
            inliers = histogram.between(lower, upper)
            n_trims = n_trims + 1
        n_removed = histogram.n_values - inliers.count
        return (
            histogram.n_values,
            n_trims,
            n_removed,
            inliers.mean,
            inliers.std_dev,
            inliers.least,
            inliers.greatest,
        )

    return create_small_dataframe(
        df.sparkSession,
        [
            (name, *stats)
            for name, stats in evaluate_exact_statistic(
                df, rules.numerical_fields, sigma_clip
            ).items()
        ],
        "column_name string, n_values bigint, n_rounds int, n_removed bigint,"
        " mean_value double, std_dev double, min_value double, max_value double",
    )
