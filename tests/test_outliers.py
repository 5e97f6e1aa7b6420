"""Test the outlier operators that have no SQL equivalent against NumPy reference implementations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lendscope import DEFAULT_RULES, Rules
from lendscope.operators.outliers import multivariate_outliers, trim_outliers
from lendscope.session import create_small_dataframe
from tests.support import create_df, loan

COLUMNS = DEFAULT_RULES.numerical_fields


def make_loan_records(values: np.ndarray) -> list[dict]:
    return [
        loan(i, **dict(zip(COLUMNS, row, strict=True)))
        for i, row in enumerate(values.tolist())
    ]


def compute_trimmed_stats(values: np.ndarray, max_trims: int = 50) -> tuple:
    inliers, n_trims = values, 0
    while (
        n_trims < max_trims
        and np.ptp(inliers)
        and (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        n_trims = n_trims + 1
    return (
        len(values),
        n_trims,
        len(values) - len(inliers),
        inliers.mean(),
        inliers.std(ddof=1),
        inliers.min(),
        inliers.max(),
    )


def test_mahalanobis_distances(spark):
    rng = np.random.default_rng(1)
    values = rng.standard_t(5, (2_000, 4)) @ rng.normal(size=(4, 4)) * [
        1e6,
        1,
        100,
        1e-3,
    ] + [1e7, 5, 700, 0.4]
    centred = values - values.mean(axis=0)
    sq_dists = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(values.T)), centred
    )

    incomplete_rows = [
        loan(loan_amount=1e12, credit_score=math.nan),
        loan(interest_rate=None),
    ]
    outliers = multivariate_outliers(
        create_df(spark, make_loan_records(values) + incomplete_rows)
    ).collect()
    expected = {
        f"LOAN{i:08d}": sq_dist for i, sq_dist in enumerate(sq_dists) if sq_dist > 16.25
    }
    assert len(expected) > 10
    assert {row.loan_id: row.squared_distance for row in outliers} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "last_column",
    [lambda values: 0.7, lambda values: values[:, 0] * 0.1 - values[:, 1]],
)
def test_returns_no_outliers_for_constant_or_collinear_column(spark, last_column):
    values = np.random.default_rng(2).standard_cauchy((300, 4))
    values[:, 3] = last_column(values)
    assert multivariate_outliers(create_df(spark, make_loan_records(values))).isEmpty()


def test_trimming_matches_numpy_reference(spark):
    rng = np.random.default_rng(3)
    values = np.column_stack(
        [
            rng.lognormal(9, 1, 3_000).round(-2),
            np.append(1e9 + rng.normal(size=2_999), 1e17),
            np.append(np.full(2_999, 0.7), 5.0),
            rng.uniform(size=3_000),
        ]
    )
    non_finite_row = loan(**dict.fromkeys(COLUMNS, math.inf))
    report = {
        name: stats
        for name, *stats in trim_outliers(
            create_df(spark, [*make_loan_records(values), non_finite_row])
        ).collect()
    }
    for name, column in zip(COLUMNS, values.T, strict=True):
        assert report[name] == pytest.approx(
            compute_trimmed_stats(column), rel=1e-9, abs=1e-12
        )
    assert report["loan_amount"][1] > 5


def test_trimming_respects_max_trims_and_handles_too_few_values(spark):
    values = 2.0 ** np.arange(40)
    rows = [(x, x if x == 1 else None, None) for x in values.tolist()]
    df = create_small_dataframe(spark, rows, "x double, one double, none double")
    report_df = trim_outliers(df, Rules(numerical_fields=df.columns), max_trims=3)
    x_stats, single_value_stats, all_null_stats = (
        row[1:] for row in report_df.collect()
    )
    assert x_stats == pytest.approx(compute_trimmed_stats(values, max_trims=3))
    assert single_value_stats == (1, 0, 0, 1.0, None, 1.0, 1.0)
    assert all_null_stats == (0, 0, 0, None, None, None, None)
