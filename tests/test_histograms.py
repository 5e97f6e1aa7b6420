"""Tests for statistics computed by histogram refinement, using a full sort as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lendscope.operators.histograms import Histogram, evaluate_exact_statistic
from lendscope.session import create_small_dataframe

N_VALUES = 4_000
POSITIONS = (1, 2, 1_333, 2_000, N_VALUES)

RNG = np.random.default_rng(8)
COLUMNS = {
    "long_tail": RNG.lognormal(9, 1, N_VALUES).round(2),
    "both_signs": RNG.standard_cauchy(N_VALUES),
    "hot_value": np.where(
        RNG.uniform(size=N_VALUES) < 0.4, 5_000.0, RNG.normal(5_000, 20, N_VALUES)
    ),
    "far_from_zero": 1e12 + RNG.normal(size=N_VALUES),
    "neighbouring_doubles": 1 + RNG.integers(0, 5, N_VALUES) * math.ulp(1.0),
    "around_zero": RNG.choice([-0.0, 0.0, 5e-324, -1e-200, 1e-9], N_VALUES),
    "all_magnitudes": 10.0 ** RNG.uniform(-12, 140, N_VALUES),
    "constant": np.full(N_VALUES, 0.7),
}


def question(values: Histogram) -> dict:
    median = values.median()
    mad = values.median_distance(median)
    inliers = values.between(median - 2 * mad, median + 2 * mad)
    exact_stats = [
        values.n_values,
        median,
        mad,
        *inliers[:3],
        *map(values.value_at, POSITIONS),
    ]
    return {"exact": exact_stats, "mean": inliers.mean, "n_bins": len(values.count)}


@pytest.fixture(scope="module")
def answers(spark) -> dict[str, dict]:
    rows = np.column_stack(list(COLUMNS.values())).tolist()
    rows += [
        [invalid_value] * len(COLUMNS)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in COLUMNS)
    )
    return evaluate_exact_statistic(df, list(COLUMNS), question)


@pytest.mark.parametrize("name", COLUMNS)
def test_histogram_statistics_are_exact(answers, name):
    values = np.sort(COLUMNS[name])
    median = np.median(values)
    mad = np.median(abs(values - median))
    inliers = values[(values >= median - 2 * mad) & (values <= median + 2 * mad)]
    order_stats = values[np.array(POSITIONS) - 1]
    assert answers[name]["exact"] == [
        N_VALUES,
        median,
        mad,
        len(inliers),
        inliers[0],
        inliers[-1],
        *order_stats,
    ]
    assert answers[name]["mean"] == pytest.approx(inliers.mean(), rel=1e-12)


def test_bin_count_is_bounded_for_high_cardinality_column(spark):
    stats = evaluate_exact_statistic(spark.range(1, 3_000_002), ["id"], question)["id"]
    assert stats["exact"][:3] == [3_000_001, 1_500_001, 750_000]
    assert stats["n_bins"] < 30_000
