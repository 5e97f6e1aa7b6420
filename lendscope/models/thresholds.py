"""Risk category thresholds derived from the score distribution.

Spark aggregates the scores into a histogram with exact moments, and every split on a bin boundary is
evaluated. The within-bin error bounds the possible gain from splitting inside a bin, and the histogram
is refined until that gain is within the tolerance.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.histograms import (
    Histogram,
    BinStats,
    Split,
    compute_histograms,
    refine_histograms,
)
from lendscope.session import create_small_dataframe

_BAND_SCHEMA = "band int, n_loans bigint, min_score double, max_score double, mean_score double, squared_error double"


def fit_natural_breaks(
    scored: DataFrame, sigmas: float = 3.0, tolerance: float = 0.01, n_bins: int = 2_048
) -> DataFrame:
    """Split the scores into three bands whose squared error is within a relative ``tolerance`` of the optimum.

    Scores more than ``sigmas`` standard deviations from the mean are excluded. The ``max_score`` values of the
    first two bands are the proposed thresholds. The result is empty for fewer than three distinct scores.
    """
    [coarse_histogram] = compute_histograms(scored, ["risk_score"], F.signum).values()
    stats, bands = coarse_histogram.between(), []
    if stats.std_dev:
        max_deviation = sigmas * stats.std_dev
        lower = max(stats.least, stats.mean - max_deviation)
        upper = min(stats.greatest, stats.mean + max_deviation)
        inliers = scored.filter(F.col("risk_score").between(lower, upper))
        bin_width = (upper - lower) / n_bins or 1.0
        [histogram] = compute_histograms(
            inliers, ["risk_score"], lambda score: F.floor((score - lower) / bin_width)
        ).values()
        while not _is_within_tolerance(
            bands := _find_optimal_bands(histogram), histogram, tolerance
        ):
            split = Split.by_need(histogram, histogram.squared_error, n_bins)
            [histogram] = refine_histograms(inliers, {"risk_score": split}).values()
    return create_small_dataframe(
        scored.sparkSession,
        [(number, *band) for number, band in enumerate(bands, 1)],
        _BAND_SCHEMA,
    )


def _is_within_tolerance(
    bands: list[BinStats], histogram: Histogram, tolerance: float
) -> bool:
    """Check that no split inside a bin could improve on the bands by more than the tolerance."""
    error = sum(band.squared_error for band in bands)
    within_bin_error = histogram.squared_error.sum()
    if not bands or not within_bin_error:
        return not within_bin_error
    # Replacing each score with its bin mean changes any split's sqrt(error) by at most sqrt(within_bin_error).
    root_error_lower_bound = math.sqrt(max(error - within_bin_error, 0.0)) - math.sqrt(
        within_bin_error
    )
    return not math.sqrt(error) > math.sqrt(1 + tolerance) * root_error_lower_bound


def _find_optimal_bands(histogram: Histogram) -> list[BinStats]:
    """Find the three contiguous bin ranges that maximize between-band variance, minimizing within-band error."""
    n_bins = len(histogram.count)
    if n_bins < 3:
        return []
    centred_means = histogram.mean - np.average(histogram.mean, weights=histogram.count)
    cum_counts, cum_sums = (
        np.concatenate([[0.0], np.cumsum(x)])
        for x in (histogram.count, histogram.count * centred_means)
    )

    def explained_sum_sq(start: np.ndarray | int, stop: np.ndarray | int) -> np.ndarray:
        return (cum_sums[stop] - cum_sums[start]) ** 2 / (
            cum_counts[stop] - cum_counts[start]
        )

    def find_best_split(first_break: int) -> tuple[float, int, int]:
        candidates = np.arange(first_break + 1, n_bins)
        totals = (
            explained_sum_sq(0, first_break)
            + explained_sum_sq(first_break, candidates)
            + explained_sum_sq(candidates, n_bins)
        )
        return totals.max(), first_break, candidates[totals.argmax()]

    _, first_break, second_break = max(map(find_best_split, range(1, n_bins - 1)))
    return [
        histogram.span(slice(start, stop))
        for start, stop in pairwise([0, first_break, second_break, n_bins])
    ]
