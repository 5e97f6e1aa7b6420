"""Exact medians, quantiles and trimmed moments of whole columns, without sorting or shuffling their values.

One scan reduces a column to a few hundred bins, each with its count, range and moments. That is enough to
compute a statistic unless it depends on the distribution within particular bins. The next scan refines only
those bins, and the result becomes exact after a few scans, regardless of row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.values import finite, quoted_col
from lendscope.operators.shaping import explode_records, with_buckets

T = TypeVar("T")

_NEW_BINS_PER_SCAN = 8_192
# An estimate can be off by a bin or two, so also splitting this many adjacent bins on each side saves scans.
_NEIGHBOURS = 2


class BinStats(NamedTuple):
    """Summary statistics for a range of bins. ``squared_error`` is the sum of squared deviations from the mean."""

    count: int = 0
    least: float | None = None
    greatest: float | None = None
    mean: float | None = None
    squared_error: float = 0.0

    @property
    def std_dev(self) -> float | None:
        """The sample standard deviation: None for fewer than two values, and exactly 0 if all are equal."""
        return (
            math.sqrt(self.squared_error / (self.count - 1)) if self.count > 1 else None
        )


class Histogram:
    """A column's non-empty bins in ascending order, with one array per ``BinStats`` field.

    When the bins are too coarse for an exact result, methods return an estimate and flag the bins that
    need refinement in ``doubtful``.
    """

    def __init__(self, bins: np.ndarray) -> None:
        """Initialize from one row of statistics per bin, in any order."""
        self.bins = bins[bins[:, 1].argsort()]
        self.count, self.least, self.greatest, self.mean, self.squared_error = (
            self.bins.T
        )
        self.doubtful = np.zeros(len(bins), dtype=bool)

    @property
    def n_values(self) -> int:
        """The number of values in all bins."""
        return int(self.count.sum())

    def span(self, selection: slice | np.ndarray) -> BinStats:
        """Return the combined statistics of the selected bins."""
        counts = self.count[selection]
        means = self.mean[selection]
        if not len(counts):
            return BinStats()
        mean = means[counts.argmax()]
        mean += np.average(means - mean, weights=counts)
        squared_error = (
            self.squared_error[selection].sum() + counts @ (means - mean) ** 2
        )
        return BinStats(
            int(counts.sum()),
            *map(
                float,
                (
                    self.least[selection][0],
                    self.greatest[selection][-1],
                    mean,
                    squared_error,
                ),
            ),
        )

    def between(self, lower: float = -math.inf, upper: float = math.inf) -> BinStats:
        """Return statistics for the values between ``lower`` and ``upper``, inclusive."""
        overlaps = (self.greatest >= lower) & (self.least <= upper)
        self.doubtful |= overlaps & ((self.least < lower) | (self.greatest > upper))
        return self.span((self.mean >= lower) & (self.mean <= upper))

    def value_at(self, rank: int) -> float:
        """Return the value at the given 1-based rank in ascending order."""
        return self._select(rank, self.least, self.greatest)

    def median(self) -> float:
        """Return the median, averaging the two middle values if the count is even."""
        return self._middle(self.least, self.greatest)

    def median_distance(self, center: float) -> float:
        """Return the median absolute deviation from ``center``."""
        min_distances = np.abs(np.clip(center, self.least, self.greatest) - center)
        max_distances = np.maximum(
            np.abs(self.least - center), np.abs(self.greatest - center)
        )
        return self._middle(min_distances, max_distances)

    def _middle(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray) -> float:
        return (
            sum(
                self._select((self.n_values + offset) // 2, lower_bounds, upper_bounds)
                for offset in (1, 2)
            )
            / 2
        )

    def _select(
        self, rank: int, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> float:
        """Estimate a quantity's order statistic at ``rank``, given its lower and upper bounds in each bin."""

        def get_bound_at_rank(bounds: np.ndarray) -> float:
            order = bounds.argsort()
            return float(bounds[order][self.count[order].cumsum().searchsorted(rank)])

        low = get_bound_at_rank(lower_bounds)
        high = get_bound_at_rank(upper_bounds)
        if low < high:
            self.doubtful |= (
                (lower_bounds < upper_bounds)
                & (lower_bounds <= high)
                & (upper_bounds >= low)
            )
        return low + (high - low) / 2


class Split(NamedTuple):
    """The number of equal-width sub-bins to split each histogram bin into; 0 leaves a bin unchanged."""

    histogram: Histogram
    n_parts: np.ndarray

    @classmethod
    def by_need(
        cls, histogram: Histogram, weights: np.ndarray, n_new_bins: int
    ) -> Split:
        """Allocate the new bins in proportion to each existing bin's weight."""
        return cls(
            histogram,
            np.ceil(np.nan_to_num(weights / weights.sum(), nan=1.0) * n_new_bins),
        )

    @classmethod
    def of_doubts(cls, histogram: Histogram) -> Split:
        """Plan a split of the bins flagged for refinement and the bins adjacent to them."""
        near_flagged = (
            np.convolve(histogram.doubtful, np.ones(2 * _NEIGHBOURS + 1))[
                _NEIGHBOURS:-_NEIGHBOURS
            ]
            > 0
        )
        return cls.by_need(
            histogram,
            near_flagged & (histogram.least < histogram.greatest),
            _NEW_BINS_PER_SCAN,
        )


def evaluate_exact_statistic(
    df: DataFrame, columns: Sequence[str], statistic_fn: Callable[[Histogram], T]
) -> dict[str, T]:
    """Evaluate a statistic on the histogram of each column's finite values, refining until the result is exact."""
    results = {}
    histograms = compute_histograms(df, columns, _bin_by_magnitude) if columns else {}
    while histograms:
        results |= {
            name: statistic_fn(histogram) for name, histogram in histograms.items()
        }
        splits = {
            name: Split.of_doubts(histogram)
            for name, histogram in histograms.items()
            if histogram.doubtful.any()
        }
        histograms = refine_histograms(df, splits) if splits else {}
    return results


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bin_fn: Callable[[Column], Column]
) -> dict[str, Histogram]:
    """Bin all columns in one scan. ``bin_fn`` must be non-decreasing and have low-cardinality output."""
    bin_stats = _compute_bin_stats(
        df, {name: bin_fn(_finite_value(name)) for name in columns}
    )
    return {name: Histogram(bins) for name, bins in bin_stats.items()}


def refine_histograms(
    df: DataFrame, splits: Mapping[str, Split]
) -> dict[str, Histogram]:
    """Apply the splits in one scan, aggregating only the values in the bins being split."""
    edges, new_bins = {}, {}
    for index, (name, (histogram, n_parts)) in enumerate(splits.items()):
        mins, maxs, parts = (
            array[n_parts > 0]
            for array in (histogram.least, histogram.greatest, n_parts)
        )
        edges[f"_cut_{index}"] = (_finite_value(name), mins)
        new_bins[name] = _sub_bin_index(
            _finite_value(name), F.col(f"_cut_{index}") - 1, mins, maxs, parts
        )
    bin_stats = _compute_bin_stats(with_buckets(df, edges), new_bins)
    unchanged_bins = {
        name: histogram.bins[n_parts == 0]
        for name, (histogram, n_parts) in splits.items()
    }
    return {
        name: Histogram(np.vstack([unchanged_bins[name], bin_stats[name]]))
        for name in splits
    }


def _finite_value(name: str) -> Column:
    return finite(quoted_col(name).cast("double"))


def _bin_by_magnitude(value: Column) -> Column:
    """Assign a log-scale bin, 1.6% wide except near zero. About 90,000 bins cover all doubles."""
    return F.signum(value) * F.rint(F.log1p(F.abs(value) * 1_000) * 64)


def _sub_bin_index(
    value: Column,
    parent_index: Column,
    mins: np.ndarray,
    maxs: np.ndarray,
    n_parts: np.ndarray,
) -> Column:
    """Return a value's sub-bin index, numbered across all bins being split, or null if it falls outside them.

    The maximum of each parent bin gets its own sub-bin.
    """
    offsets = np.cumsum(n_parts + 1) - (n_parts + 1)
    low, high, parts, offset = (
        F.get(F.lit(array), parent_index) for array in (mins, maxs, n_parts, offsets)
    )
    return F.when(value <= high, offset + F.floor((value - low) / (high - low) * parts))


def _compute_bin_stats(
    df: DataFrame, bin_exprs: Mapping[str, Column]
) -> dict[str, np.ndarray]:
    """Compute one row of ``BinStats`` fields per bin for each column. Values with a null bin are excluded."""
    binned_values = explode_records(
        {"column": i, "bin": bin_exprs[name], "value": _finite_value(name)}
        for i, name in enumerate(bin_exprs)
    )
    stats_df = (
        df.select(binned_values)
        .dropna()
        .groupBy("column", "bin")
        .agg(*(agg_fn("value") for agg_fn in (F.count, F.min, F.max, F.avg, F.var_pop)))
    )
    column_indices, _, counts, mins, maxs, means, variances = (
        array.to_numpy() for array in stats_df.toArrow().columns
    )
    # Merging partial aggregates introduces floating-point error even when all values are equal.
    means = np.clip(means, mins, maxs)
    squared_errors = np.where(mins < maxs, variances * counts, 0.0)
    rows = np.column_stack([counts, mins, maxs, means, squared_errors])
    return {name: rows[column_indices == i] for i, name in enumerate(bin_exprs)}
