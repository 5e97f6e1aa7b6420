"""Statistical aggregates that stay well-defined on constant, empty and single-value columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column) -> Column:
    """Aggregate: return whether there are at least two distinct values.

    Variance is unreliable for this: merging partial means introduces rounding error even in a constant column.
    """
    return F.min(value) < F.max(value)


def deviation(value: Column) -> Column:
    """Aggregate: return the sample standard deviation; null for fewer than two values, exactly 0 if all are equal."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


class Moments(NamedTuple):
    """A column's mean and standard deviation (see ``deviation``), used for outlier detection and z-scores."""

    mean: Column
    std_dev: Column

    def limits(self, sigmas: float) -> tuple[Column, Column]:
        """Return the inclusive lower and upper bounds for non-outlier values."""
        margin = self.std_dev * sigmas
        return self.mean - margin, self.mean + margin

    def is_outlier(self, value: Column, sigmas: float) -> Column:
        """Return whether a value is strictly outside the bounds. Always false for nulls and constant columns."""
        lower, upper = self.limits(sigmas)
        return F.coalesce(
            (self.std_dev > 0) & ((value < lower) | (value > upper)), F.lit(False)
        )

    def z_score(self, value: Column) -> Column:
        """Return a value's signed distance from the mean in standard deviations, or 0 for a constant column."""
        return F.when(self.std_dev > 0, (value - self.mean) / self.std_dev).when(
            F.isnotnull(value), 0.0
        )
