"""Means, standard deviations and covariances, computed globally or per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendscope.functions.statistics import Moments, deviation
from lendscope.functions.values import quoted_col
from lendscope.operators.joins import lookup_join
from lendscope.scratch import materialize

# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_MIN_EIGENVALUE = 1e-12


def compute_table_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of all columns in one scan. The results are literals, so using them needs no join."""
    if not columns:
        return {}
    [row] = df.agg(
        *(
            agg_func(quoted_col(name))
            for name in columns
            for agg_func in (F.avg, deviation)
        )
    ).collect()
    literals = [
        F.lit(None).cast("double") if value is None else F.lit(value) for value in row
    ]
    return dict(zip(columns, map(Moments, literals[::2], literals[1::2]), strict=True))


def with_group_moments(
    df: DataFrame, columns: Sequence[str], by: str
) -> tuple[DataFrame, dict[str, Moments]]:
    """Join each group's moments to its rows. Unlike a window, this avoids shuffling a whole group to one task."""
    agg_exprs, moments = [], {}
    for index, name in enumerate(columns):
        mean_col = f"_mean_{index}"
        std_dev_col = f"_std_dev_{index}"
        agg_exprs += [
            F.avg(quoted_col(name)).alias(mean_col),
            deviation(quoted_col(name)).alias(std_dev_col),
        ]
        moments[name] = Moments(F.col(mean_col), F.col(std_dev_col))
    if not agg_exprs:
        return df, moments
    return lookup_join(df, materialize(df.groupBy(by).agg(*agg_exprs)), [by]), moments


@dataclass(frozen=True)
class Covariance:
    """Covariance statistics for a small set of columns. ``products`` holds the sums of centred cross-products."""

    n_rows: int
    least: np.ndarray
    greatest: np.ndarray
    means: np.ndarray
    products: np.ndarray

    @staticmethod
    def measure(columns: Sequence[str]) -> Column:
        """Build the aggregate that ``from_row`` parses. Each column must be either all null or free of nulls."""
        pairs = combinations_with_replacement(columns, 2)
        return F.struct(
            F.count("*"),
            *(F.array(*map(agg_func, columns)) for agg_func in (F.min, F.max, F.sum)),
            F.array(*(F.var_pop(x) if x == y else F.covar_pop(x, y) for x, y in pairs)),
        )

    @classmethod
    def from_row(cls, row: Row) -> Covariance:
        """Parse a result of ``measure``. A column with no values is treated as a constant 0."""
        n_rows, *stats = row
        minima, maxima, sums, covariances = (
            np.array([x or 0 for x in values], dtype=float) for values in stats
        )
        products = np.zeros((len(sums), len(sums)))
        upper_indices = np.triu_indices(len(sums))
        products[upper_indices] = products.T[upper_indices] = covariances * n_rows
        return cls(
            n_rows,
            minima,
            maxima,
            np.clip(sums / max(n_rows, 1), minima, maxima),
            products,
        )

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Covariance:
        """Compute covariance statistics in one scan. The columns must not contain nulls."""
        [(row,)] = df.agg(cls.measure(columns).alias("covariance")).collect()
        return cls.from_row(row)

    def merged(self, other: Covariance) -> Covariance:
        """Combine the statistics of two non-empty sets of rows (Chan, Golub and LeVeque, 1979)."""
        n_rows = self.n_rows + other.n_rows
        deltas = other.means - self.means
        return Covariance(
            n_rows,
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
            self.means + deltas * (other.n_rows / n_rows),
            self.products
            + other.products
            + np.outer(deltas, deltas) * (self.n_rows * other.n_rows / n_rows),
        )

    @property
    def deviations(self) -> np.ndarray:
        """The sample standard deviations; exactly 0 for a constant column."""
        return np.where(
            self.least < self.greatest,
            np.sqrt(np.diag(self.products) / max(self.n_rows - 1, 1)),
            0.0,
        )

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix. All entries for a constant column are 0, including the diagonal."""
        scale = np.outer(self.deviations, self.deviations) * max(self.n_rows - 1, 1)
        is_defined = (scale > 0) & (scale < np.inf)
        matrix = np.divide(
            self.products, scale, out=np.zeros_like(scale), where=is_defined
        ).clip(-1, 1)
        np.fill_diagonal(matrix, np.diag(is_defined))
        return matrix


def is_singular(correlations: np.ndarray) -> bool:
    """Return whether any column is constant or linearly dependent on the others."""
    return (
        not np.isfinite(correlations).all()
        or np.linalg.eigvalsh(correlations)[0] < _MIN_EIGENVALUE
    )
