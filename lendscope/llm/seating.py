"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process (Teh, 2006).

Predictions depend on a seating arrangement only through the table count of each dish. With discount ``d``,
strength ``a`` and ``T`` tables in a restaurant, sample ``z`` from Gamma(a / d + T). Given ``z`` and the parent's
probability ``p`` of a dish, the dish's ``c`` customers are seated independently of all others::

    P(t tables)  is proportional to  S_d(c, t) * (d * z * p) ** t

``S_d`` is the generalised Stirling number, which sums over all their seating arrangements. A blocked Gibbs step can
therefore resample all customers of a dish at once, and all dishes in parallel, regardless of their customer counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from lendscope.llm.arrays import runs

# Sampling is exact up to this customer count. Above it, a saddle-point approximation is accurate to about one table.
_MAX_TABULATED_COUNT = 512


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor prior for one level of the hierarchy, with a discount between 0 and 1 and a positive strength."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie strictly between 0 and 1, and the strength must be positive"
            )

    def new_table_mass(self, table_counts: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalized backoff weight of the parent distribution, relative to the customers' weight."""
        return self.strength + self.discount * table_counts

    def draw_scale(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample ``d * z`` for restaurants with the given table counts."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + table_counts
        )

    def draw_tables(
        self, n_customers: np.ndarray, log_weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count given ``log(d * z * p)``. Every dish must have at least one customer."""
        table_counts = np.ones(len(n_customers), np.int64)
        exact_idx = np.flatnonzero(
            (n_customers > 1) & (n_customers <= _MAX_TABULATED_COUNT)
        )
        exact_idx = exact_idx[
            np.argsort(n_customers[exact_idx].astype(np.uint16), kind="stable")
        ]
        for start, size in zip(*runs(n_customers[exact_idx])):
            dish_idx = exact_idx[start : start + size]
            n = int(n_customers[dish_idx[0]])
            logits = _log_stirling(self.discount)[n, 1 : n + 1, np.newaxis] + np.outer(
                np.arange(n), log_weights[dish_idx]
            )
            cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            table_counts[dish_idx] += (
                cum_weights < rng.random(size) * cum_weights[-1]
            ).sum(axis=0)

        approx_idx = np.flatnonzero(n_customers > _MAX_TABULATED_COUNT)
        mean, std = self._table_moments(
            n_customers[approx_idx].astype(float), log_weights[approx_idx].astype(float)
        )
        table_counts[approx_idx] = np.clip(
            np.rint(rng.normal(mean, std)), 1, n_customers[approx_idx]
        )
        return table_counts

    def _table_moments(
        self, n_customers: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the mean and standard deviation of each table count.

        Table sizes follow a Poisson process, tilted by ``x`` so the expected customer count matches the observed one.
        """
        d = self.discount
        low = np.full(len(n_customers), -200.0)
        high = np.full(len(n_customers), 200.0)
        for _ in range(50):
            logit = (low + high) / 2
            log_x = -np.logaddexp(0, -logit)
            log_one_minus_x = -np.logaddexp(0, logit)
            below_target = log_weights + log_x + (d - 1) * log_one_minus_x < np.log(
                n_customers
            )
            low = np.where(below_target, logit, low)
            high = np.where(below_target, high, logit)
        mean = np.exp(log_weights) * -np.expm1(d * log_one_minus_x) / d
        variance = mean - n_customers / (1 + (1 - d) * np.exp(logit))
        return mean + np.exp(log_x), np.sqrt(np.maximum(variance, 0))


@lru_cache(maxsize=4)
def _log_stirling(discount: float) -> np.ndarray:
    """Build a lookup table of log S_d(c, t) using the recurrence S(c + 1, t) = S(c, t - 1) + (c - d t) S(c, t)."""
    log_s = np.full((_MAX_TABULATED_COUNT + 1, _MAX_TABULATED_COUNT + 1), -np.inf)
    np.fill_diagonal(log_s, 0)
    for c in range(1, _MAX_TABULATED_COUNT):
        t = np.arange(1, c + 1)
        log_s[c + 1, t] = np.logaddexp(
            log_s[c, t - 1], np.log(c - discount * t) + log_s[c, t]
        )
    return log_s
