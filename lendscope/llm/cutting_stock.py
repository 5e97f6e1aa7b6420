"""Cutting-stock solver for a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size share a bin. A linear program (LP) chooses how often to use each one.
There are too many patterns to enumerate, so each simplex step solves a knapsack pricing problem for the best one.
The running time depends on the number of distinct sizes, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-9


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int, gap: float = 1e-4
) -> Counter[Pattern]:
    """Compute how many bins to fill with each pattern so that every item is packed exactly once.

    The LP solution is rounded down, which leaves less than one bin per size unpacked. The remaining items
    are packed with first-fit decreasing.

    Args:
        demand: Number of items of each size, with sizes from 1 to ``capacity``.
        capacity: Bin capacity.
        gap: Relative optimality gap. The LP stops once its objective is provably within this fraction of the optimum.

    Returns:
        The number of bins per pattern, where a pattern is a tuple of item sizes in descending order.
    """
    sizes = np.array(sorted(demand, reverse=True), np.int64)
    remaining = np.array([demand[size] for size in sizes], np.int64)
    plan: Counter[Pattern] = Counter()

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        n_bins = int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        remaining[:] -= pattern * n_bins
        plan[tuple(np.repeat(sizes, pattern).tolist())] += n_bins

    if remaining.any():
        for pattern, n_bins in zip(*solve_relaxation(sizes, remaining, capacity, gap)):
            allocate_bins(pattern, n_bins + _EPSILON)
    while remaining.any():
        allocate_bins(_first_fit(sizes, remaining, capacity), np.inf)
    return +plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex. Return the patterns (one per row) and their fractional bin counts.

    If the best pattern has value ``v`` at the current dual prices, ``bins / v`` is a lower bound on the bin count.
    """
    patterns = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demand to avoid ties in the ratio test, so every pivot improves the objective and cannot cycle.
    scaled_demand = demand / demand.sum() + 1e-8 * np.random.default_rng(0).uniform(
        1, 2, len(sizes)
    )
    solution = basis_inv @ scaled_demand
    lower_bound = sizes @ scaled_demand / capacity
    while True:
        pattern_value, entering = find_best_pattern(
            sizes, basis_inv.sum(axis=0), capacity
        )
        lower_bound = max(lower_bound, solution.sum() / pattern_value)
        if solution.sum() <= lower_bound * (1 + gap):
            return patterns, np.maximum(basis_inv @ demand, 0)
        direction = basis_inv @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        solution = np.maximum(solution - step * direction, 0)
        basis_inv -= np.outer(direction, pivot_row)
        patterns[leaving], solution[leaving], basis_inv[leaving] = (
            entering,
            step,
            pivot_row,
        )


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack for one bin by dynamic programming. Return the best value and its item counts."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = [0] * (capacity + 1)
    for cap in range(1, capacity + 1):
        values = best_value[:cap] + price_by_size[cap:0:-1]
        prev_cap = values.argmax()
        best_value[cap], last_size[cap] = values[prev_cap], cap - prev_cap

    counts = np.zeros(capacity + 1, np.int64)
    cap = capacity
    while cap:
        counts[last_size[cap]] += price_by_size[last_size[cap]] > 0
        cap -= last_size[cap]
    return best_value[capacity], counts[sizes]


def _first_fit(sizes: np.ndarray, remaining: np.ndarray, capacity: int) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    for i in np.flatnonzero(remaining):
        pattern[i] = min(remaining[i], capacity // sizes[i])
        capacity -= pattern[i] * sizes[i]
    return pattern
