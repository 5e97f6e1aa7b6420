"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature has a weight and a latent vector, and a pairwise interaction is the dot product of two latent vectors.
The sum over all pairs is computed in linear time as (square of the sum - sum of the squares) / 2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lendscope.llm.arrays import sizes_to_offsets, sizes_to_group_ids, ragged_range

_BATCH_SIZE = 32


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix stored as feature indices and values in row-major order. Each row must have at least one entry."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        entries = ragged_range(
            self.sizes[indices], sizes_to_offsets(self.sizes)[indices]
        )
        return SparseRows(
            self.sizes[indices], self.features[entries], self.values[entries]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` within each row."""
        return np.add.reduceat(
            entry_values, sizes_to_offsets(self.sizes)[:-1], dtype=np.float64
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one weight and one column of ``factors`` per feature. A constant feature of 1 acts as the bias."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        *,
        rank: int = 8,
        n_steps: int = 800,
        learning_rate: float = 0.1,
        penalty: float = 0.1,
    ) -> FactorisationMachine:
        """Minimise log loss with AdaGrad on random mini-batches, applying an L2 ``penalty`` to each batch's features.

        If the training set is empty, all parameters are 0 and every predicted probability is 0.5.
        """
        model = cls(
            np.zeros(n_features, np.float32), np.zeros((rank, n_features), np.float32)
        )
        if not len(labels):
            return model
        rng = np.random.default_rng(0)
        seen_features = np.flatnonzero(np.bincount(rows.features))
        model.factors[:, seen_features] = rng.normal(
            0, 0.01, (rank, len(seen_features))
        )
        parameters = [model.weights, *model.factors]
        accumulators = np.ones((1 + rank, n_features), np.float32)

        for _ in range(n_steps):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            batch = rows.take(batch_indices)
            probabilities, factor_sums = model._forward(batch)
            row_ids = sizes_to_group_ids(batch.sizes)
            linear_gradients = (probabilities - labels[batch_indices])[
                row_ids
            ] * batch.values
            cross_terms = (
                sums[row_ids] - factor[batch.features] * batch.values
                for sums, factor in zip(factor_sums, model.factors)
            )
            features, inverse_indices = np.unique(batch.features, return_inverse=True)
            for parameter, accumulator, scale in zip(
                parameters, accumulators, [1.0, *cross_terms]
            ):
                gradient = (
                    np.bincount(inverse_indices, linear_gradients * scale)
                    + penalty * parameter[features]
                )
                accumulator[features] += gradient**2
                parameter[features] -= (
                    learning_rate * gradient / np.sqrt(accumulator[features])
                )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        logits = rows.sums(self.weights[rows.features] * rows.values)
        factor_sums = []
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            factor_sums.append(rows.sums(terms))
            logits += (factor_sums[-1] ** 2 - rows.sums(terms**2)) / 2
        return np.exp(-np.logaddexp(0, -logits)), factor_sums
