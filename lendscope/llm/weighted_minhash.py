"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for weighted sets.

Two sets produce the same sample with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from lendscope.llm.arrays import mix64


def weighted_samples(
    keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute the weighted MinHash signature matrix, with one row of hashed samples per set.

    Args:
        keys: The 64-bit elements of all sets, concatenated.
        weights: Positive weight of each element.
        offsets: Start offset of each set, followed by the end offset of the last. Sets must be non-empty.
        n_samples: Number of independent samples to draw from each set.
    """
    seeds = mix64(keys)
    log_weights = np.log(weights).astype(np.float32)
    starts, sizes = offsets[:-1], np.diff(offsets)
    signatures = np.empty((len(sizes), n_samples), np.uint64)
    for sample_idx in range(n_samples):
        r, c, beta = _draw_variates(seeds + np.uint64(sample_idx))
        level = np.floor(log_weights / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        minima_idx = np.flatnonzero(
            log_a == np.repeat(np.minimum.reduceat(log_a, starts), sizes)
        )
        argmin_idx = minima_idx[np.searchsorted(minima_idx, starts)]
        signatures[:, sample_idx] = seeds[argmin_idx] ^ mix64(
            level[argmin_idx].astype(np.int64)
        )
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per signature band. Two sets share a key if all samples in that band match."""
    positional_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return positional_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2)


def _draw_variates(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates and a uniform variate from each seed alone, so they are consistent across sets."""
    bits = mix64(seeds)
    uniform23 = ((bits.view(np.uint32) >> 9).astype(np.float32) + 0.5) * 2.0**-23
    uniform16 = (mix64(bits).view(np.uint16).astype(np.float32) + 0.5) * 2.0**-16
    return (
        -np.log(uniform16[0::4] * uniform16[1::4]),
        -np.log(uniform23[0::2] * uniform23[1::2]),
        uniform16[2::4],
    )
