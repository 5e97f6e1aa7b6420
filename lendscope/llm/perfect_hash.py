"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

from lendscope.llm.arrays import mix64

_KEYS_PER_BUCKET = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n_keys`` known keys one-to-one onto ``0 .. n_keys - 1``, and other keys to arbitrary slots in that range.

    Keys are first hashed into small buckets. Each bucket's seed maps its keys to collision-free slots.
    A single-key bucket stores one of the remaining free slots directly, encoded as a negative seed.
    """

    n_keys: int
    seeds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash for well-mixed 64-bit keys, placing the largest buckets first.

        Raises:
            ValueError: If ``keys`` is empty or contains duplicates.
        """
        if not len(keys) or len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys, and at least one")
        perfect_hash = cls(
            len(keys), np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int32)
        )
        keys = keys[np.argsort(perfect_hash._buckets(keys))]
        bucket_sizes = np.bincount(perfect_hash._buckets(keys))[
            perfect_hash._buckets(keys)
        ]
        occupied = np.zeros(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            perfect_hash._place(keys[bucket_sizes == size].reshape(-1, size), occupied)
        perfect_hash.seeds[perfect_hash._buckets(keys[bucket_sizes == 1])] = (
            -1 - np.flatnonzero(~occupied)
        )
        return perfect_hash

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key."""
        seeds = self.seeds[self._buckets(keys)]
        return np.where(seeds < 0, -1 - seeds, self._displaced(keys, seeds))

    def _place(self, buckets: np.ndarray, occupied: np.ndarray) -> None:
        """Try successive seeds on equal-sized buckets (one row of keys each) until every bucket maps to free slots."""
        for seed in count():
            if not len(buckets):
                return
            slots = self._displaced(buckets, np.array([seed]))
            has_collision = np.bincount(slots.ravel())[slots] > 1
            placed = ~(occupied[slots] | has_collision).any(axis=1)
            occupied[slots[placed]] = True
            self.seeds[self._buckets(buckets[placed, 0])] = seed
            buckets = buckets[~placed]

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self.seeds))).view(np.int64)

    def _displaced(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(keys + seeds.astype(np.uint64)) % np.uint64(self.n_keys)).view(
            np.int64
        )
