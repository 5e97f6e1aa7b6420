"""Multikey quicksort (Bentley and Sedgewick, 1997) for byte strings, using 8-byte digits."""

from __future__ import annotations

import numpy as np

from lendscope.llm.arrays import sizes_to_offsets, sizes_to_group_ids


def multikey_ranks(strings: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """Return each string's zero-based rank in sorted order. Ties get the minimum rank.

    Each segment of strings with a common prefix is partitioned three ways on a pivot's next digit, and only the
    partition equal to the pivot advances to the following digit. All segments are partitioned at once, so the loop
    runs about log(n) + digits times.

    Args:
        strings: Byte matrix with one string per row.
        sizes: Lengths of consecutive row groups that are already ordered relative to each other. Rows are only
            sorted within their group.
    """
    n_strings = len(strings)
    n_digits = -(-strings.shape[1] // 8)
    digits = (
        np.pad(strings, ((0, 0), (0, 8 * n_digits - strings.shape[1])))
        .view(">u8")
        .astype(np.uint64)
        .ravel()
    )
    rng = np.random.default_rng(0)

    ranks = np.zeros(n_strings, np.int64)
    rows = np.arange(n_strings)
    sizes = np.array([n_strings]) if sizes is None else sizes
    offsets = sizes_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    while True:
        segment_done = (sizes <= 1) | (depths == n_digits)
        row_done = np.repeat(segment_done, sizes)
        ranks[rows[row_done]] = np.repeat(offsets[segment_done], sizes[segment_done])
        rows = rows[~row_done]
        sizes = sizes[~segment_done]
        offsets = offsets[~segment_done]
        depths = depths[~segment_done]
        if not len(rows):
            return ranks

        segment_ids = sizes_to_group_ids(sizes)
        digit = digits[rows * n_digits + depths[segment_ids]]
        pivot = digit[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][segment_ids]
        partition_ids = (digit >= pivot).view(np.uint8) + (digit > pivot)
        counts = (
            np.bincount(3 * segment_ids + partition_ids, minlength=3 * len(sizes))
            .reshape(-1, 3)
            .T
        )
        rows = rows[np.argsort(partition_ids, kind="stable")]
        offsets = np.concatenate(
            [offsets, offsets + counts[0], offsets + counts[0] + counts[1]]
        )
        depths = np.concatenate([depths, depths + 1, depths])
        sizes = counts.ravel()
