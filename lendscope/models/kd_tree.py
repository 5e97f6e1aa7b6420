"""A balanced k-d tree with vectorized batch queries (Friedman, Bentley and Finkel, 1977)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_QUERY_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class KdTree:
    """Split axes and values of a complete binary tree. Node ``n`` (1-based) has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    splits: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, least_per_leaf: int) -> tuple[KdTree, np.ndarray]:
        """Build a tree by median splits on the widest axis. Also return each leaf's point indices, padded with -1."""
        n_leaves = 1 << max(len(points) // least_per_leaf, 1).bit_length() - 1
        tree = cls(np.zeros(n_leaves, np.int8), np.zeros(n_leaves))
        order = np.arange(len(points))
        for width in (1 << level for level in range(tree.depth)):
            bounds = np.arange(2 * width + 1) * len(points) // (2 * width)
            starts = bounds[:-1:2]
            midpoints = bounds[1::2]
            ordered = points[order]
            axes = (
                np.maximum.reduceat(ordered, starts)
                - np.minimum.reduceat(ordered, starts)
            ).argmax(axis=1)
            node = np.repeat(np.arange(width), np.diff(bounds[::2]))
            order = order[np.lexsort((points[order, axes[node]], node))]
            tree.axes[width : 2 * width], tree.splits[width : 2 * width] = (
                axes,
                points[order[midpoints], axes],
            )

        bounds = np.arange(n_leaves + 1) * len(points) // n_leaves
        positions = bounds[:-1, np.newaxis] + np.arange(np.diff(bounds).max())
        return (
            tree,
            np.append(order, -1)[
                np.where(positions < bounds[1:, np.newaxis], positions, -1)
            ],
        )

    @property
    def depth(self) -> int:
        return len(self.axes).bit_length() - 1

    def leaves_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each query."""
        rows = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (queries[rows, self.axes[nodes]] >= self.splits[nodes])
        return nodes - len(self.axes)

    def leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) indices for each query's own leaf and any whose box is strictly within its radius."""
        rows = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        offsets = np.zeros(queries.shape)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            split_offset = queries[rows, axes] - self.splits[nodes]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), axes] = split_offset
            near = 2 * nodes + (split_offset >= 0)
            visit_far = np.linalg.norm(far_offsets, axis=1) < radii[rows]
            rows = np.append(rows, rows[visit_far])
            nodes = np.append(near, near[visit_far] ^ 1)
            offsets = np.vstack([offsets, far_offsets[visit_far]])
        return rows, nodes - len(self.axes)


def find_nearest_neighbours(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest points (all, if there are fewer), one row per query."""
    k = min(k, len(points))
    tree, leaf_members = KdTree.of(points, least_per_leaf=max(k, 12))
    leaf_points = np.vstack([points, np.full(points.shape[1], np.inf)])[leaf_members]
    indices, distances = [], []
    for batch in np.array_split(queries, len(queries) // _QUERY_BATCH_SIZE + 1):
        radii = np.sort(
            np.linalg.norm(
                leaf_points[tree.leaves_of(batch)] - batch[:, np.newaxis], axis=2
            )
        )[:, k - 1]
        rows, leaves = tree.leaves_within(batch, radii)
        candidate_distances = np.linalg.norm(
            leaf_points[leaves] - batch[rows, np.newaxis], axis=2
        )
        pairs, positions = np.nonzero(candidate_distances <= radii[rows, np.newaxis])
        order = np.lexsort((candidate_distances[pairs, positions], rows[pairs]))
        top_k = order[
            np.searchsorted(rows[pairs[order]], np.arange(len(batch)))[:, np.newaxis]
            + np.arange(k)
        ]
        indices.append(leaf_members[leaves[pairs[top_k]], positions[top_k]])
        distances.append(candidate_distances[pairs[top_k], positions[top_k]])
    return np.vstack(indices), np.vstack(distances)
