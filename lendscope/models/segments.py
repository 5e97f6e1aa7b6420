"""K-means segmentation of loans by amount and borrower quality.

Good clusters need many restarts of many iterations each, which is too expensive on a large portfolio.
Instead, one pass aggregates the loans into a bounded grid of weighted cells, the restarts run on that
grid, and a few iterations over the full dataset refine the best result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.values import clip
from lendscope.models.features import all_in_domain
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.moments import compute_table_moments
from lendscope.scratch import materialize

SEGMENT_AXES = (
    "credit_score",
    "debt_to_income_ratio",
    "payment_history_score",
    "loan_amount",
)

# Grid cells on each side of the mean, giving at most 17**4 cells in total.
_CELLS_PER_SIDE = 8
_RESTARTS = 20
# Lloyd's algorithm always converges, usually in one or two iterations. This only guards against an infinite loop.
_MOST_PASSES = 1_000
_CONVERGENCE_FRACTION = 0.99


def standardized_points(loans: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return loan_id and the z-scores of ``SEGMENT_AXES`` for loans whose features are all in range.

    The amount is log-transformed first. ``passthrough_cols`` are appended without scaling.
    """
    features = nullify_non_finite(
        loans.select("loan_id", *SEGMENT_AXES, *passthrough_cols)
    ).filter(all_in_domain(SEGMENT_AXES))
    features = materialize(features.withColumn("loan_amount", F.log("loan_amount")))
    moments = compute_table_moments(features, SEGMENT_AXES)
    return features.withColumns(
        {name: moments[name].z_score(F.col(name)) for name in SEGMENT_AXES}
    )


def segment_loans(loans: DataFrame, n_segments: int = 5, seed: int = 42) -> DataFrame:
    """Cluster the ``standardized_points`` and return (loan_id, segment, squared_distance to the segment mean).

    No segment is empty if there are enough distinct loans.

    Raises:
        RuntimeError: If the clustering does not converge.
    """
    points = standardized_points(loans)
    cells, weights = _aggregate_to_grid(points)
    if not len(cells):
        return points.select(
            "loan_id", F.lit(1).alias("segment"), F.lit(0.0).alias("squared_distance")
        )
    rng = np.random.default_rng(seed)
    trials = [_cluster_cells(cells, weights, n_segments, rng) for _ in range(_RESTARTS)]
    centroids, means = _run_lloyd(
        points, min(trials, key=lambda trial: trial[0])[1], n_segments
    )

    return points.withColumn("segment", _nearest_centre(centroids)).select(
        "loan_id",
        "segment",
        F.element_at(_squared_distances(means), F.col("segment")).alias(
            "squared_distance"
        ),
    )


def _aggregate_to_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and loan count of each non-empty grid cell. Cells widen away from the origin."""
    cell_keys = [
        clip(F.rint(F.asinh(name) * 3), -_CELLS_PER_SIDE, _CELLS_PER_SIDE)
        for name in SEGMENT_AXES
    ]
    cells = points.groupBy(*cell_keys).agg(*map(F.avg, SEGMENT_AXES), F.count("*"))
    stats = np.array(sorted(cells.collect()), dtype=float).reshape(
        -1, len(cells.columns)
    )
    return stats[:, len(cell_keys) : -1], stats[:, -1]


def _cluster_cells(
    cells: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Return the inertia and centroids of one weighted k-means++ run (Arthur and Vassilvitskii, 2007)."""
    seeds = []
    min_sq_distances = np.full(len(cells), np.inf)
    sampling_weights = weights
    while len(seeds) < n_clusters and sampling_weights.any():
        seeds.append(
            cells[rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((cells - seeds[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances

    centroids, inertia = np.array(seeds), np.inf
    while True:
        labels = ((centroids**2).sum(axis=1) - 2 * cells @ centroids.T).argmin(axis=1)
        membership = (labels == np.unique(labels)[:, None]) * weights
        centroids = membership @ cells / membership.sum(axis=1, keepdims=True)
        prev_inertia = inertia
        inertia = weights @ ((cells - centroids[membership.argmax(axis=0)]) ** 2).sum(
            axis=1
        )
        if inertia >= prev_inertia * (1 - 1e-4):
            return inertia, centroids


def _run_lloyd(
    points: DataFrame, centroids: np.ndarray, n_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all loans. Return the centroids used for assignment and the resulting segment means."""
    means, _ = _segment_means(points, centroids, centroids)
    for _ in range(_MOST_PASSES):
        if (
            len(means) < n_segments
            and (farthest_point := _find_farthest_point(points, centroids)) is not None
        ):
            centroids = np.vstack([means, farthest_point])
            means, _ = _segment_means(points, centroids, centroids)
            continue
        next_means, unchanged_fraction = _segment_means(points, means, centroids)
        if len(means) == len(centroids) and unchanged_fraction >= _CONVERGENCE_FRACTION:
            return centroids, means
        centroids, means = means, next_means
    raise RuntimeError(f"The segments have not settled in {_MOST_PASSES} passes")


def _segment_means(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Assign loans to centroids and return the non-empty segments' means and the fraction of unchanged assignments."""
    is_unchanged = F.col("segment") == _nearest_centre(prev_centroids)
    segments = points.withColumn("segment", _nearest_centre(centroids)).groupBy(
        "segment"
    )
    stats = np.array(
        sorted(
            segments.agg(
                F.count("*"), F.count_if(is_unchanged), *map(F.avg, SEGMENT_AXES)
            ).collect()
        )
    )
    return stats[:, 3:], stats[:, 2].sum() / stats[:, 1].sum()


def _find_farthest_point(
    points: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    """Return the farthest point of the splittable segment with the highest squared error, to seed a new segment.

    Returns None if no segment has more than one distinct point.
    """
    point = F.array(*SEGMENT_AXES)
    sq_distance = F.array_min(_squared_distances(centroids))
    segments = points.groupBy(_nearest_centre(centroids)).agg(
        F.sum(sq_distance).alias("error"),
        F.max_by(point, sq_distance).alias("outermost"),
        (F.min(point) < F.max(point)).alias("divisible"),
    )
    worst_segment = segments.filter("divisible").orderBy(F.desc("error")).first()
    return worst_segment.outermost if worst_segment else None


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array column of a loan's squared distance to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SEGMENT_AXES, centroid, strict=True)
        )
        for centroid in centroids.tolist()
    )
    return F.array(*map(F.expr, distance_exprs))


def _nearest_centre(centroids: np.ndarray) -> Column:
    """Return the 1-based index of a loan's nearest centroid."""
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")
