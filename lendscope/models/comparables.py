"""Find each unlabelled loan's nearest labelled loans by amount and borrower quality (exact k-NN join).

A k-d tree built on a sample partitions the space into cells with similar numbers of labelled loans. Searching an
unlabelled loan's home cell bounds the distance to its neighbours. The query is then routed to every other cell within
that radius, and closer candidates are sent back to the home cell for the final search. The result is exact, and the
only loan pairs generated are the output rows. They are the bulk of the data, and are neither shuffled nor persisted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.models.kd_tree import KdTree, find_nearest_neighbours
from lendscope.models.segments import SEGMENT_AXES, standardized_points
from lendscope.operators.hot_keys import reduce_per_key
from lendscope.scratch import stage
from lendscope.session import estimate_partition_count
from lendscope.workers import ship_library

_SAMPLES_PER_CELL = 16
# Caps the sample collected to the driver at 64 MB. Larger inputs get larger cells instead.
_MAX_SAMPLES = 2_000_000
# Maximum offset added to each coordinate during cell assignment, so that duplicate values do not skew cell sizes.
_JITTER = 1e-12
_JITTERED_COLUMNS = [f"{axis}_moved" for axis in SEGMENT_AXES]
_UNIT = ["cell", "copy"]
_HOME = ["home_cell", "home_copy"]
_POINT_SCHEMA = ", ".join(f"{axis} double" for axis in SEGMENT_AXES)
_NEIGHBOURS_TYPE = (
    "array<struct<distance: double, comparable_id: string, defaulted: boolean>>"
)


def find_comparables(
    loans: DataFrame,
    outcomes: DataFrame,
    n_comparables: int = 5,
    *,
    loans_per_cell: int = 20_000,
) -> DataFrame:
    """Return (loan_id, list_position, comparable_id, distance, defaulted), ranked by ``standardized_points`` distance.

    Args:
        loans: One row per loan. Loans with an out-of-range value are excluded.
        outcomes: A loan is labelled if it has a row here with a non-null ``defaulted``.
        n_comparables: Number of neighbours per loan, unless fewer loans are labelled.
        loans_per_cell: Approximate number of labelled or unlabelled loans per group. Does not affect the result.
    """
    spark = loans.sparkSession
    ship_library(spark)
    # Both sides are unique on loan_id, so a plain join is safe and avoids reshuffling loans already partitioned by id.
    labels = outcomes.filter(F.isnotnull("defaulted")).select("loan_id", "defaulted")
    points = standardized_points(
        loans.join(labels.hint("merge"), "loan_id", "left"), "defaulted"
    )
    labelled = stage(
        _limit_loans_per_point(points.filter(F.isnotnull("defaulted")), n_comparables)
    )

    samples_per_cell = max(_SAMPLES_PER_CELL, n_comparables)
    fraction = min(
        1.0, samples_per_cell / loans_per_cell, _MAX_SAMPLES / max(labelled.count(), 1)
    )
    sample = (
        _with_jitter(labelled.sample(fraction, seed=0))
        .select(*_JITTERED_COLUMNS)
        .toArrow()
    )
    tree = spark.sparkContext.broadcast(
        KdTree.of(_to_matrix(sample, _JITTERED_COLUMNS), samples_per_cell)[0]
    )
    unlabelled = stage(
        _assign_home_cell(points.filter(F.isnull("defaulted")).drop("defaulted"), tree)
    )
    n_partitions = estimate_partition_count(unlabelled, labelled)

    queries, candidates = _salt_hot_cells(
        unlabelled, _assign_home_cell(labelled, tree), loans_per_cell
    )
    routed = stage(
        _route_to_nearby_cells(queries, candidates, tree, n_comparables, n_partitions)
    )
    probes, targets = _salt_hot_cells(
        routed, _assign_home_cell(labelled, tree), loans_per_cell
    )
    cross_cell = _fetch_cross_cell_candidates(
        probes, targets, n_comparables, estimate_partition_count(routed, labelled)
    )
    neighbours = _find_neighbours_by_cell(
        queries, candidates.unionByName(cross_cell), n_comparables, n_partitions
    )
    return neighbours.select("loan_id", F.posexplode(F.sort_array("answers"))).select(
        "loan_id",
        (F.col("pos") + 1).alias("list_position"),
        "col.comparable_id",
        "col.distance",
        "col.defaulted",
    )


def _limit_loans_per_point(labelled: DataFrame, n_comparables: int) -> DataFrame:
    """Keep at most ``n_comparables`` labelled loans per distinct point, since no query needs more."""
    row_number = F.row_number().over(Window.partitionBy("point").orderBy("loan_id"))

    def take_first_n(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("nth", row_number)
            .filter(F.col("nth") <= n_comparables)
            .drop("point", "nth")
        )

    return reduce_per_key(
        labelled.withColumn("point", F.xxhash64(*SEGMENT_AXES)), ["point"], take_first_n
    )


def _with_jitter(points: DataFrame) -> DataFrame:
    jittered = (
        F.col(axis) + F.xxhash64("loan_id", F.lit(axis)) * (_JITTER / 2**63)
        for axis in SEGMENT_AXES
    )
    return points.withColumns(dict(zip(_JITTERED_COLUMNS, jittered, strict=True)))


def _assign_home_cell(points: DataFrame, tree: Broadcast) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.value.leaves_of(_to_matrix(batch, _JITTERED_COLUMNS))
            yield batch.drop_columns(_JITTERED_COLUMNS).append_column(
                "cell", pa.array(leaves)
            )

    return _with_jitter(points).mapInArrow(
        assign_cells, points.withColumn("cell", F.lit(None).cast("long")).schema
    )


def _salt_hot_cells(
    queries: DataFrame, candidates: DataFrame, loans_per_cell: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``copy`` salt to both sides, replicating the candidates of hot cells. Broadcasts one count per cell."""
    copies = F.broadcast(
        queries.groupBy("cell").agg(
            F.ceil(F.count("*") / (4 * loans_per_cell)).alias("n_copies")
        )
    )
    salted = queries.join(copies, "cell").withColumn(
        "copy", F.pmod(F.xxhash64(*queries.columns), "n_copies")
    )
    replicated = candidates.join(copies, "cell").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
    )
    return salted.drop("n_copies"), replicated.drop("n_copies")


def _route_to_nearby_cells(
    queries: DataFrame,
    candidates: DataFrame,
    tree: Broadcast,
    k: int,
    n_partitions: int,
) -> DataFrame:
    """Emit each query point once for every other ``cell`` within the search ``radius`` found in its home cell."""

    def route_queries(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        points, first_rows = np.unique(
            _to_matrix(cell_queries), axis=0, return_index=True
        )
        radii = np.full(len(points), np.inf)
        if len(cell_candidates) >= k:
            radii = find_nearest_neighbours(_to_matrix(cell_candidates), points, k)[
                1
            ].max(axis=1, initial=0.0)
        rows, leaves = tree.value.leaves_within(points, radii + 2 * _JITTER)
        is_other_cell = leaves != cell_queries["cell"].to_numpy()[first_rows[rows]]
        rows = rows[is_other_cell]
        leaves = leaves[is_other_cell]
        routed = cell_queries.take(first_rows[rows]).rename_columns(
            [*_HOME, *SEGMENT_AXES]
        )
        return routed.append_column("radius", pa.array(radii[rows])).append_column(
            "cell", pa.array(leaves)
        )

    queries, candidates = (
        df.select(*_UNIT, *SEGMENT_AXES).repartition(n_partitions, *_UNIT)
        for df in (queries, candidates)
    )
    schema = (
        f"home_cell long, home_copy long, {_POINT_SCHEMA}, radius double, cell long"
    )
    return (
        queries.groupBy(*_UNIT)
        .cogroup(candidates.groupBy(*_UNIT))
        .applyInArrow(route_queries, schema)
    )


def _fetch_cross_cell_candidates(
    probes: DataFrame, targets: DataFrame, k: int, n_partitions: int
) -> DataFrame:
    """Return the nearest labelled loans within each routed query's radius, keyed by its home ``cell`` and ``copy``."""

    def select_candidates(cell_probes: pa.Table, cell_targets: pa.Table) -> pa.Table:
        indices, distances = _knn_search(cell_probes, cell_targets, k)
        rows, cols = np.nonzero(
            distances < cell_probes["radius"].to_numpy()[:, np.newaxis]
        )
        matches = (
            cell_probes.select(_HOME)
            .take(rows)
            .append_column("row", pa.array(indices[rows, cols]))
        )
        matches = matches.group_by(matches.column_names, use_threads=False).aggregate(
            []
        )
        candidates = cell_targets.select(["loan_id", *SEGMENT_AXES, "defaulted"]).take(
            matches["row"]
        )
        return candidates.append_column("cell", matches["home_cell"]).append_column(
            "copy", matches["home_copy"]
        )

    probes = probes.repartition(n_partitions, *_UNIT)
    targets = _sort_candidates(targets.repartition(n_partitions, *_UNIT))
    schema = f"loan_id string, {_POINT_SCHEMA}, defaulted boolean, cell long, copy long"
    return (
        probes.groupBy(*_UNIT)
        .cogroup(targets.groupBy(*_UNIT))
        .applyInArrow(select_candidates, schema)
    )


def _find_neighbours_by_cell(
    queries: DataFrame, candidates: DataFrame, k: int, n_partitions: int
) -> DataFrame:
    """Return (loan_id, answers) per salted cell, deduplicating candidates fetched from multiple replicas."""

    def search_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        indices, distances = _knn_search(cell_queries, cell_candidates, k)
        fields = (
            cell_candidates[name].combine_chunks().take(indices.ravel())
            for name in ("loan_id", "defaulted")
        )
        neighbours = pa.StructArray.from_arrays(
            [distances.ravel(), *fields], ["distance", "comparable_id", "defaulted"]
        )
        offsets = np.arange(len(indices) + 1, dtype=np.int32) * indices.shape[1]
        return cell_queries.select(["loan_id"]).append_column(
            "answers", pa.ListArray.from_arrays(offsets, neighbours)
        )

    queries = queries.repartition(n_partitions, *_UNIT)
    candidates = _sort_candidates(
        candidates.repartition(n_partitions, *_UNIT).distinct()
    )
    cogrouped = queries.groupBy(*_UNIT).cogroup(candidates.groupBy(*_UNIT))
    return cogrouped.applyInArrow(
        search_cell, f"loan_id string, answers {_NEIGHBOURS_TYPE}"
    )


def _sort_candidates(candidates: DataFrame) -> DataFrame:
    """Sort each group's candidates so that tie-breaking does not depend on shuffle order."""
    return candidates.sortWithinPartitions(*_UNIT, F.xxhash64(*SEGMENT_AXES), "loan_id")


def _knn_search(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if not len(candidates):
        return np.empty((len(queries), 0), np.int64), np.empty((len(queries), 0))
    return find_nearest_neighbours(_to_matrix(candidates), _to_matrix(queries), k)


def _to_matrix(
    points: pa.Table | pa.RecordBatch, axes: Sequence[str] = SEGMENT_AXES
) -> np.ndarray:
    return np.column_stack([points[axis].to_numpy() for axis in axes])
