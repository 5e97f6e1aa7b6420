"""Connected components of a document graph, computed by hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.runtime import Workspace, store
from lendscope.operators.joins import fixed_width_bytes, lookup_join


def connected_components(pairs: DataFrame, n_tasks: int) -> DataFrame:
    """Return (doc_id, class_id), mapping linked documents to their component's minimum id, which itself gets no row.

    In each iteration, every document takes its smallest neighbour as its parent. The edge to the parent is redirected
    to the grandparent, and every other edge to the parents of its endpoints. The edge count never grows, and the graph
    converges to stars in roughly O(log n) iterations. The joins handle skew by spreading high-degree nodes over tasks.

    Args:
        pairs: Edge list with two id columns. Direction is ignored and duplicates are allowed.
        n_tasks: Maximum number of partitions, and therefore files, for the edges of each iteration.
    """
    high = F.col("high")
    low = F.col("low")
    parent = F.col("parent")
    with Workspace(pairs.sparkSession) as workspace:
        edges = workspace.store(
            _build_edges(pairs, pairs[0], pairs[1], F.lit(True)).coalesce(n_tasks)
        )
        while True:
            [(n_edges, n_changed)] = edges.agg(
                F.count("*"), F.count_if("moved")
            ).collect()
            if not n_changed:
                return store(edges.select(high.alias("doc_id"), low.alias("class_id")))

            parents = edges.groupBy(high).agg(F.min(low).alias("parent"))
            join_options = {
                "lookup_bytes": fixed_width_bytes(n_edges, 2),
                "keys_like": edges,
            }
            joined = lookup_join(edges, parents, ["high"], **join_options)
            joined = lookup_join(
                joined, parents.toDF("low", "beyond"), ["low"], **join_options
            )
            changed = (low != parent) | F.isnotnull("beyond")
            next_edges = _build_edges(
                joined,
                F.when(low == parent, high).otherwise(parent),
                F.coalesce("beyond", low),
                changed,
            )
            edges, prev_edges = workspace.store(next_edges.coalesce(n_tasks)), edges
            workspace.discard(prev_edges)


def _build_edges(df: DataFrame, src: Column, dst: Column, changed: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return df.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
