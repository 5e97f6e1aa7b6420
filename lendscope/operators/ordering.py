"""Exact ranks, running totals and grouped medians without sorting a table or a group in one task.

Rows are bucketed into value ranges with roughly equal row counts. A small aggregate provides
each range's cumulative offset, and each range is then sorted independently. A value that is
frequent enough to cause skew gets a dedicated range, which needs no sorting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.joins import lookup_join
from lendscope.operators.shaping import with_buckets
from lendscope.scratch import materialize
from lendscope.session import shuffle_partitions

# Ranges are hash-partitioned, so the load is balanced only if each task gets many of them.
_RANGES_PER_TASK = 32
# Caps the size of the collected sample and the broadcast totals, regardless of cluster size.
_MAX_RANGES = 100_000
_MIN_ROWS_PER_RANGE = 200
_SAMPLES_PER_RANGE = 10


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value of the numeric columns, returning rows of (``by``, column_name, value, n)."""
    values_df = df.unpivot(list(by), list(columns), "column_name", "value").filter(
        F.isnotnull("value")
    )
    return values_df.groupBy(*by, "column_name", "value").agg(F.count("*").alias("n"))


def running_totals(
    df: DataFrame, order_col: str, sum_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's cumulative sum as ``running_<name>`` and its overall sum as ``total_<name>``.

    Args:
        df: A plain scan or a materialized DataFrame, with no nulls in the referenced columns.
        order_col: The numeric column to order by. Tied rows get the same running totals.
        sum_cols: The columns to sum.
        by: Grouping columns with low, fixed cardinality, such as the risk category. Each group's totals
            per range are broadcast.
    """
    bucketed_df = _with_range_id(df, order_col)
    is_single_value = F.col("_range") % 2 == 1
    salted_df = bucketed_df.withColumn(
        "_spread", F.when(is_single_value, F.spark_partition_id())
    )
    joined_df = salted_df.join(
        F.broadcast(_compute_range_totals(bucketed_df, sum_cols, by)),
        [*by, "_range"],
        "left",
    )
    range_window = Window.partitionBy("_range", *by, "_spread").orderBy(order_col)
    running_sums = {
        f"running_{name}": F.col(f"_before_{name}")
        + F.when(is_single_value, F.col(f"_within_{name}")).otherwise(
            F.sum(name).over(range_window)
        )
        for name in sum_cols
    }
    return joined_df.withColumns(running_sums).select(
        *df.columns, *running_sums, *(f"total_{name}" for name in sum_cols)
    )


def medians(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact (n_values, median) from materialized ``value_counts``, for any number of groups.

    For an even count, the two middle values are averaged. Only the ranges that contain them are shuffled and sorted.
    """
    n_values = F.col("total_n")
    offset = F.col("_before_n")
    median_ranks = F.array(F.shiftright(n_values + 1, 1), F.shiftright(n_values + 2, 1))
    contains_median = F.exists(
        median_ranks, lambda rank: rank.between(offset + 1, offset + F.col("_within_n"))
    )

    bucketed_df = _with_range_id(counts_df, "value")
    median_ranges_df = materialize(
        _compute_range_totals(bucketed_df, ["n"], by).filter(contains_median)
    )
    return (
        lookup_join(bucketed_df, median_ranges_df, [*by, "_range"], "inner")
        .groupBy(*by, "_range", offset, n_values, "value")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "_last",
            offset
            + F.sum("n").over(Window.partitionBy("_range", *by).orderBy("value")),
        )
        .withColumn("_position", F.explode(median_ranks))
        .filter(
            F.col("_position").between(F.col("_last") - F.col("n") + 1, F.col("_last"))
        )
        .groupBy(*by, n_values.alias("n_values"))
        .agg(F.avg("value").alias("median"))
    )


def _with_range_id(df: DataFrame, order_col: str) -> DataFrame:
    """Add a ``_range`` ID that increases with ``order_col``. Each odd-numbered range holds a single value.

    Sampling only balances the ranges; the results do not depend on the boundaries.
    """
    values_df = df.select(F.col(order_col).cast("double"))
    n_rows = values_df.count()
    n_tasks = shuffle_partitions(df.sparkSession)
    sample_size = (
        min(n_tasks * _RANGES_PER_TASK, n_rows // _MIN_ROWS_PER_RANGE + 1, _MAX_RANGES)
        * _SAMPLES_PER_RANGE
    )
    sample = sorted(
        value
        for (value,) in values_df.sample(
            sample_size / max(n_rows, sample_size), seed=0
        ).collect()
    )
    boundaries: list[float] = []
    for value in sample[::_SAMPLES_PER_RANGE]:
        next_float = math.nextafter(value, math.inf)
        if math.isfinite(value - next_float) and (
            not boundaries or value > boundaries[-1]
        ):
            boundaries += [value, next_float]
    return with_buckets(
        df, {"_range": (F.col(order_col), boundaries or [0.0, math.ulp(0.0)])}
    )


def _compute_range_totals(
    bucketed_df: DataFrame, sum_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """For each group and range, sum each column over that range, the preceding ranges and the whole group."""
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in sum_cols:
        sum_expr = F.sum(f"_within_{name}")
        totals[f"_before_{name}"] = F.coalesce(
            sum_expr.over(preceding_window), F.lit(0)
        )
        totals[f"total_{name}"] = sum_expr.over(full_window)
    ranges_df = bucketed_df.groupBy(*by, "_range").agg(
        *(F.sum(name).alias(f"_within_{name}") for name in sum_cols)
    )
    return ranges_df.withColumns(totals)
