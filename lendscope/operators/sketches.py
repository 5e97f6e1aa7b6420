"""Sketch-based approximate aggregations that need only a scan and a small shuffle.

Sketches are merged in two stages so that no single task receives one from every input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import month_label, month_start
from lendscope.functions.values import any_null
from lendscope.operators.shaping import with_overall_category

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A KLL sketch of this size has a normalized rank error of at most 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8_192
# A theta sketch with 2**14 entries is exact up to that cardinality and has a standard error of 0.8% above it.
_DISTINCT_SKETCH_BITS = 14
_MERGE_BUCKETS = 64


def approximate_quantiles(
    scored: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate column percentiles per category and overall. Results are observed values within 0.1% rank error."""
    values = {name: F.col(name).cast("double") for name in columns}
    sketches = (
        _with_merge_bucket(scored)
        .groupBy("risk_category", "lane")
        .agg(
            *(
                F.kll_sketch_agg_double(values[name], _QUANTILE_SKETCH_SIZE).alias(name)
                for name in columns
            )
        )
        .unpivot("risk_category", list(columns), "column_name", "sketch")
    )
    merged = (
        with_overall_category(sketches)
        .groupBy("risk_category", "column_name")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("n_values", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("n_values") > 0)
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    percentile_rows = F.explode(F.map_from_arrays(F.lit(list(percentiles)), quantiles))
    return merged.select(
        "*", percentile_rows.alias("percent_point", "quantile_value")
    ).select(
        "risk_category", "column_name", "percent_point", "n_values", "quantile_value"
    )


def approximate_customers(scored: DataFrame) -> DataFrame:
    """Estimate distinct customers per start month and risk category, both monthly and cumulatively.

    A theta sketch retains the smallest hashes, so row order and duplicates do not affect the estimates.
    """
    # Hash the ID first because the sketch ignores empty strings.
    customer_hash = F.xxhash64("customer_id")
    monthly_sketches = (
        _with_merge_bucket(scored.filter(~any_null(["customer_id", "start_date"])))
        .groupBy(month_start("start_date").alias("month"), "risk_category", "lane")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(customer_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("month", "risk_category")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_window = Window.partitionBy("risk_category").orderBy("month")
    cumulative_sketch = F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS).over(
        cumulative_window
    )
    return monthly_sketches.select(
        month_label("month").alias("start_month"),
        "risk_category",
        "n_rows",
        F.theta_sketch_estimate("sketch").alias("n_customers"),
        F.theta_sketch_estimate(cumulative_sketch).alias("n_customers_to_date"),
    )


def frequent_customers(loans: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return customer IDs whose share of the rows with a non-null ID is at least ``min_support``.

    A frequent-items sketch produces a bounded candidate list with no false negatives, and a second
    scan counts only those candidates. This gives exact counts without shuffling all the IDs.
    """
    customer_ids = loans.select("customer_id").filter(F.isnotnull("customer_id"))
    [(candidates,)] = customer_ids.freqItems(
        ["customer_id"], min_support * 0.9
    ).collect()
    candidate_id = F.when(F.col("customer_id").isin(candidates), F.col("customer_id"))
    return (
        customer_ids.groupBy(candidate_id.alias("customer_id"))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .filter(
            F.isnotnull("customer_id")
            & (F.col("estimated_rows") / F.col("total_rows") >= min_support)
        )
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
