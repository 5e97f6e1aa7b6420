"""Sample loans for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.draws import KeyedRandom
from lendscope.functions.risk import category_name, category_order
from lendscope.functions.values import quoted_col
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.scratch import materialize
from lendscope.session import shuffle_partitions


def first_rows(df: DataFrame, n_rows: int = 3) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by all columns, nulls last. Each task keeps only its local top N."""
    return (
        nullify_non_finite(df)
        .orderBy(*(F.asc_nulls_last(quoted_col(name)) for name in df.columns))
        .limit(n_rows)
    )


def stratified_sample(
    scored_df: DataFrame, one_in: int = 100, seed: int = 42
) -> DataFrame:
    """Sample exactly one in ``one_in`` loans per category, rounded up. Each loan is assigned to its worst category.

    Each loan gets a deterministic random key from its ID and the seed, and the lowest keys are selected. Keys
    are first counted in equal-width buckets, so only the buckets that contain sampled loans need sorting.
    """
    n_buckets = shuffle_partitions(scored_df.sparkSession) * min(one_in, 100)
    rng = KeyedRandom(seed, F.col("loan_id"))
    loans_df = materialize(
        scored_df.filter(F.isnotnull("loan_id"))
        .groupBy("loan_id")
        .agg(F.max(category_order(F.col("risk_category"))).alias("stratum"))
    ).withColumns(
        {"ticket": rng.uniform("ticket"), "slot": rng.integer("ticket", n_buckets)}
    )

    stratum_window = Window.partitionBy("stratum")
    sample_size = F.ceil(F.col("stratum_size") / one_in)
    bucket_counts_df = loans_df.groupBy("stratum", "slot").count()
    selected_buckets_df = bucket_counts_df.select(
        "stratum",
        "slot",
        F.sum("count").over(stratum_window).alias("stratum_size"),
        (F.sum("count").over(stratum_window.orderBy("slot")) - F.col("count")).alias(
            "n_before"
        ),
    ).filter(F.col("n_before") < sample_size)

    rank = F.col("n_before") + F.row_number().over(
        Window.partitionBy("stratum", "slot").orderBy("ticket", "loan_id")
    )
    return (
        loans_df.join(F.broadcast(selected_buckets_df), ["stratum", "slot"])
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
        .select(
            "loan_id",
            category_name(F.col("stratum")).alias("risk_category"),
            "stratum_size",
            (F.col("stratum_size") / sample_size).alias("sample_weight"),
        )
    )
