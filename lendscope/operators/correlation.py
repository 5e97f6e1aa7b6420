"""Correlations between the numeric measures of a scored loan portfolio."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.values import any_null
from lendscope.operators.joins import fixed_width_bytes, lookup_join
from lendscope.operators.moments import Covariance
from lendscope.operators.ordering import running_totals, value_counts
from lendscope.operators.shaping import aggregate_to_rows
from lendscope.scratch import materialize, stage
from lendscope.session import create_small_dataframe

# Columns included in the dashboard's correlation matrix.
MEASURES = (
    "loan_amount",
    "interest_rate",
    "credit_score",
    "debt_to_income_ratio",
    "risk_score",
    "loan_duration_days",
)

# Caps the number of null patterns collected to the driver at 4,096.
_MAX_COLUMNS = 12


def correlations(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the Pearson correlation matrix in long format, using pairwise-complete rows.

    A correlation is null unless both columns have non-zero variance. A single scan computes covariances
    per null pattern, and each pair merges the patterns in which both of its columns are non-null.
    """
    if len(columns) > _MAX_COLUMNS:
        raise ValueError(f"Cannot correlate more than {_MAX_COLUMNS} columns at once")
    non_null_mask = sum(
        F.isnotnull(name).cast("int") * 2**bit for bit, name in enumerate(columns)
    )
    stats_rows = (
        df.groupBy(non_null_mask.alias("present"))
        .agg(Covariance.measure(columns).alias("spread"))
        .collect()
    )
    cov_by_mask = {
        row.present: Covariance.from_row(row.spread) for row in sorted(stats_rows)
    }

    def compute_pair_stats(x: int, y: int) -> tuple[int, float | None]:
        pair_mask = 2**x | 2**y
        partial_covs = [
            cov for mask, cov in cov_by_mask.items() if mask & pair_mask == pair_mask
        ]
        if not partial_covs:
            return 0, None
        cov = reduce(Covariance.merged, partial_covs)
        matrix = cov.correlations
        return cov.n_rows, (
            float(matrix[x, y]) if matrix[x, x] and matrix[y, y] else None
        )

    cells = [
        (columns[x], columns[y], *compute_pair_stats(x, y))
        for x, y in product(range(len(columns)), repeat=2)
    ]
    schema = "column_x string, column_y string, n_pairs bigint, correlation double"
    return create_small_dataframe(df.sparkSession, cells, schema).withColumn(
        "correlation_label", F.bround("correlation", 2)
    )


def rank_correlations(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the Spearman correlation of each column pair over complete rows. Ties get their average rank.

    Only distinct values are ranked and then joined back. Most measures have few enough to broadcast.
    Ranks are centered on zero, so the correlations can be computed directly from sums of rank products.
    """
    complete_df = df.select(*(F.col(name).cast("double") for name in columns)).filter(
        ~any_null(columns)
    )
    counts_df = running_totals(
        materialize(value_counts(complete_df, columns)),
        "value",
        ["n"],
        by=["column_name"],
    )
    centered_rank = F.col("running_n") - (F.col("n") + F.col("total_n")) / 2
    rank_lookup_df = stage(
        counts_df.select("column_name", "value", centered_rank.alias("rank")),
        "column_name",
    )
    n_distinct = dict(rank_lookup_df.groupBy("column_name").count().collect())

    ranked_df = complete_df
    for name in columns:
        column_ranks_df = rank_lookup_df.filter(F.col("column_name") == name).select(
            F.col("value").alias(name), "rank"
        )
        size_bytes = fixed_width_bytes(n_distinct.get(name, 0), n_columns=2)
        ranked_df = lookup_join(
            ranked_df,
            column_ranks_df,
            [name],
            lookup_bytes=size_bytes,
            keys_like=complete_df,
        )
        ranked_df = ranked_df.drop(name).withColumnRenamed("rank", name)

    def sum_products(x: str, y: str) -> Column:
        return F.sum(F.col(x) * F.col(y))

    pair_aggs = (
        {
            "column_x": x,
            "column_y": y,
            "n_rows": F.count("*"),
            "rank_correlation": F.try_divide(
                sum_products(x, y), F.sqrt(sum_products(x, x) * sum_products(y, y))
            ),
        }
        for x, y in combinations(columns, 2)
    )
    return aggregate_to_rows(ranked_df, pair_aggs)
