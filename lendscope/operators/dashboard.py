"""Datasets for the dashboard charts. Each is a single aggregation over the scored portfolio."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import month_label
from lendscope.functions.money import AmountTerms, rounded_mean, sum_terms
from lendscope.functions.risk import category_order
from lendscope.operators.book_sums import PortfolioAggregates, mean_of
from lendscope.operators.shaping import explode_records
from lendscope.schema import LOAN_PURPOSES


def risk_distribution(scored: DataFrame | PortfolioAggregates) -> DataFrame:
    """Return the loan count, portfolio share and number of unscored loans for each risk category."""
    by_category = PortfolioAggregates.of(scored).rows.groupBy("risk_category")
    n_loans = F.sum("n_loans")
    counts_df = by_category.agg(
        n_loans.alias("n_loans"), (n_loans - F.sum("n_scores")).alias("n_unscored")
    )
    totals_df = counts_df.agg(
        F.sum("n_loans").alias("n_all"),
        F.collect_list(F.struct(*counts_df.columns)).alias("categories"),
    )
    return totals_df.select("n_all", F.inline("categories")).select(
        "risk_category",
        category_order(F.col("risk_category")).alias("category_order"),
        "n_loans",
        (F.col("n_loans") / F.col("n_all")).alias("loan_share"),
        "n_unscored",
    )


def amount_heatmap(scored: DataFrame | PortfolioAggregates) -> DataFrame:
    """Return the mean loan amount and its whole-number label for each observed risk category and purpose pair."""
    return (
        PortfolioAggregates.of(scored)
        .rows.filter(F.isnotnull("loan_purpose") & (F.col("n_amounts") > 0))
        .groupBy("risk_category", "loan_purpose")
        .agg(
            F.sum("n_amounts").alias("n_loans"),
            rounded_mean(AmountTerms.stored()).alias("avg_amount"),
        )
        .withColumn("amount_label", F.rint("avg_amount") + 0.0)
    )


def amount_pivot(
    scored: DataFrame, purposes: Sequence[str] = LOAN_PURPOSES
) -> DataFrame:
    """Pivot the heatmap to one column per listed purpose.

    The pivot values are explicit because free-text purposes would produce an unbounded number of columns.
    """
    purposes = sorted(purposes)
    heatmap_df = amount_heatmap(scored.filter(F.col("loan_purpose").isin(purposes)))
    pivot_df = (
        heatmap_df.groupBy("risk_category")
        .pivot("loan_purpose", purposes)
        .agg(F.max("avg_amount"))
    )
    return pivot_df.toDF("risk_category", *(purpose.lower() for purpose in purposes))


def monthly_metrics(scored: DataFrame | PortfolioAggregates) -> DataFrame:
    """Return the total loan amount, mean risk score and mean duration per start month."""
    return (
        PortfolioAggregates.of(scored)
        .rows.filter(F.isnotnull("start_month"))
        .groupBy("start_month")
        .agg(
            F.zeroifnull(sum_terms(AmountTerms.stored())).alias("total_amount"),
            mean_of("scores").alias("avg_risk_score"),
            mean_of("durations").alias("avg_duration_days"),
        )
        .withColumn("start_month", month_label("start_month"))
    )


def dashboard_cells(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the plotted values of the four published datasets to (dataset, row_label, column_label, cell_value)."""
    layouts = {
        "risk_distribution": ("risk_category", [("count", "n_loans")]),
        "amount_heatmap": ("risk_category", [(F.col("loan_purpose"), "avg_amount")]),
        "monthly_metrics": (
            "start_month",
            [
                ("loan_amount", "total_amount"),
                ("risk_score", "avg_risk_score"),
                ("loan_duration_days", "avg_duration_days"),
            ],
        ),
        "correlation": ("column_x", [(F.col("column_y"), "correlation")]),
    }
    cell_dfs = [
        datasets[name].select(
            F.lit(name).alias("dataset"),
            F.col(row_label).alias("row_label"),
            explode_records(
                {"column_label": label, "cell_value": F.col(value_col).cast("double")}
                for label, value_col in columns
            ),
        )
        for name, (row_label, columns) in layouts.items()
    ]
    return reduce(DataFrame.unionByName, cell_dfs).filter(F.isnotnull("cell_value"))
