"""Additive aggregates that let a single scan serve the summary and most of the dashboard."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import month_start
from lendscope.functions.money import split_amount
from lendscope.operators.cleaning import cast_loan_columns
from lendscope.scratch import materialize

_GROUP_KEYS = ("risk_category", "loan_purpose", "start_month")


@dataclass(frozen=True)
class PortfolioAggregates:
    """Loan measures by risk category, purpose and start month. All non-key columns are additive."""

    rows: DataFrame

    @classmethod
    def of(cls, book: DataFrame | PortfolioAggregates) -> PortfolioAggregates:
        """Project a scored portfolio to one row of measures per loan. Lazy, so a report reads only what it needs."""
        if isinstance(book, PortfolioAggregates):
            return book
        columns = {
            "start_month": month_start("start_date"),
            "n_loans": F.lit(1),
            "n_scores": F.isnotnull("risk_score").cast("int"),
            "scores": F.col("risk_score"),
            "n_durations": F.isnotnull("loan_duration_days").cast("int"),
            "durations": F.col("loan_duration_days"),
            **split_amount(F.col("loan_amount"))._asdict(),
        }
        aliased_cols = (column.alias(name) for name, column in columns.items())
        return cls(
            cast_loan_columns(book, add_absent=True).select(
                "risk_category", "loan_purpose", *aliased_cols
            )
        )

    def condensed(self) -> PortfolioAggregates:
        """Aggregate to one row per key combination and materialize the result eagerly."""
        sum_exprs = (
            F.sum(name).alias(name)
            for name in self.rows.columns
            if name not in _GROUP_KEYS
        )
        aggregated = materialize(self.rows.groupBy(*_GROUP_KEYS).agg(*sum_exprs))
        # If there is already only one partition, coalesce(1) tells the planner so and avoids shuffles in every report.
        return PortfolioAggregates(
            aggregated.coalesce(1)
            if aggregated.rdd.getNumPartitions() == 1
            else aggregated
        )


def mean_of(measure: str) -> Column:
    """Return an aggregate expression for the mean of ``scores`` or ``durations``, null if there are no values."""
    return F.try_divide(F.sum(measure), F.sum(f"n_{measure}"))
