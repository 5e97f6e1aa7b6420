"""Write the summary report and dashboard datasets."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendscope.operators.book_sums import PortfolioAggregates
from lendscope.operators.cleaning import cast_loan_columns
from lendscope.operators.correlation import correlations
from lendscope.operators.dashboard import (
    amount_heatmap,
    monthly_metrics,
    risk_distribution,
)
from lendscope.operators.summary import summarize
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.session import run_concurrently
from lendscope.sources.files import save_json, save_table

# Datasets derived from the portfolio aggregates, sorted by key. The correlation dataset is computed separately.
_DATASET_BUILDERS: dict[str, Callable[[PortfolioAggregates], DataFrame]] = {
    "risk_distribution": lambda aggregates: risk_distribution(aggregates).orderBy(
        "risk_category"
    ),
    "amount_heatmap": lambda aggregates: amount_heatmap(aggregates).orderBy(
        "risk_category", "loan_purpose"
    ),
    "monthly_metrics": lambda aggregates: monthly_metrics(aggregates)
    .coalesce(1)
    .orderBy("start_month"),
}


class Reports(NamedTuple):
    """The summary and four dashboard datasets for a loan book, read back from storage."""

    summary: DataFrame
    dashboard: dict[str, DataFrame]


def publish_reports(
    scored: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> Reports:
    """Write ``summary.json`` and ``dashboard/`` using two scans: one for aggregates and one for correlations."""
    write_summary = partial(
        publish_summary, path=f"{output_dir}/summary.json", rules=rules
    )
    outputs = _publish(scored, f"{output_dir}/dashboard", summary=write_summary)
    return Reports(outputs.pop("summary"), outputs)


def publish_summary(
    scored: DataFrame | PortfolioAggregates, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite ``path`` with the summary as a single JSON record and return the saved summary."""
    return save_json(summarize(scored, rules), path)


def publish_dashboard(scored: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write the four dashboard datasets as Parquet and return the saved tables.

    All four are written even if input columns are missing, so no stale output remains from a previous run.
    """
    return _publish(scored, output_dir)


def _publish(
    scored: DataFrame,
    output_dir: str,
    **extra_writers: Callable[[PortfolioAggregates], DataFrame],
) -> dict[str, DataFrame]:
    """Write the dashboard datasets, sharing their aggregates with ``extra_writers`` to avoid another scan."""
    spark = scored.sparkSession

    def write_dataset(name: str, aggregates: PortfolioAggregates) -> DataFrame:
        return save_table(
            _DATASET_BUILDERS[name](aggregates), f"{output_dir}/{name}.parquet"
        )

    def write_aggregate_reports() -> dict[str, DataFrame]:
        aggregates = PortfolioAggregates.of(scored).condensed()
        writers = {
            name: partial(write_dataset, name) for name in _DATASET_BUILDERS
        } | extra_writers
        return run_concurrently(
            spark,
            {name: partial(writer, aggregates) for name, writer in writers.items()},
        )

    def write_correlations() -> DataFrame:
        matrix = correlations(cast_loan_columns(scored, add_absent=True))
        return save_table(
            matrix.coalesce(1).orderBy("column_x", "column_y"),
            f"{output_dir}/correlation.parquet",
        )

    outputs = run_concurrently(
        spark, {"from_sums": write_aggregate_reports, "correlation": write_correlations}
    )
    return outputs.pop("from_sums") | outputs
