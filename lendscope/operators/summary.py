"""Summary metrics for a scored loan portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.money import AmountTerms, sum_terms
from lendscope.operators.book_sums import PortfolioAggregates, mean_of
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.schema import HIGH_RISK, LOW_RISK, MEDIUM_RISK, RISK_CATEGORIES


def summarize(
    scored: DataFrame | PortfolioAggregates, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a summary row in one scan: timestamp, loan count, count per category, mean duration and total value."""
    categories = list(dict.fromkeys([*RISK_CATEGORIES, rules.unscored_category]))
    n_loans = F.col("n_loans")
    counts = [
        F.zeroifnull(F.sum(F.when(F.col("risk_category") == category, n_loans)))
        for category in categories
    ]
    return PortfolioAggregates.of(scored).rows.agg(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.zeroifnull(F.sum(n_loans)).alias("total_loans"),
        F.map_from_arrays(F.lit(categories), F.array(counts)).alias(
            "risk_distribution"
        ),
        mean_of("durations").alias("avg_loan_duration"),
        sum_terms(AmountTerms.stored()).alias("total_loan_value"),
    )


def flatten_summary(summary: DataFrame) -> DataFrame:
    """Flatten the risk distribution into one column per risk category and drop the timestamp."""
    distribution = F.col("risk_distribution")
    return summary.select(
        "total_loans",
        distribution[LOW_RISK].alias("low_risk"),
        distribution[MEDIUM_RISK].alias("medium_risk"),
        distribution[HIGH_RISK].alias("high_risk"),
        "avg_loan_duration",
        "total_loan_value",
    )
