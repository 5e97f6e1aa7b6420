"""Queries that analyze the risk score, compare alternatives and backtest it against defaults."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendscope.models.portfolio_loss import loss_distribution
from lendscope.operators import backtest, provisions, rescoring, score_analysis
from lendscope.plans.provisioning import publish_provisions
from lendscope.queries.inputs import load_scored_book
from lendscope.scratch import new_scratch_path
from lendscope.sources.tables import read_table

REPORTING_DATE = date(2024, 12, 31)


def risk_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored loan's rank, percentile and decile within the loan book."""
    return score_analysis.percentile_ranks(load_scored_book(spark, data_dir))


def riskiest_loans_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 loans by risk score for each start month."""
    return score_analysis.riskiest_by_month(load_scored_book(spark, data_dir))


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each month's score distribution relative to the full loan book."""
    return score_analysis.score_drift(load_scored_book(spark, data_dir))


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's contribution to the risk score, by risk category and overall."""
    return score_analysis.score_contributions(load_scored_book(spark, data_dir))


def rescore_by_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loan count and amount that would change risk category under each stored weight set."""
    loans = read_table(spark, data_dir, "loans")
    weight_sets = rescoring.load_weight_sets(
        read_table(spark, data_dir, "config_rules"), loans.schema
    )
    return rescoring.category_migrations(loans, weight_sets)


def standardized_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loan's risk score with one whose factors are standardized so loan amount does not dominate."""
    scored = rescoring.standardized_scores(read_table(spark, data_dir, "loans"))
    return scored.select("loan_id", "customer_id", "risk_score", "standardized_score")


def impute_medians_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore loans rated High Risk only because of missing values, imputing medians by loan purpose."""
    return rescoring.rescore_with_medians(read_table(spark, data_dir, "loans"))


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed default rate by start year and risk category."""
    return backtest.default_rates(
        load_scored_book(spark, data_dir), read_table(spark, data_dir, "loan_outcomes")
    )


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the risk score and each individual factor separate defaults from non-defaults."""
    return backtest.discrimination_metrics(
        load_scored_book(spark, data_dir), read_table(spark, data_dir, "loan_outcomes")
    )


def cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, amount and default rate of loans approved at each candidate score cutoff."""
    return backtest.cutoff_tradeoff(
        load_scored_book(spark, data_dir), read_table(spark, data_dir, "loan_outcomes")
    )


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative default curves for each quarterly vintage, aligned by loan age."""
    return backtest.vintage_curves(
        read_table(spark, data_dir, "loans"),
        read_table(spark, data_dir, "loan_outcomes"),
    )


def expected_credit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each active loan's exposure and its 12-month and lifetime default probability and expected loss."""
    loans = read_table(spark, data_dir, "loans")
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return publish_provisions(
        loans, outcomes, REPORTING_DATE, new_scratch_path(spark)
    ).loans


def portfolio_loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual losses on active loans at the 90%, 99% and 99.9% quantiles, by risk category and overall."""
    loans = read_table(spark, data_dir, "loans")
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return loss_distribution(
        provisions.expected_losses(
            provisions.build_loan_snapshot(loans, outcomes, REPORTING_DATE)
        )
    )
