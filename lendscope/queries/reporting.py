"""Reporting queries over the scored loan book by risk category, purpose, month and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import (
    cash_flow,
    correlation,
    customers,
    dashboard,
    portfolio,
    sampling,
    sketches,
)
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.queries.inputs import load_scored_book
from lendscope.rules import DEFAULT_RULES
from lendscope.sources.tables import read_table


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per risk category."""
    return dashboard.risk_distribution(load_scored_book(spark, data_dir))


def amount_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean loan amount with risk categories as rows and the documented loan purposes as columns."""
    return dashboard.amount_pivot(load_scored_book(spark, data_dir))


def amount_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean loan amount for each risk category and observed loan purpose."""
    return dashboard.amount_heatmap(load_scored_book(spark, data_dir))


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total loan amount, mean risk score and mean duration by start month."""
    return dashboard.monthly_metrics(load_scored_book(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among amount, rate, credit score, debt-to-income ratio, risk score and duration."""
    return correlation.correlations(load_scored_book(spark, data_dir))


def rank_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations, which are robust to outliers, for the same columns as ``correlation_matrix``."""
    return correlation.rank_correlations(load_scored_book(spark, data_dir))


def portfolio_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics by risk category, purpose, payment frequency and start year, with all subtotals."""
    return portfolio.portfolio_cube(load_scored_book(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly origination series with running total, moving average and year-over-year growth."""
    return portfolio.monthly_trend(
        nullify_non_finite(read_table(spark, data_dir, "loans"))
    )


def active_book_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active loans and the amount about to mature at each month end."""
    return portfolio.active_book(load_scored_book(spark, data_dir))


def scheduled_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal and interest due each month."""
    return cash_flow.scheduled_cash_flow(read_table(spark, data_dir, "loans"))


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan exposure and risk by customer."""
    return customers.customer_exposure(load_scored_book(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of loan exposure across customers."""
    return customers.customer_concentration(load_scored_book(spark, data_dir))


def open_loans_at_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the customer's other active loans as of each loan's start date."""
    return customers.open_loans_at_origination(read_table(spark, data_dir, "loans"))


def repeat_borrower_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk category transitions for repeat borrowers."""
    return customers.borrower_transitions(load_scored_book(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the numeric fields and risk score, by risk category and overall."""
    return sketches.approximate_quantiles(
        load_scored_book(spark, data_dir),
        [*DEFAULT_RULES.numerical_fields, "risk_score"],
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts by risk category."""
    return sketches.approximate_customers(load_scored_book(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely pooled or placeholder customer IDs: those appearing in at least 0.5% of rows."""
    return sketches.frequent_customers(read_table(spark, data_dir, "loans"))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% sample, stratified by risk category, for manual review."""
    return sampling.stratified_sample(load_scored_book(spark, data_dir))
