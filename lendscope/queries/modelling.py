"""Queries that train and apply models using the loan book and its outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models import (
    comparables,
    default_probability,
    regressions,
    scorecard,
    segments,
    strangeness,
    thresholds,
)
from lendscope.operators.duplicates import keep_most_complete, single_row_loans
from lendscope.plans.training import forecast_defaults, publish_fitted_rules
from lendscope.queries.inputs import load_scored_book
from lendscope.scratch import new_scratch_path, stage
from lendscope.sources.tables import read_table

# Loans starting on or after this date are scored; earlier loans are used for training.
TRAINING_CUTOFF_DATE = date(2024, 1, 1)


def natural_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose risk thresholds by splitting the scores into three bands at their natural breaks."""
    return thresholds.fit_natural_breaks(load_scored_book(spark, data_dir))


def learn_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit risk weights to observed defaults, save them as rules and return the coefficients."""
    loans = read_table(spark, data_dir, "loans")
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return publish_fitted_rules(
        loans, outcomes, f"{new_scratch_path(spark)}/rules.json"
    ).report(spark)


def predict_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict default probabilities for newer loans using a saved model trained on loans before the cutoff date."""
    loans = read_table(spark, data_dir, "loans")
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    predictions = forecast_defaults(
        loans,
        outcomes,
        TRAINING_CUTOFF_DATE,
        f"{new_scratch_path(spark)}/default_model",
    )
    return predictions.select("loan_id", "default_probability")


def calibrate_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a calibration table that maps risk scores to expected default rates."""
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return default_probability.calibration_table(
        load_scored_book(spark, data_dir), outcomes
    )


def predict_missing_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict credit scores for loans that lack one and for the holdout set (loan IDs ending in 0)."""
    loans = single_row_loans(read_table(spark, data_dir, "loans"))
    predictions = regressions.estimate_credit_scores(
        loans, held_out=F.col("loan_id").endswith("0")
    )
    return predictions.select("loan_id", "is_held_out", "predicted_score")


def interest_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress interest rate on credit score, debt-to-income ratio, amount and duration for each loan purpose."""
    return regressions.fit_pricing_by_purpose(load_scored_book(spark, data_dir))


def loan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster loans into five segments by amount and borrower credit quality."""
    return segments.segment_loans(
        single_row_loans(read_table(spark, data_dir, "loans"))
    )


def binned_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a points-based scorecard to observed defaults and return one row per feature bin."""
    loans = _load_deduplicated_loans(spark, data_dir)
    return scorecard.learn_scorecard(
        loans, read_table(spark, data_dir, "loan_outcomes")
    ).report(spark)


def scorecard_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's scorecard points, with reason codes for the features that lower them most."""
    loans = _load_deduplicated_loans(spark, data_dir)
    model = scorecard.learn_scorecard(
        loans, read_table(spark, data_dir, "loan_outcomes")
    )
    return model.apply(loans).select(
        "loan_id", "scorecard_points", "default_probability", "reasons"
    )


def unusual_loan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all loan records by an anomaly score combining numeric, date and categorical features."""
    return strangeness.rank_by_anomaly_score(read_table(spark, data_dir, "loans"))


def comparable_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors with known outcomes for each unlabeled loan, to support its review."""
    outcomes = read_table(spark, data_dir, "loan_outcomes")
    return comparables.find_comparables(
        keep_most_complete(read_table(spark, data_dir, "loans")), outcomes
    )


def _load_deduplicated_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        keep_most_complete(read_table(spark, data_dir, "loans")).drop("n_rows")
    )
