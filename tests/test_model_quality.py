"""Tests for the predictive performance of the built-in models on the lender's own tables."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from lendscope import load_rules, score
from lendscope.plans.training import publish_fitted_rules
from lendscope.queries import modelling
from lendscope.sources.tables import read_table
from tests.support import compute_roc_auc, create_df, loan, create_outcomes_df


@pytest.fixture(scope="module")
def data_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def book(data_dir) -> pd.DataFrame:
    loans_pdf = pd.read_parquet(data_dir / "loans.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    loans_pdf = loans_pdf.dropna(subset="loan_id").drop_duplicates(
        "loan_id", keep=False
    )
    return loans_pdf.merge(
        pd.read_parquet(data_dir / "loan_outcomes.parquet"), how="left"
    ).set_index("loan_id")


def join_results_with_loans(book: pd.DataFrame, result_df) -> pd.DataFrame:
    return result_df.toArrow().to_pandas().set_index("loan_id").join(book)


@pytest.mark.parametrize(
    "query", [modelling.predict_default_probability, modelling.scorecard_reason_codes]
)
def test_default_probabilities_outperform_credit_score_and_match_default_rate(
    spark, data_dir, book, query
):
    pdf = join_results_with_loans(book, query(spark, str(data_dir))).dropna(
        subset=["defaulted", "credit_score"]
    )
    defaulted = pdf.defaulted.astype(bool)
    assert compute_roc_auc(pdf.default_probability, defaulted) > compute_roc_auc(
        -pdf.credit_score, defaulted
    )
    assert pdf.default_probability.mean() == pytest.approx(defaulted.mean(), abs=0.02)


def test_credit_score_imputation_outperforms_linear_baseline(spark, data_dir, book):
    pdf = join_results_with_loans(
        book, modelling.predict_missing_credit_score(spark, str(data_dir))
    )
    holdout_pdf = pdf[pdf.is_held_out].dropna(subset="payment_history_score")
    train_pdf = book.drop(pdf.index).dropna(subset="payment_history_score")
    coeffs = np.polyfit(train_pdf.payment_history_score, train_pdf.credit_score, 1)
    baseline_mse = (
        (
            np.polyval(coeffs, holdout_pdf.payment_history_score)
            - holdout_pdf.credit_score
        )
        ** 2
    ).mean()
    assert (
        (holdout_pdf.predicted_score - holdout_pdf.credit_score) ** 2
    ).mean() < baseline_mse


def test_anomaly_scores_rank_out_of_range_records_highest(spark, data_dir):
    pdf = modelling.unusual_loan_detection(spark, str(data_dir)).toArrow().to_pandas()
    is_out_of_range = (
        (pdf.loan_amount <= 0)
        | (pdf.credit_score > 850)
        | (pdf.debt_to_income_ratio > 1)
    )
    assert compute_roc_auc(pdf.strangeness, is_out_of_range) > 0.95


def test_fitted_rules_tolerate_extreme_outlier_and_use_all_risk_categories(
    spark, data_dir, tmp_path
):
    outlier = loan(loan_id="ABSURD", loan_amount=1e15)
    path = str(tmp_path / "rules.json")
    loans = read_table(spark, str(data_dir), "loans").unionByName(
        create_df(spark, [outlier])
    )
    outcomes = read_table(spark, str(data_dir), "loan_outcomes").drop("observed_on")
    assert publish_fitted_rules(
        loans, outcomes.unionByName(create_outcomes_df(spark, [("ABSURD", True)])), path
    ).weights
    scored_pdf = (
        score(loans, load_rules(spark, path))
        .where("risk_score IS NOT NULL")
        .toArrow()
        .to_pandas()
    )
    category_shares = scored_pdf.risk_category.value_counts(normalize=True).to_dict()
    assert category_shares == pytest.approx(
        {"Low Risk": 0.5, "Medium Risk": 0.3, "High Risk": 0.2}, abs=0.01
    )
