"""Test expected losses against hand calculations and the loss distribution against a loan-level simulation."""

from __future__ import annotations

import math
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from lendscope.models.portfolio_loss import loss_distribution
from lendscope.plans.provisioning import publish_provisions
from lendscope.session import create_small_dataframe
from tests.support import OUTCOMES_SCHEMA, create_df, loan

DAY = date(2023, 6, 30)


def test_provisions_use_category_default_rate(spark, tmp_path, caplog):
    def make_loan(
        number: int, start_offset: int, end_offset: int, **overrides: float
    ) -> dict:
        return loan(
            number,
            start_date=DAY + timedelta(start_offset),
            end_date=DAY + timedelta(end_offset),
            **overrides,
        )

    loans = [
        make_loan(1, -500, 500),
        make_loan(1, -500, 500),
        make_loan(2, -100, 100),
        make_loan(3, -900, 0),
        make_loan(4, 1, 9),
    ]
    loans += [
        make_loan(5, -10, 10, loan_amount=9_000.0),
        make_loan(6, -10, 10, loan_amount=0.0),
        make_loan(7, -10, -10),
    ]
    outcomes = [
        (1, -100, False),
        (2, 0, True),
        (3, -400, True),
        (5, 1, True),
        (6, 0, True),
    ]
    outcome_rows = [
        (loan(number)["loan_id"], DAY + timedelta(offset), defaulted)
        for number, offset, defaulted in outcomes
    ]
    input_dfs = create_df(spark, loans), create_small_dataframe(
        spark, outcome_rows, OUTCOMES_SCHEMA
    )
    result = publish_provisions(*input_dfs, DAY, str(tmp_path), loss_given_default=0.5)

    one_year_pd, lifetime_pd = (1 - math.exp(-2 / 1_000 * days) for days in (365, 500))
    performing, defaulted, unobserved = (
        row[3:] for row in sorted(result.loans.collect())
    )
    assert performing == pytest.approx(
        (500, False, one_year_pd, lifetime_pd, 250 * one_year_pd, 250 * lifetime_pd)
    )
    assert defaulted == (500, True, 1, 1, 250, 250)
    assert unobserved == (4_500, False, None, None, None, None)
    assert (result.n_unusable, result.n_without_probability) == (
        2,
        1,
    ) and "2 loan(s) are unusable" in caplog.text
    assert dict(result.totals.select("risk_category", "exposure").collect()) == {
        "Low Risk": 1_000,
        "High Risk": 4_500,
    }


@pytest.fixture(scope="module")
def provisions() -> pd.DataFrame:
    """Build a diversified portfolio with a pooled customer, many equal low-risk loans and a single-loan category."""
    rng = np.random.default_rng(0)
    diversified = pd.DataFrame(
        {"risk_category": "spread", "exposure": rng.lognormal(8, 1, 900)}
    )
    diversified["default_probability"] = rng.choice([0.001, 0.02, 0.05, 0.2], 900)
    diversified["customer_id"] = (
        ["pooled"] * 100 + [None] * 100 + [f"C{n}" for n in rng.integers(500, size=700)]
    )
    low_risk = diversified[100:200].assign(
        risk_category="safe", exposure=100.0, default_probability=0.001
    )
    single_loan = diversified[:1].assign(
        risk_category="single", exposure=1e4, default_probability=0.03
    )
    portfolio = pd.concat(
        [diversified, *[low_risk] * 5, single_loan], ignore_index=True
    )
    expected_loss = 0.45 * portfolio.exposure * portfolio.default_probability
    return portfolio.assign(
        loan_id=portfolio.index.astype(str),
        in_default=False,
        expected_loss=expected_loss,
    )


def simulate_annual_losses(
    provisions: pd.DataFrame, n_years: int = 200_000
) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    systematic_factor = 0.15**0.5 * rng.standard_normal(n_years, np.float32)
    losses = {
        category: np.zeros(n_years) for category in provisions.risk_category.unique()
    }
    for _, loans in provisions.groupby(
        provisions.customer_id.fillna(provisions.loan_id)
    ):
        asset_value = systematic_factor + 0.85**0.5 * rng.standard_normal(
            n_years, np.float32
        )
        for row in loans.itertuples():
            losses[row.risk_category][
                asset_value < NormalDist().inv_cdf(row.default_probability)
            ] += (0.45 * row.exposure)
    return {
        category: np.sort(samples)[::-1]
        for category, samples in (losses | {"ALL": sum(losses.values())}).items()
    }


def test_tail_losses_match_loan_level_simulation_regardless_of_row_order(
    spark, provisions
):
    excluded = pd.concat(
        [
            provisions[:5].assign(in_default=True),
            provisions[5:9].assign(default_probability=np.nan),
        ]
    )
    provisions_df = spark.createDataFrame(pd.concat([provisions, excluded])).replace(
        np.nan, None
    )
    report = sorted(loss_distribution(provisions_df).collect())
    losses_desc = simulate_annual_losses(provisions)
    assert len(report) == 12
    for (
        category,
        return_period,
        n_loans,
        expected_loss,
        value_at_risk,
        shortfall,
    ) in report:
        category_loans = (
            provisions
            if category == "ALL"
            else provisions[provisions.risk_category == category]
        )
        assert (n_loans, expected_loss) == (
            len(category_loans),
            pytest.approx(category_loans.expected_loss.sum()),
        )
        wide_tail, narrow_tail = (
            losses_desc[category][: int(200_000 / return_period / factor)]
            for factor in (0.8, 1.25)
        )
        assert 0.97 * wide_tail[-1] <= value_at_risk <= 1.03 * narrow_tail[-1]
        assert (
            max(0.97 * wide_tail.mean(), value_at_risk)
            <= shortfall
            <= 1.03 * narrow_tail.mean()
        )
    for row, repartitioned_row in zip(
        report,
        sorted(loss_distribution(provisions_df.repartition(5)).collect()),
        strict=True,
    ):
        assert row[1:] == pytest.approx(repartitioned_row[1:], rel=1e-9)
