from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime

import pytest

from lendscope import DEFAULT_RULES, Rules, score, summarize
from lendscope.operators.rescoring import standardized_scores, load_weight_sets
from lendscope.queries.processing import REDUCED_RULES
from lendscope.schema import LOAN_COLUMNS, LOAN_SCHEMA
from lendscope.session import create_small_dataframe
from tests.support import (
    create_df,
    loan,
    get_physical_plan,
    collect_records,
    create_three_loan_df,
)


def test_scores_loans_with_string_dates(spark):
    rows = score(create_three_loan_df(spark), REDUCED_RULES).collect()
    assert [row.risk_score for row in rows] == pytest.approx(
        [-279.91, -259.88, -319.94]
    )
    assert [row.credit_score_weighted for row in rows] == [-280.0, -260.0, -320.0]
    assert [row.risk_category for row in rows] == ["Low Risk"] * 3
    assert [row.loan_duration_days for row in rows] == [365, 365, 366]
    assert rows[0].start_date == "2023-01-01"


def test_appends_score_columns_in_weight_order(spark):
    weighted_columns = [f"{name}_weighted" for name, _ in DEFAULT_RULES.risk_weights]
    expected = [
        *LOAN_COLUMNS,
        *weighted_columns,
        "risk_score",
        "risk_category",
        "loan_duration_days",
    ]
    scored_df = score(create_df(spark, [loan()]))
    assert scored_df.columns == score(scored_df).columns == expected


def test_score_at_threshold_gets_lower_risk_category(spark):
    amounts = [30.0, math.nextafter(30, 31), 70.0, math.nextafter(70, 71)]
    loans_df = create_df(spark, [loan(loan_amount=amount) for amount in amounts])
    scored_df = score(loans_df, Rules(risk_weights={"loan_amount": 1}))
    assert [row.risk_category for row in scored_df.collect()] == [
        "Low Risk",
        "Medium Risk",
        "Medium Risk",
        "High Risk",
    ]


@pytest.mark.parametrize("gap", [None, math.nan, math.inf, -math.inf])
def test_null_or_non_finite_factor_yields_null_score_and_high_risk(spark, gap):
    row = score(create_df(spark, [loan(credit_score=gap)])).first()
    assert (row.credit_score, row.risk_score, row.risk_category) == (
        None,
        None,
        "High Risk",
    )
    assert row.loan_amount_weighted == 100.0


def test_unscored_category_is_configurable(spark):
    rules = Rules(unscored_category="Unscored")
    summary = summarize(
        score(create_df(spark, [loan(), loan(credit_score=None)]), rules), rules
    ).first()
    assert summary.risk_distribution == {
        "Low Risk": 1,
        "Medium Risk": 0,
        "High Risk": 0,
        "Unscored": 1,
    }


def test_casts_string_factors_and_treats_unparseable_values_as_null(spark):
    df = create_small_dataframe(spark, [(" 12.5",), ("n/a",)], "`rate.now` string")
    rows = score(df, Rules(risk_weights=[("rate.now", 2), ("rate.now", 1)])).collect()
    assert [tuple(row) for row in rows] == [
        (" 12.5", 37.5, 37.5, "Medium Risk", None),
        ("n/a", None, None, "High Risk", None),
    ]


def test_missing_weighted_column_raises_with_column_name(spark):
    with pytest.raises(ValueError, match="payment_history_score"):
        score(create_three_loan_df(spark))


def test_scoring_avoids_shuffle_and_prunes_unused_columns(spark, data_root):
    loans_df = spark.read.parquet(str(data_root / "sf0.001/loans.parquet"))
    plan = get_physical_plan(score(loans_df).select("loan_duration_days"))
    assert "Exchange" not in plan
    assert "struct<start_date:date,end_date:date>" in plan


def test_summary(spark):
    summary = summarize(score(create_three_loan_df(spark), REDUCED_RULES)).first()
    assert (summary.total_loans, summary.total_loan_value) == (3, 45_000.0)
    assert summary.avg_loan_duration == pytest.approx(1096 / 3)
    assert summary.risk_distribution == {
        "Low Risk": 3,
        "Medium Risk": 0,
        "High Risk": 0,
    }
    assert datetime.strptime(summary.timestamp, "%Y-%m-%d %H:%M:%S")


def test_standardized_score_is_scale_invariant(spark):
    def compute_scores(scale: float) -> list[float]:
        loans_df = create_df(
            spark,
            [
                loan(n, loan_amount=n * n * scale, credit_score=600.0 + n)
                for n in range(9)
            ],
        )
        return [
            row["standardized_score"]
            for row in collect_records(standardized_scores(loans_df))
        ]

    assert compute_scores(1.0) == pytest.approx(compute_scores(1000.0))


def test_invalid_weight_set_is_skipped_and_logged_with_column_name(spark, caplog):
    rules_df = create_small_dataframe(
        spark,
        [
            (2, "good", "risk_weights", "loan_amount", 0.5),
            (1, "good", "risk_weights", "credit_score", -1.0),
            (3, "bad", "risk_weights", "loan_amount", 0.5),
            (4, "bad", "risk_weights", "annual_income", 1.0),
        ],
        "rule_id bigint, rule_set string, rule_kind string, column_name string, weight double",
    )
    expected = replace(
        DEFAULT_RULES, risk_weights=[("credit_score", -1.0), ("loan_amount", 0.5)]
    )
    assert load_weight_sets(rules_df, LOAN_SCHEMA) == {"good": expected}
    assert "rule set bad: annual_income" in caplog.text
