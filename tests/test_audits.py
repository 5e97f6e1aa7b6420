"""Tests for the audit and backtest reports, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from lendscope.operators.backtest import cutoff_tradeoff, vintage_curves
from lendscope.operators.changes import migration_matrix
from lendscope.operators.deliveries import find_duplicate_files
from lendscope.operators.integrity import find_feed_violations, find_outcome_violations
from lendscope.operators.score_analysis import riskiest_by_month
from lendscope.session import create_small_dataframe
from tests.support import (
    OUTCOMES_SCHEMA,
    change,
    create_changes_df,
    create_df,
    create_lines_df,
    loan,
    create_outcomes_df,
    parse_utc,
)


def loan_id(number: int) -> str:
    return loan(number)["loan_id"]


def test_changes_with_equal_timestamps_are_ordered_by_update_id(spark):
    noon = "2025-01-01 12:00"
    changes = [
        *(change(1, "delete", noon, 1), change(2, "update", noon, 1)),
        *(change(3, "update", noon, 2), change(4, "delete", noon, 2)),
        *(change(5, "update", noon, 11), change(6, "insert", noon, 11)),
        *(
            change(7, "insert", noon, 12),
            change(7, "insert", noon, 12),
            change(8, "update", noon, 12),
        ),
        change(9, "insert", noon, 3),
        change(10, "update", noon, 13, received_at=parse_utc("2025-01-01 11:59")),
    ]
    assert dict(
        find_feed_violations(
            create_df(spark, map(loan, range(1, 5))), create_changes_df(spark, changes)
        ).collect()
    ) == {
        loan_id(1): "changed_after_delete",
        loan_id(3): "inserted_again",
        loan_id(11): "changed_before_insert",
        loan_id(13): "never_inserted,received_before_made",
    }


def test_outcomes_without_exactly_one_prior_loan_are_violations(spark):
    before_start = date(2022, 1, 1)
    after_start = date(2024, 1, 1)
    outcomes = [
        (loan_id(number), day, True)
        for number, day in enumerate(
            [after_start, before_start, after_start, loan()["start_date"]], 1
        )
    ]
    violations_df = find_outcome_violations(
        create_df(spark, map(loan, [1, 2, 2, 4])),
        create_small_dataframe(spark, outcomes, OUTCOMES_SCHEMA),
    )
    assert dict(violations_df.select("loan_id", "faults").collect()) == {
        loan_id(2): "several_loan_rows,observed_before_start",
        loan_id(3): "unknown_loan",
    }


def test_duplicate_file_detection_ignores_blank_lines(spark):
    lines_by_file = {
        "a": ["id", "1", "2", "2"],
        "b: with blank lines": ["id", "", "1", "2", "  ", "2", ""],
        "c: reordered": ["id", "2", "1", "2"],
        "d: another pair": ["id", "1", "3", "3"],
        "e: another header": ["1", "id", "2", "2"],
        "f: only a header": ["id", ""],
        "g: only a header": ["id", ""],
    }
    lines_df = create_lines_df(spark, lines_by_file)
    assert sorted(find_duplicate_files(lines_df).collect()) == [
        ("b: with blank lines", "a", 4),
        ("c: reordered", "a", 4),
    ]


def test_vintage_curves_deduplicate_loans_and_group_unknown_start_dates_separately(
    spark,
):
    placeholder = {"start_date": date(1970, 1, 1)}
    loans = [
        *map(loan, [1, 1, 1, 2, 3, 4, 7, 8]),
        loan(4, **placeholder),
        loan(5, **placeholder),
    ]
    loans.append(loan(6, start_date=None))
    february = date(2023, 2, 1)
    april = date(2023, 4, 30)
    outcomes = [
        (february, True),
        (february, False),
        (april, True),
        (april, False),
        (april, True),
        (april, False),
    ]
    outcomes += [(date(2023, 1, 1), True), (april, None)]
    outcomes_df = create_small_dataframe(
        spark,
        [(loan_id(number), *row) for number, row in enumerate(outcomes, 1)],
        OUTCOMES_SCHEMA,
    )
    assert sorted(vintage_curves(create_df(spark, loans), outcomes_df).collect()) == [
        ("2023-Q1", 1, 4, 1, 1 - 3 / 4),
        ("2023-Q1", 3, 2, 1, 1 - 3 / 4 * 1 / 2),
        ("unknown", None, 2, 1, 1 / 2),
    ]


def test_migration_matrix_compares_highest_risk_row_with_latest_change(spark):
    high_risk = {"loan_amount": 9_000.0}
    loans_df = create_df(spark, [*map(loan, range(1, 6)), loan(5, **high_risk)])
    changes = [
        change(1, "update", "2025-01-02", 1, **high_risk),
        change(2, "update", "2025-01-01", 1),
        change(3, "delete", "2025-01-01", 2),
        change(4, "update", "2025-01-01", 5, loan_amount=3_500.0),
        change(5, "insert", "2025-01-01", 6),
    ]
    assert sorted(
        migration_matrix(loans_df, create_changes_df(spark, changes)).collect()
    ) == [
        ("High Risk", "Medium Risk", 1, 1.0),
        ("Low Risk", "High Risk", 1, 0.25),
        ("Low Risk", "Low Risk", 2, 0.5),
        ("Low Risk", "Not in book", 1, 0.25),
        ("Not in book", "Low Risk", 1, 1.0),
    ]


def test_cutoff_is_exact_within_bigint_range_and_raises_on_overflow(spark):
    def compute_cutoffs(*scores: float) -> list[tuple[int, int]]:
        scored_df = create_small_dataframe(
            spark,
            [("A", score) for score in scores],
            "loan_id string, risk_score double",
        )
        report = cutoff_tradeoff(
            scored_df.withColumn("loan_amount", scored_df.risk_score),
            create_outcomes_df(spark, []),
        )
        return sorted(report.select("cutoff", "n_loans").collect())

    assert compute_cutoffs(-(2.0**63), -11.0, 9.1e18, 9.2e18) == [
        (8 - 2**63, 1),
        (-10, 2),
        (91 * 10**17, 3),
        (92 * 10**17, 4),
    ]
    with pytest.raises(Exception, match="No bigint can hold"):
        compute_cutoffs(9.3e18)


def test_riskiest_by_month_deduplicates_loans_and_breaks_ties_by_loan_id(spark):
    start_date = date(2023, 1, 1)
    rows = [("top", start_date, 100.0 + n) for n in range(50)] + [
        (f"tied {n:03d}", start_date, 7.0) for n in range(200)
    ]
    scored_df = create_small_dataframe(
        spark,
        [*rows, ("low", start_date, 6.0)],
        "loan_id string, start_date date, risk_score double",
    )
    assert sorted(riskiest_by_month(scored_df, 3).drop("start_month").collect()) == [
        (1, "top", 149.0),
        (2, "tied 000", 7.0),
        (3, "tied 001", 7.0),
    ]
