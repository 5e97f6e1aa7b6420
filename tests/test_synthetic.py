from __future__ import annotations

import json
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from lendscope import generate_book
from lendscope.operators.cleaning import standardize
from lendscope.operators.quality import domain_violations
from lendscope.schema import LOAN_SCHEMA
from lendscope.sources.synthetic import generate_synthetic_loans
from tests.support import assert_same_records, collect_records

N = 100_000
TOLERANCE = 2 / N**0.5


@pytest.fixture(scope="module")
def book(spark) -> pd.DataFrame:
    loans_pdf = (
        generate_synthetic_loans(spark, N).toArrow().to_pandas(date_as_object=False)
    )
    return loans_pdf.assign(term=(loans_pdf.end_date - loans_pdf.start_date).dt.days)


def test_rows_depend_on_seed_but_not_on_partitioning(spark):
    rows = collect_records(generate_synthetic_loans(spark, 200, partitions=1))
    assert rows == collect_records(generate_synthetic_loans(spark, 200, partitions=7))
    assert not any(
        a == b
        for a, b in zip(
            rows,
            collect_records(generate_synthetic_loans(spark, 200, seed=43)),
            strict=True,
        )
    )


def test_loans_match_documented_schema_and_formats(spark):
    loans_df = generate_synthetic_loans(spark, 5_000)
    assert loans_df.schema.simpleString() == LOAN_SCHEMA.simpleString()
    assert {row.n_violations for row in domain_violations(loans_df).collect()} == {0}
    assert collect_records(standardize(loans_df)) == collect_records(loans_df)


@pytest.mark.parametrize(
    ("column", "law", "unit", "low", "high"),
    [
        ("interest_rate", NormalDist(5, 2), 0.01, 1, 15),
        ("credit_score", NormalDist(700, 100), 1, 300, 850),
        ("debt_to_income_ratio", NormalDist(0.4, 0.2), 0.001, 0, 1),
        ("payment_history_score", NormalDist(85, 15), 1, 0, 100),
    ],
)
def test_numeric_columns_follow_clipped_normal_distributions(
    book, column, law, unit, low, high
):
    values = book[column].dropna()
    for threshold in np.arange(low + unit / 2, high, unit * 3):
        assert (values < threshold).mean() == pytest.approx(
            law.cdf(threshold), abs=TOLERANCE
        )


def test_amounts_are_lognormal_with_one_percent_scaled_by_five(book):
    log_amount_dist = NormalDist(9, 1)
    for threshold in np.arange(6, 14, 0.25):
        expected_cdf = 0.99 * log_amount_dist.cdf(
            threshold
        ) + 0.01 * log_amount_dist.cdf(threshold - np.log(5))
        tolerance = 4 * (expected_cdf * (1 - expected_cdf) / N) ** 0.5
        assert (np.log(book.loan_amount) < threshold).mean() == pytest.approx(
            expected_cdf, abs=tolerance
        )


@pytest.mark.parametrize(
    ("column", "shares"),
    [
        ("term", {180: 0.25, 365: 0.25, 730: 0.25, 1095: 0.25}),
        ("payment_frequency", {"MONTHLY": 0.7, "WEEKLY": 0.1, "BIWEEKLY": 0.2}),
        (
            "loan_purpose",
            {
                "DEBT_CONSOLIDATION": 0.4,
                "HOME_IMPROVEMENT": 0.2,
                "BUSINESS": 0.1,
                "EDUCATION": 0.1,
            },
        ),
    ],
)
def test_categorical_columns_match_expected_proportions(book, column, shares):
    assert book[column].value_counts(normalize=True)[
        list(shares)
    ].to_dict() == pytest.approx(shares, abs=TOLERANCE)


def test_start_dates_span_one_year_and_only_credit_score_has_nulls(book):
    assert (book.start_date.min().date(), book.start_date.max().date()) == (
        date(2023, 1, 1),
        date(2024, 1, 1),
    )
    assert book.start_date.nunique() == 366
    assert book.credit_score.isna().mean() == pytest.approx(0.02, abs=0.002)
    assert book.drop(columns="credit_score").notna().all(axis=None)


def test_columns_are_independent(book):
    ranks = book.drop(columns=["customer_id", "end_date"]).rank()
    assert (
        np.abs(ranks.corr().to_numpy() - np.eye(ranks.shape[1])).max() < 2 * TOLERANCE
    )


def test_generate_book_writes_loans_and_json_sample_of_first_rows(spark, tmp_path):
    written_df = generate_book(spark, str(tmp_path / "book.csv"), 20, seed=5)
    expected = collect_records(generate_synthetic_loans(spark, 20, seed=5))
    assert_same_records(collect_records(written_df), expected)
    [part_file] = (tmp_path / "book.csv.sample.json").glob("part-*")
    assert list(map(json.loads, part_file.read_text().splitlines())) == json.loads(
        json.dumps(expected[:3], default=str)
    )
    assert (expected[19]["loan_id"], expected[19]["customer_id"]) == (
        "LOAN00000019",
        "CUST000019",
    )
