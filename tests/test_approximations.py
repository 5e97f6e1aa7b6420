"""Tests for sketches and sampling against exact results computed with pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope import score
from lendscope.operators.sampling import stratified_sample
from lendscope.operators.sketches import (
    approximate_customers,
    approximate_quantiles,
    frequent_customers,
)
from lendscope.schema import RISK_CATEGORIES
from lendscope.scratch import materialize
from lendscope.sources.synthetic import generate_synthetic_loans
from tests.awkward_tables import awkward_tables
from tests.support import create_df, loan


@pytest.fixture(scope="module")
def scored(spark) -> DataFrame:
    """Return enough scored loans to force the sketches to discard values."""
    return materialize(
        score(
            generate_synthetic_loans(spark, 120_000).unionByName(
                create_df(spark, awkward_tables()["loans"])
            )
        )
    )


@pytest.fixture(scope="module")
def book(scored) -> pd.DataFrame:
    return scored.toArrow().to_pandas(date_as_object=False)


def test_quantiles_are_column_values_within_rank_tolerance(scored, book):
    report = approximate_quantiles(
        scored, ["loan_amount", "credit_score", "risk_score"]
    ).collect()
    assert len(report) == 4 * 3 * 7
    for row in report:
        in_group = (book.risk_category == row.risk_category) | (
            row.risk_category == "ALL"
        )
        values = book[row.column_name][in_group].dropna().to_numpy()
        min_rank = (values < row.quantile_value).sum() + 1
        max_rank = (values <= row.quantile_value).sum()
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percent_point / 100
            <= max_rank + tolerance
        )


def test_all_null_column_has_no_quantiles(spark):
    report = approximate_quantiles(
        score(create_df(spark, [loan(credit_score=None)])),
        ["loan_amount", "risk_score"],
    )
    assert {(row.column_name, row.quantile_value) for row in report.collect()} == {
        ("loan_amount", 1000.0)
    }


def test_distinct_customer_estimates_are_accurate_and_ignore_duplicates_and_order(
    scored, book
):
    valid_loans = book.dropna(subset=["customer_id", "start_date"])
    valid_loans = valid_loans[["customer_id", "risk_category"]].assign(
        month=valid_loans.start_date.dt.strftime("%Y-%m")
    )
    report = sorted(approximate_customers(scored).collect())
    assert len(report) == valid_loans.groupby(["month", "risk_category"]).ngroups

    by_category = dict(list(valid_loans.groupby("risk_category")))
    for row in report:
        group = by_category[row.risk_category]
        monthly_loans = group[group.month == row.start_month]
        cumulative_loans = group[group.month <= row.start_month]
        assert row.n_rows == len(monthly_loans)
        assert row.n_customers == pytest.approx(
            monthly_loans.customer_id.nunique(), rel=0.03
        )
        assert row.n_customers_to_date == pytest.approx(
            cumulative_loans.customer_id.nunique(), rel=0.03
        )

    duplicated_input_report = sorted(
        approximate_customers(scored.union(scored).repartition(5)).collect()
    )
    assert [row[3:] for row in duplicated_input_report] == [row[3:] for row in report]


def test_frequent_customers_finds_heavy_hitters_in_high_cardinality_data(spark):
    row_id = F.col("id")
    customer_id = (
        F.when(row_id % 200 == 0, "")
        .when(row_id % 201 == 1, "almost")
        .when(row_id > 90_000, "late")
    )
    loans_df = spark.range(100_000).select(
        customer_id.otherwise(row_id.cast("string")).alias("customer_id")
    )
    assert sorted(map(tuple, frequent_customers(loans_df).collect())) == [
        ("", 500, 100_000),
        ("late", 9_900, 100_000),
    ]


def test_stratified_sample_has_exact_sizes_is_uniform_and_ignores_duplicates_and_order(
    scored, book
):
    max_risk_level = (
        book.risk_category.map(RISK_CATEGORIES.index).groupby(book.loan_id).max()
    )
    sample = stratified_sample(scored).toArrow().to_pandas()
    assert sample.loan_id.is_unique
    for risk_level, category in enumerate(RISK_CATEGORIES):
        stratum = max_risk_level.index[max_risk_level == risk_level]
        stratum_sample = sample[sample.risk_category == category]
        assert len(stratum_sample) == math.ceil(len(stratum) / 100)
        assert set(stratum_sample.stratum_size) == {len(stratum)}
        assert stratum_sample.sample_weight.sum() == pytest.approx(len(stratum))
        sample_cdf = np.cumsum(stratum.isin(stratum_sample.loan_id)) / len(
            stratum_sample
        )
        assert sample_cdf[-1] == 1
        assert (
            np.abs(sample_cdf - np.linspace(0, 1, len(stratum))).max()
            < 2 / len(stratum_sample) ** 0.5
        )

    duplicated_input_sample = stratified_sample(scored.union(scored).repartition(5))
    assert {row.loan_id for row in duplicated_input_sample.collect()} == set(
        sample.loan_id
    )
    assert {row.loan_id for row in stratified_sample(scored, seed=1).collect()} != set(
        sample.loan_id
    )
