from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lendscope import Rules, Validation, flag_records, validate
from lendscope.operators.quality import numeric_profile
from lendscope.operators.validation import split_incomplete
from lendscope.queries.processing import REDUCED_RULES
from lendscope.session import create_small_dataframe
from tests.support import create_df, loan, create_three_loan_df

SINGLE_COLUMN_RULES = Rules(required_fields=(), numerical_fields=["x"])


def count_outliers(
    spark, values: list[float | None], rules: Rules = SINGLE_COLUMN_RULES
) -> int:
    return validate(
        create_small_dataframe(spark, [(value,) for value in values], "x double"), rules
    ).outliers["x"]


def test_valid_table_passes_without_warning(spark, caplog):
    validation = validate(create_three_loan_df(spark), REDUCED_RULES)
    null_counts = {"loan_id": 0, "customer_id": 0, "loan_amount": 0}
    outlier_counts = {"loan_amount": 0, "interest_rate": 0}
    assert validation == Validation(3, null_counts, outlier_counts)
    assert validation.passed
    assert "failed" not in caplog.text


def test_untyped_null_column_fails_with_warning(spark, caplog):
    validation = validate(
        create_three_loan_df(spark).withColumn("loan_amount", F.lit(None)),
        REDUCED_RULES,
    )
    assert not validation.passed
    assert (
        validation.null_counts["loan_amount"],
        validation.outliers["loan_amount"],
    ) == (3, 0)
    assert "loan_amount has 3 null(s)" in caplog.text


def test_missing_column_fails_only_when_required(spark):
    missing_rate_validation = validate(
        create_three_loan_df(spark).drop("interest_rate"), REDUCED_RULES
    )
    assert missing_rate_validation.passed
    assert missing_rate_validation.outliers["interest_rate"] is None
    assert validate(
        create_three_loan_df(spark).drop("customer_id"), REDUCED_RULES
    ).failures == ["customer_id is absent"]


def test_empty_table_passes(spark):
    validation = validate(create_df(spark, []))
    assert (validation.total_records, validation.passed) == (0, True)


def test_nan_counts_as_null_but_empty_string_does_not(spark):
    validation = validate(
        create_df(spark, [loan(loan_amount=math.nan, customer_id="")])
    )
    assert validation.failures == ["loan_amount has 1 null(s)"]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0] * 10 + [1.0], 1),
        ([0.0] * 10 + [-1.0, None, math.nan, math.inf], 1),
        ([0.0] * 9 + [1.0], 0),
        ([0.7] * 1000, 0),
        ([5.0], 0),
    ],
)
def test_values_beyond_three_sample_stddevs_are_outliers(spark, values, expected):
    assert count_outliers(spark, values) == expected


def test_value_at_threshold_is_not_an_outlier(spark):
    assert (
        count_outliers(spark, [-1.0, 0.0, 1.0], Rules((), ["x"], outlier_sigmas=1)) == 0
    )
    assert (
        count_outliers(spark, [-1.0, 0.0, 1.0], Rules((), ["x"], outlier_sigmas=0.99))
        == 2
    )


def test_flagged_records_list_nulls_before_outliers(spark):
    loans_df = create_df(
        spark,
        [
            *map(loan, range(20)),
            loan(99, loan_amount=1e6, end_date=None, customer_id=None),
        ],
    )
    assert [(row.loan_id, row.reasons) for row in flag_records(loans_df).collect()] == [
        ("LOAN00000099", "null:customer_id,null:end_date,outlier:loan_amount")
    ]


def test_incomplete_row_preserves_unparseable_value(spark):
    df = create_small_dataframe(
        spark, [("2024-02-29",), ("2024-02-30",)], "start_date string"
    )
    complete_df, incomplete_df = split_incomplete(
        df, Rules(required_fields=["start_date"])
    )
    assert [tuple(row) for row in complete_df.collect()] == [("2024-02-29",)]
    assert [tuple(row) for row in incomplete_df.collect()] == [
        ("2024-02-30", "start_date")
    ]


def test_numeric_profile_uses_sample_stddev(spark):
    profile = numeric_profile(
        create_three_loan_df(spark), ["loan_amount", "interest_rate"]
    ).collect()
    assert [(row.mean_value, row.std_dev, row.upper_limit) for row in profile] == [
        (15000, 5000, 30000),
        (6, 1, 9),
    ]
