"""Data quality reports that locate issues in a loan portfolio, beyond pass/fail validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import month_label, month_start
from lendscope.functions.money import total_amount
from lendscope.functions.values import (
    any_of,
    finite,
    in_domain,
    quoted_col,
    concat_matching_names,
)
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.moments import compute_table_moments
from lendscope.operators.shaping import aggregate_to_rows
from lendscope.operators.validation import build_row_checks
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.schema import LOAN_COLUMNS, NUMBER_COLUMNS


def numeric_profile(
    df: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS, sigmas: float = 3.0
) -> DataFrame:
    """Profile each column's missing values, range, mean, standard deviation, outlier limits and outlier counts."""
    profiles = []
    for name, moments in compute_table_moments(nullify_non_finite(df), columns).items():
        raw = quoted_col(name).cast("double")
        value = finite(raw)
        lower, upper = moments.limits(sigmas)
        has_variance = moments.std_dev > 0
        profiles.append(
            {
                "column_name": name,
                "n_null": F.count("*") - F.count(raw),
                "n_non_finite": F.count(raw) - F.count(value),
                "n_values": F.count(value),
                "min_value": F.min(value),
                "max_value": F.max(value),
                "mean_value": moments.mean,
                "std_dev": moments.std_dev,
                "lower_limit": lower,
                "upper_limit": upper,
                "n_below": F.count_if(has_variance & (value < lower)),
                "n_above": F.count_if(has_variance & (value > upper)),
            }
        )
    return aggregate_to_rows(df, profiles)


def domain_violations(loans_df: DataFrame) -> DataFrame:
    """Count the values that violate each column's documented format or range. Nulls are not checked."""
    checks = {name: in_domain(name) for name in LOAN_COLUMNS if name != "start_date"}
    counts = [
        {
            "column_name": name,
            "n_checked": F.count(is_valid),
            "n_violations": F.count_if(~is_valid),
        }
        for name, is_valid in checks.items()
    ]
    report_df = aggregate_to_rows(nullify_non_finite(loans_df), counts)
    return report_df.withColumn(
        "violation_share", F.try_divide("n_violations", "n_checked")
    )


def quality_by_month(loans_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report the count and loan amount of rows that fail a check, per start month. Outlier limits are portfolio-wide."""
    checks = build_row_checks(loans_df, rules)
    flags_df = checks.table.select(
        month_start("start_date").alias("start_month"),
        "loan_amount",
        any_of(checks.nulls.values()).alias("incomplete"),
        any_of(checks.outliers.values()).alias("outlying"),
    )
    is_flagged = F.col("incomplete") | F.col("outlying")
    monthly_df = flags_df.groupBy("start_month").agg(
        F.count("*").alias("n_rows"),
        F.count_if("incomplete").alias("n_incomplete"),
        F.count_if("outlying").alias("n_outlier_rows"),
        F.count_if(is_flagged).alias("n_flagged"),
        total_amount(where=is_flagged).alias("flagged_amount"),
        total_amount(where=~is_flagged).alias("clean_amount"),
    )
    return monthly_df.withColumns(
        {
            "start_month": F.coalesce(month_label("start_month"), F.lit("unknown")),
            "validation_status": F.col("n_incomplete") == 0,
        }
    )


def missing_value_patterns(
    loans_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows per combination of null columns, and flag the patterns that fail validation or prevent scoring."""
    flags_df = nullify_non_finite(loans_df).select(
        *(F.isnull(quoted_col(name)).alias(name) for name in loans_df.columns)
    )
    null_flags = {name: quoted_col(name) for name in loans_df.columns}
    patterns_df = flags_df.groupBy(*null_flags.values()).agg(
        F.count("*").alias("n_rows")
    )
    always_null = F.lit(True)
    return patterns_df.select(
        concat_matching_names(null_flags).alias("missing_columns"),
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias(
            "row_share"
        ),
        any_of(
            null_flags.get(name, always_null) for name in rules.required_fields
        ).alias("fails_validation"),
        any_of(
            null_flags.get(name, always_null) for name in rules.weighted_fields
        ).alias("unscorable"),
    )
