"""Compute the risk score, risk category and duration of each loan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType

from lendscope.functions.risk import risk_category, weighted_sum
from lendscope.operators.cleaning import cast_column_or_null, nullify_non_finite
from lendscope.rules import DEFAULT_RULES, Rules

SCORE_COLUMNS = ("risk_score", "risk_category", "loan_duration_days")


def weighted_column_name(name: str) -> str:
    """Return the column name for a factor's weighted value."""
    return f"{name}_weighted"


def score(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ``<factor>_weighted`` column per weighted field, and the ``SCORE_COLUMNS``.

    NaN and infinities become null; the input columns are otherwise unchanged. Dates and factors
    may be strings. The transformation is stateless, so it also supports streaming DataFrames.

    Raises:
        ValueError: If no weights are configured or a weighted column is missing.
    """
    loans = nullify_non_finite(loans)
    factors = get_score_inputs(loans, rules)
    score_exprs = {
        weighted_column_name(name): weighted_sum(
            [entry for entry in rules.risk_weights if entry[0] == name], factors
        )
        for name in factors
    }
    score_exprs["risk_score"] = weighted_sum(rules.risk_weights, factors)
    start, end = (
        cast_column_or_null(loans, name, DateType())
        for name in ("start_date", "end_date")
    )
    return loans.withColumns(score_exprs).withColumns(
        {
            "risk_category": risk_category(F.col("risk_score"), rules),
            "loan_duration_days": F.datediff(end, start),
        }
    )


def get_score_inputs(loans: DataFrame, rules: Rules) -> dict[str, Column]:
    """Return the weighted fields cast to double, keyed by column name.

    Raises:
        ValueError: If no weights are configured or a weighted column is missing.
    """
    if not rules.risk_weights:
        raise ValueError("Cannot score loans without risk weights")
    missing_columns = [
        name for name in rules.weighted_fields if name not in loans.columns
    ]
    if missing_columns:
        raise ValueError(
            f"Cannot score loans without the weighted column(s) {', '.join(missing_columns)}"
        )
    return {
        name: cast_column_or_null(loans, name, DoubleType())
        for name in rules.weighted_fields
    }
