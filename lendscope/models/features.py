"""Build model features from raw loan rows. Values outside their documented range are treated as missing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.values import in_domain
from lendscope.schema import EARLY_PLACEHOLDER, LABELS, LATE_PLACEHOLDER

LOAN_FEATURES = (
    "credit_score",
    "debt_to_income_ratio",
    "payment_history_score",
    "loan_amount",
    "interest_rate",
    "loan_duration_days",
    "payment_frequency",
    "loan_purpose",
)

# Fill values for missing data. A missing-value indicator per feature lets a model learn how those loans differ.
_IMPUTATION_VALUES = {
    "credit_score": 700.0,
    "debt_to_income_ratio": 0.4,
    "payment_history_score": 85.0,
    "loan_amount": 8_000.0,
    "interest_rate": 5.0,
    "loan_duration_days": 365.0,
    "start_year": 2023.0,
}
_LONG_TAILED_FEATURES = ("loan_amount", "loan_duration_days")


def all_in_domain(names: Iterable[str]) -> Column:
    """Check that all named columns hold a value within their documented range."""
    return reduce(and_, map(in_domain, names))


def valid_or_null(name: str) -> Column:
    """Return a loan column, ``loan_duration_days`` or the fractional ``start_year``, with invalid values as null."""
    start = F.col("start_date")
    end = F.col("end_date")
    if name == "loan_duration_days":
        return F.when(
            (start > EARLY_PLACEHOLDER) & (start < end) & (end < LATE_PLACEHOLDER),
            F.datediff(end, start),
        )
    if name == "start_year":
        return F.when(
            (start > EARLY_PLACEHOLDER) & (start < LATE_PLACEHOLDER),
            F.unix_date(start) / 365.25 + 1970,
        )
    return F.when(in_domain(name), F.col(name))


def with_features(loans: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector for linear models, imputing missing values so that every row gets one."""
    numeric_names = [name for name in names if name not in LABELS]
    features = []
    for name in numeric_names:
        value = F.col(f"_plausible_{name}")
        imputed = F.coalesce(value, F.lit(_IMPUTATION_VALUES[name]))
        features += [
            F.log(imputed) if name in _LONG_TAILED_FEATURES else imputed,
            _indicator(F.isnull(value)),
        ]
    for name in filter(LABELS.get, names):
        # Drop the first category as the reference level. Encoding it too would double the passes needed to fit.
        features += [
            _indicator(F.isnull(valid_or_null(name))),
            *(_indicator(F.col(name) == label) for label in LABELS[name][1:]),
        ]
    validated = loans.withColumns(
        {f"_plausible_{name}": valid_or_null(name) for name in numeric_names}
    )
    return validated.select(
        *loans.columns, array_to_vector(F.array(features)).alias("features")
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)
