"""Loan record schema: column names, data types and documented formats."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOAN_SCHEMA = StructType(
    [
        StructField("loan_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("loan_amount", DoubleType()),
        StructField("interest_rate", DoubleType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("payment_frequency", StringType()),
        StructField("loan_purpose", StringType()),
        StructField("credit_score", DoubleType()),
        StructField("debt_to_income_ratio", DoubleType()),
        StructField("payment_history_score", DoubleType()),
    ]
)
LOAN_COLUMNS = tuple(LOAN_SCHEMA.names)
NUMBER_COLUMNS = tuple(
    field.name for field in LOAN_SCHEMA if field.dataType == DoubleType()
)
DATE_COLUMNS = tuple(
    field.name for field in LOAN_SCHEMA if field.dataType == DateType()
)

# Sentinel values that source systems use for unknown dates.
EARLY_PLACEHOLDER = date(1970, 1, 1)
LATE_PLACEHOLDER = date(2099, 12, 31)

# A change event contains the full updated loan row; a delete contains only the loan ID.
CHANGE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("change_type", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *LOAN_SCHEMA.fields,
    ]
)

# Risk category labels, ordered from lowest to highest risk.
LOW_RISK, MEDIUM_RISK, HIGH_RISK = RISK_CATEGORIES = (
    "Low Risk",
    "Medium Risk",
    "High Risk",
)

# Documented values of the two categorical columns.
PAYMENT_FREQUENCIES = ("MONTHLY", "WEEKLY", "BIWEEKLY")
LOAN_PURPOSES = (
    "DEBT_CONSOLIDATION",
    "HOME_IMPROVEMENT",
    "MAJOR_PURCHASE",
    "BUSINESS",
    "EDUCATION",
)
LABELS = {"payment_frequency": PAYMENT_FREQUENCIES, "loan_purpose": LOAN_PURPOSES}


class IdFormat(NamedTuple):
    """ID format: a prefix followed by a number zero-padded to at least ``digits`` digits."""

    prefix: str
    digits: int


ID_FORMATS = {"loan_id": IdFormat("LOAN", 8), "customer_id": IdFormat("CUST", 6)}

# Documented number of decimal places for each numeric column.
DECIMALS = {
    "loan_amount": 2,
    "interest_rate": 2,
    "credit_score": 0,
    "debt_to_income_ratio": 3,
    "payment_history_score": 0,
}

# Documented valid ranges (inclusive). The loan amount only has to be positive.
RANGES = {
    "interest_rate": (1.0, 15.0),
    "credit_score": (300.0, 850.0),
    "debt_to_income_ratio": (0.0, 1.0),
    "payment_history_score": (0.0, 100.0),
}
