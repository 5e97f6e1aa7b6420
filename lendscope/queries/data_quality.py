"""Data quality queries: validation, profiling, and duplicate and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import duplicates, integrity, outliers, quality, validation
from lendscope.rules import Rules
from lendscope.schema import NUMBER_COLUMNS
from lendscope.sources.tables import read_table

EVENT_RULES = Rules(
    required_fields=("event_id", "ts", "user_id", "event_type"),
    numerical_fields=("value",),
)


def validate_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loan book's row count, nulls per required field, outliers per numeric field and overall status."""
    return validation.validate(read_table(spark, data_dir, "loans")).report(spark)


def validate_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation report for the events table, a non-loan dataset."""
    return validation.validate(
        read_table(spark, data_dir, "events"), EVENT_RULES
    ).report(spark)


def validate_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the legacy extract against rules for the full loan schema and report missing columns."""
    rules = Rules(numerical_fields=NUMBER_COLUMNS)
    return validation.validate(
        read_table(spark, data_dir, "legacy_loans"), rules
    ).by_rule(spark)


def validate_by_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the loan book against each stored rule set."""
    config_rules = read_table(spark, data_dir, "config_rules")
    return validation.validate_rule_sets(
        read_table(spark, data_dir, "loans"), config_rules
    )


def flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans that fail any validation check, with all failure reasons."""
    return validation.flag_records(read_table(spark, data_dir, "loans"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column: missing values, range, mean, standard deviation and outlier bounds."""
    return quality.numeric_profile(read_table(spark, data_dir, "loans"))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that violate its documented format or range."""
    return quality.domain_violations(read_table(spark, data_dir, "loans"))


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which start months fail validation and the total amount of their flagged loans."""
    return quality.quality_by_month(read_table(spark, data_dir, "loans"))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the combinations of fields that are missing in the same row."""
    return quality.missing_value_patterns(read_table(spark, data_dir, "loans"))


def repeated_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan IDs, distinguishing exact duplicates from conflicting records."""
    return duplicates.repeated_loans(read_table(spark, data_dir, "loans"))


def suspected_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with the same customer and amount that start within a week of each other."""
    return duplicates.double_bookings(read_table(spark, data_dir, "loans"))


def outliers_within_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each loan purpose."""
    return outliers.find_outliers_by_group(
        read_table(spark, data_dir, "loans"), "loan_purpose"
    )


def robust_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds from the median and the median absolute deviation (MAD)."""
    return outliers.compute_robust_fences(read_table(spark, data_dir, "loans"))


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multivariate outliers across amount, interest rate, credit score and debt-to-income ratio."""
    return outliers.multivariate_outliers(read_table(spark, data_dir, "loans"))


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each column after iteratively removing outliers until none remain."""
    return outliers.trim_outliers(read_table(spark, data_dir, "loans"))


def feed_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans with invalid change sequences, such as an update after a delete or without an insert."""
    return integrity.find_feed_violations(
        read_table(spark, data_dir, "loans"),
        read_table(spark, data_dir, "loan_updates"),
    )


def outcome_label_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outcomes that match no loan, match multiple rows or were observed before the loan's start date."""
    return integrity.find_outcome_violations(
        read_table(spark, data_dir, "loans"),
        read_table(spark, data_dir, "loan_outcomes"),
    )
