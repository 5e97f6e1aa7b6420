"""Validate any DataFrame against ``Rules``: null checks on required fields, outlier checks on numerical fields.

NaN, infinities and unparseable strings in a loan's numeric or date columns count as null. Validation
fails if a required field is missing or contains a null; outliers are only reported. Column names
are matched case-insensitively, and numerical fields stored as strings are cast to double.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NullType, NumericType, StringType

from lendscope.functions.values import any_of, quoted_col, concat_matching_names
from lendscope.operators.cleaning import cast_column_or_null, nullify_non_finite
from lendscope.operators.moments import compute_table_moments
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.schema import LOAN_COLUMNS, LOAN_SCHEMA
from lendscope.session import create_small_dataframe

logger = logging.getLogger(__name__)

REQUIRED = "required_fields"
NUMERICAL = "numerical_fields"


@dataclass(frozen=True)
class Validation:
    """Validation results. A count is None if its column is missing.

    ``unclosed_quotes`` counts CSV input lines that ended inside a quoted field. These do not fail validation.
    """

    total_records: int
    null_counts: dict[str, int | None]
    outliers: dict[str, int | None]
    unclosed_quotes: int = 0

    @property
    def failures(self) -> list[str]:
        """A short message for each required field that is missing or contains nulls."""
        return [
            f"{name} is absent" if count is None else f"{name} has {count} null(s)"
            for name, count in self.null_counts.items()
            if count != 0
        ]

    @property
    def passed(self) -> bool:
        """Whether every required field is present and has no nulls."""
        return not self.failures

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame: the record count, then one row per null count and outlier count."""
        checks = [("total_records", "*", self.total_records)]
        checks += [("null_count", *item) for item in self.null_counts.items()]
        checks += [("outliers", *item) for item in self.outliers.items()]
        checks += (
            [("unclosed_quotes", "*", self.unclosed_quotes)]
            if self.unclosed_quotes
            else []
        )
        schema = "check_name string, column_name string, n_rows bigint, validation_status boolean"
        return create_small_dataframe(
            spark, [(*check, self.passed) for check in checks], schema
        )

    def by_rule(self, spark: SparkSession) -> DataFrame:
        """Return one result row per rule, distinguishing missing columns from failed checks."""
        rows = [
            (kind, name, count is None, count, self.passed)
            for kind, counts in (
                (REQUIRED, self.null_counts),
                (NUMERICAL, self.outliers),
            )
            for name, count in counts.items()
        ]
        schema = "rule_kind string, column_name string, is_absent boolean, n_failed bigint, validation_status boolean"
        return create_small_dataframe(spark, rows, schema)


@dataclass(frozen=True)
class RowChecks:
    """Row-level failure conditions for ``table``, keyed by column. Missing numerical fields are omitted."""

    table: DataFrame
    nulls: dict[str, Column]
    outliers: dict[str, Column]


def build_row_checks(df: DataFrame, rules: Rules = DEFAULT_RULES) -> RowChecks:
    """Build the row-level checks. Any numerical fields are scanned once to compute outlier thresholds."""
    df = nullify_non_finite(df)
    values = {
        name: value
        for name in rules.numerical_fields
        if (value := _numeric_value(df, name)) is not None
    }
    aliases = [f"number_{index}" for index in range(len(values))]
    moments = compute_table_moments(df.select(*values.values()).toDF(*aliases), aliases)
    null_checks = {
        name: F.isnull(_required_value(df, name)) for name in rules.required_fields
    }
    sigmas = rules.outlier_sigmas
    outlier_checks = {
        name: moments[alias].is_outlier(values[name], sigmas)
        for name, alias in zip(values, aliases)
    }
    return RowChecks(df, null_checks, outlier_checks)


def validate(df: DataFrame, rules: Rules = DEFAULT_RULES) -> Validation:
    """Count records, nulls and outliers in two scans regardless of field count, and log a warning on failure."""
    validation = count_failures(df, rules)
    logger.info("Validated: %s", validation)
    if not validation.passed:
        logger.warning("Validation failed: %s", "; ".join(validation.failures))
    return validation


def count_failures(df: DataFrame, rules: Rules = DEFAULT_RULES) -> Validation:
    """Run the same checks as ``validate`` without logging."""
    checks = build_row_checks(df, rules)
    null_checks = {
        name: condition
        for name, condition in checks.nulls.items()
        if _resolve_column_name(df, name)
    }
    count_exprs = map(F.count_if, [*null_checks.values(), *checks.outliers.values()])
    [(total_records, *counts)] = checks.table.agg(F.count("*"), *count_exprs).collect()
    null_counts = dict(zip(null_checks, counts[: len(null_checks)], strict=True))
    outlier_counts = dict(zip(checks.outliers, counts[len(null_checks) :], strict=True))
    return Validation(
        total_records,
        null_counts={name: null_counts.get(name) for name in rules.required_fields},
        outliers={name: outlier_counts.get(name) for name in rules.numerical_fields},
    )


def validate_rule_sets(df: DataFrame, rule_entries: DataFrame) -> DataFrame:
    """Validate a DataFrame against multiple stored rule sets in a single validation run.

    Null and outlier counts are computed once per column, then joined to the (rule_id, rule_set, rule_kind,
    column_name) entries. ``validation_status`` applies to the entry's entire rule set.
    Stored column names must match exactly, and numerical rules only match columns with a numeric type.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    all_column_rules = replace(
        DEFAULT_RULES, required_fields=df.columns, numerical_fields=numeric_columns
    )
    counts = count_failures(df, all_column_rules).by_rule(df.sparkSession)
    rule_results = rule_entries.filter(
        F.col("rule_kind").isin(REQUIRED, NUMERICAL)
    ).join(
        F.broadcast(counts.select("rule_kind", "column_name", "n_failed")),
        ["rule_kind", "column_name"],
        "left",
    )
    rule_passed = (F.col("rule_kind") != REQUIRED) | F.col("n_failed").eqNullSafe(0)
    return rule_results.select(
        "rule_id",
        "rule_set",
        "rule_kind",
        "column_name",
        F.isnull("n_failed").alias("is_absent"),
        "n_failed",
        F.bool_and(rule_passed)
        .over(Window.partitionBy("rule_set"))
        .alias("validation_status"),
    )


def flag_records(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rows that fail a check, with all their ``reasons``, such as ``null:end_date,outlier:loan_amount``."""
    checks = build_row_checks(df, rules)
    reasons = {f"null:{name}": condition for name, condition in checks.nulls.items()}
    reasons |= {
        f"outlier:{name}": condition for name, condition in checks.outliers.items()
    }
    return checks.table.filter(any_of(reasons.values())).withColumn(
        "reasons", concat_matching_names(reasons)
    )


def split_incomplete(
    df: DataFrame, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (complete, rejected). Rejected rows list their missing required fields in ``reasons``."""
    checks = build_row_checks(df, replace(rules, numerical_fields=()))
    is_incomplete = any_of(checks.nulls.values())
    rejected = checks.table.filter(is_incomplete).withColumn(
        "reasons", concat_matching_names(checks.nulls)
    )
    return checks.table.filter(~is_incomplete), rejected


def _resolve_column_name(df: DataFrame, field: str) -> str | None:
    """Resolve a field to a column name by exact match, falling back to the first case-insensitive match."""
    if field in df.columns:
        return field
    return next((name for name in df.columns if name.lower() == field.lower()), None)


def _required_value(df: DataFrame, field: str) -> Column:
    name = _resolve_column_name(df, field)
    if name is None:
        return F.lit(None)
    return (
        cast_column_or_null(df, name, LOAN_SCHEMA[name].dataType)
        if name in LOAN_COLUMNS
        else quoted_col(name)
    )


def _numeric_value(df: DataFrame, field: str) -> Column | None:
    """Return the field cast to double, or None if the column is missing or has an unsupported type."""
    name = _resolve_column_name(df, field)
    if name is None or not isinstance(
        df.schema[name].dataType, NumericType | StringType | NullType
    ):
        return None
    return cast_column_or_null(df, name, DoubleType())
