"""Batch job that consolidates all sources into the master loan table and publishes its reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendscope.functions.values import any_null
from lendscope.operators.mastering import Mastering
from lendscope.operators.scoring import SCORE_COLUMNS, score
from lendscope.operators.validation import Validation, validate
from lendscope.plans.publish import Reports, publish_reports
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.session import run_concurrently
from lendscope.sources.files import save_json, save_table


@dataclass(frozen=True)
class MasterBook:
    """A run's validation results and its output tables, read back from storage."""

    loans: DataFrame
    rejected: DataFrame
    accounts: DataFrame
    validation: Validation
    reports: Reports


def publish_master_book(
    changes: DataFrame,
    sources: Mapping[str, DataFrame],
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> MasterBook:
    """Build, score and validate the master loan table, overwriting any complete or partial previous output.

    Args:
        changes: The change feed, which takes precedence over all other sources.
        sources: Loan DataFrames by name, highest priority first. They may have missing columns or string dates.
        output_dir: Directory for ``loans.parquet``, ``rejected.parquet``, ``accounts.json``, ``validation.json``,
            ``summary.json`` and ``dashboard/``.
        rules: Validation and scoring rules. A validation failure only logs a warning.
    """
    spark = changes.sparkSession
    mastering = Mastering.of(changes, sources)
    current = mastering.loans()
    is_complete = ~any_null(rules.required_fields)
    scored = score(current, rules).select(
        *current.columns, *SCORE_COLUMNS, is_complete.alias("is_complete")
    )
    loans = save_table(scored, f"{output_dir}/loans.parquet")

    def publish_validation() -> Validation:
        result = validate(loans, rules)
        save_json(result.report(spark).coalesce(1), f"{output_dir}/validation.json")
        return result

    steps = {
        "rejected": lambda: save_table(
            mastering.rejected(), f"{output_dir}/rejected.parquet"
        ),
        "accounts": lambda: save_json(
            mastering.accounts(), f"{output_dir}/accounts.json"
        ),
        "validation": publish_validation,
        "reports": lambda: publish_reports(loans, output_dir, rules),
    }
    return MasterBook(loans, **run_concurrently(spark, steps))
