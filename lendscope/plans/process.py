"""Batch pipeline: load, validate, score, save and report."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.scoring import score
from lendscope.operators.validation import Validation, split_incomplete, validate
from lendscope.plans.publish import publish_reports
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.scratch import stage
from lendscope.session import run_concurrently, ensure_parallelism
from lendscope.sources.csv_files import CsvOptions, UnclosedQuoteCounter
from lendscope.sources.files import (
    CSV,
    PARQUET,
    load_table,
    save_json,
    save_table,
    resolve_table_format,
)
from lendscope.sources.paths import escape_glob, glob_paths, require_disjoint_paths

logger = logging.getLogger(__name__)


class Gate(Enum):
    """Policy for handling rows with missing required fields."""

    WARN = "warn"
    QUARANTINE = "quarantine"
    FAIL = "fail"


class ValidationError(Exception):
    """Raised when the input fails validation under ``Gate.FAIL``, before any output is written."""

    def __init__(self, validation: Validation) -> None:
        super().__init__("Validation failed: " + "; ".join(validation.failures))
        self.validation = validation


@dataclass(frozen=True)
class ProcessedBook:
    """A run's validation results and its output tables, read back from storage."""

    validation: Validation
    loans: DataFrame
    summary: DataFrame
    dashboard: dict[str, DataFrame]
    quarantine: DataFrame | None


def validate_input(
    spark: SparkSession,
    path: str,
    rules: Rules = DEFAULT_RULES,
    *,
    csv: CsvOptions | None = None,
) -> Validation:
    """Validate a CSV or Parquet input without processing it. Results match those reported by ``process_loans``."""
    quote_counter = UnclosedQuoteCounter(spark)
    df = load_table(spark, path, csv=csv, quotes=quote_counter)
    validation = validate(stage(df) if resolve_table_format(path) == CSV else df, rules)
    return replace(validation, unclosed_quotes=quote_counter.report(path))


def process_loans(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: Rules = DEFAULT_RULES,
    *,
    gate: Gate | str = Gate.WARN,
    report_folder: str | None = None,
    csv: CsvOptions | None = None,
) -> ProcessedBook:
    """Process a loan portfolio, overwriting any complete or partial previous output.

    Args:
        spark: The Spark session, which is left running.
        input_path: A CSV or Parquet file or directory. The format is inferred from the suffix.
        output_path: Destination for the scored loans. The format is inferred the same way.
        rules: Validation and scoring rules.
        gate: Whether incomplete rows only trigger a warning, are quarantined, or fail the run.
        report_folder: Directory for ``summary.json``, ``validation.json``, ``dashboard/`` and, in quarantine
            mode, ``quarantine.parquet``. Defaults to ``<output_path>.reports``.
        csv: CSV reader options.

    Raises:
        ValueError: If a suffix is unsupported, paths overlap or a weighted column is missing.
        FileExistsError: If an output directory contains anything other than previous output.
        ValidationError: If the gate is ``Gate.FAIL`` and the input fails validation.
    """
    gate = Gate(gate)
    input_format = resolve_table_format(input_path)
    output_format = resolve_table_format(output_path)
    report_folder = report_folder or f"{output_path.rstrip('/')}.reports"
    require_disjoint_paths(spark, input_path, output_path, report_folder)

    # Parse CSV only once: validate the Parquet output if it receives every row, otherwise stage the input.
    quote_counter = UnclosedQuoteCounter(spark)
    loans = load_table(spark, input_path, csv=csv, quotes=quote_counter)
    should_validate_output = gate is Gate.WARN and output_format == PARQUET
    if input_format == CSV and not should_validate_output:
        loans = stage(loans)
    accepted, rejected = (
        split_incomplete(loans, rules) if gate is Gate.QUARANTINE else (loans, None)
    )
    scored = score(accepted, rules)

    def run_validation(df: DataFrame) -> Validation:
        return replace(
            validate(df, rules), unclosed_quotes=quote_counter.report(input_path)
        )

    validation = run_validation(loans) if gate is Gate.FAIL else None
    if validation and not validation.passed:
        raise ValidationError(validation)
    saved = save_table(
        (
            ensure_parallelism(scored)
            if (input_format, output_format) == (PARQUET, CSV)
            else scored
        ),
        output_path,
    )
    logger.info("Saved the scored loans of %s to %s", input_path, output_path)

    def publish_validation() -> Validation:
        result = validation or run_validation(
            saved if should_validate_output else loans
        )
        save_json(result.report(spark).coalesce(1), f"{report_folder}/validation.json")
        return result

    def publish_quarantine() -> DataFrame | None:
        path = f"{report_folder}/quarantine.parquet"
        if rejected is not None:
            return save_table(rejected, path)
        if glob_paths(spark, escape_glob(path)):
            # Clear rows quarantined by a previous run so they are not mistaken for this run's output.
            save_table(split_incomplete(loans, rules)[1].limit(0), path)
        return None

    report_input = saved if output_format == PARQUET else scored
    outputs = run_concurrently(
        spark,
        {
            "validation": publish_validation,
            "reports": lambda: publish_reports(report_input, report_folder, rules),
            "quarantine": publish_quarantine,
        },
    )
    logger.info("Saved the reports to %s", report_folder)
    return ProcessedBook(
        outputs["validation"], saved, *outputs["reports"], outputs["quarantine"]
    )
