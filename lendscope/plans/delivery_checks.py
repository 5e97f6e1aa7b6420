"""Validate archived CSV deliveries against sender-specific rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from lendscope.operators.deliveries import validate_source_columns
from lendscope.rules import Rules
from lendscope.sources.files import save_table

logger = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 20


def check_deliveries(lines: DataFrame, report_path: str, rules: Rules) -> DataFrame:
    """Overwrite the report with validation results per file and rule, and log a warning if any files fail."""
    report = save_table(validate_source_columns(lines, rules), report_path)
    failed_files = (
        report.filter(~report["validation_status"]).select("file_name").distinct()
    )
    if file_names := [
        name for (name,) in failed_files.orderBy("file_name").take(_MAX_LOGGED_FILES)
    ]:
        message = "%d file(s) fail validation, among them %s; see %s"
        logger.warning(
            message, failed_files.count(), ", ".join(file_names), report_path
        )
    return report
