"""Validation, risk scoring and reporting for loan books, on Apache Spark."""

from lendscope.operators.scoring import score
from lendscope.operators.summary import summarize
from lendscope.operators.validation import Validation, flag_records, validate
from lendscope.plans.generate import generate_book
from lendscope.plans.process import Gate, ProcessedBook, ValidationError, process_loans
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.session import get_session
from lendscope.sources.csv_files import CsvOptions
from lendscope.sources.files import load_table, save_table
from lendscope.sources.rule_files import load_rules
from lendscope.sources.versions import read_published

__all__ = [
    "DEFAULT_RULES",
    "CsvOptions",
    "Gate",
    "ProcessedBook",
    "Rules",
    "Validation",
    "ValidationError",
    "flag_records",
    "generate_book",
    "get_session",
    "load_rules",
    "load_table",
    "process_loans",
    "read_published",
    "save_table",
    "score",
    "summarize",
    "validate",
]
