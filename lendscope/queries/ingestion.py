"""Queries that ingest, clean and consolidate loan sources into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import cleaning, consolidation, deliveries, duplicates
from lendscope.plans.delivery_checks import check_deliveries
from lendscope.plans.master_book import publish_master_book
from lendscope.queries.inputs import restore_delivery_folder
from lendscope.rules import Rules
from lendscope.scratch import new_scratch_path
from lendscope.sources.csv_lines import read_records
from lendscope.sources.files import save_table
from lendscope.sources.tables import read_table

# Rules that use a sender's own column names, including two columns specific to its files.
SENDER_RULES = Rules(
    required_fields=("LOAN_ID", "Branch_No"),
    numerical_fields=("LOAN_AMOUNT", "Branch_No", "officer_note"),
)


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into one typed table with each record's source file, line number and malformed flag."""
    return read_records(spark, restore_delivery_folder(spark, data_dir))


def csv_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to expose schema drift."""
    return deliveries.infer_column_types(read_table(spark, data_dir, "loan_csv_lines"))


def csv_unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unparseable numeric and date values to a rejects table to return to the senders."""
    rejects = deliveries.find_unparseable_cells(
        read_table(spark, data_dir, "loan_csv_lines")
    )
    return save_table(rejects, f"{new_scratch_path(spark)}/rejects.parquet")


def validate_each_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file separately so an invalid file can be rejected without blocking the others."""
    return deliveries.validate_files(read_table(spark, data_dir, "loan_csv_lines"))


def validate_csv_own_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file against sender-specific column rules, returning one row per file and rule."""
    lines = read_table(spark, data_dir, "loan_csv_lines")
    return check_deliveries(
        lines, f"{new_scratch_path(spark)}/checks.parquet", SENDER_RULES
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate CSV files resent under a different name, along with the original file name."""
    return deliveries.find_duplicate_files(
        read_table(spark, data_dir, "loan_csv_lines")
    )


def standardize_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the loan book's IDs, labels and numeric values to their documented formats."""
    return cleaning.standardize(read_table(spark, data_dir, "loans"))


def dedupe_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loans to avoid double counting, keeping the most complete row for each."""
    return duplicates.keep_most_complete(read_table(spark, data_dir, "loans"))


def combine_loan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a consolidated loan table, preferring the loan book, then the CSV files, then the legacy extract."""
    combined = consolidation.combine_sources(_load_sources(spark, data_dir))
    return save_table(combined, f"{new_scratch_path(spark)}/combined.parquet")


def build_master_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current, scored row per loan from all sources and the change feed, with an audit of every input row."""
    changes = read_table(spark, data_dir, "loan_updates")
    return publish_master_book(
        changes, _load_sources(spark, data_dir), new_scratch_path(spark)
    ).loans


def reconcile_legacy_with_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each legacy loan exists in the loan book and which fields differ."""
    return consolidation.reconcile(
        read_table(spark, data_dir, "legacy_loans"),
        read_table(spark, data_dir, "loans"),
    )


def _load_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the loan source tables, highest priority first."""
    return {
        "book": read_table(spark, data_dir, "loans"),
        "csv": deliveries.parse_records(read_table(spark, data_dir, "loan_csv_lines")),
        "legacy": read_table(spark, data_dir, "legacy_loans"),
    }
