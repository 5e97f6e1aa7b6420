"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators.scoring import score
from lendscope.scratch import new_scratch_path
from lendscope.sources.csv_lines import restore_files
from lendscope.sources.tables import read_table


def load_scored_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loan book and score it with the default rules."""
    return score(read_table(spark, data_dir, "loans"))


def restore_delivery_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV files to a scratch directory and return its path."""
    output_dir = f"{new_scratch_path(spark)}/deliveries.csv"
    restore_files(read_table(spark, data_dir, "loan_csv_lines"), output_dir)
    return output_dir
