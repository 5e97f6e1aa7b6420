"""Queries that run variants of the batch pipeline and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.money import total_amount
from lendscope.operators.dashboard import dashboard_cells
from lendscope.operators.sampling import first_rows
from lendscope.operators.summary import flatten_summary
from lendscope.plans.generate import generate_book
from lendscope.plans.process import Gate, process_loans
from lendscope.plans.publish import publish_dashboard, publish_summary
from lendscope.queries.inputs import restore_delivery_folder, load_scored_book
from lendscope.rules import Rules
from lendscope.schema import LOAN_SCHEMA
from lendscope.scratch import new_scratch_path
from lendscope.sources.csv_files import CsvOptions
from lendscope.sources.files import save_json
from lendscope.sources.tables import read_table, table_path

# Rules for the legacy extract, which has no payment history, loan purpose or payment frequency columns.
REDUCED_RULES = Rules(
    required_fields=("loan_id", "customer_id", "loan_amount"),
    numerical_fields=("loan_amount", "interest_rate"),
    risk_weights={"credit_score": -0.4, "debt_to_income_ratio": 0.3},
)


def process_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline on the CSV files, write Parquet and return the summary with its validation status."""
    output_path = f"{new_scratch_path(spark)}/processed.parquet"
    result = process_loans(
        spark,
        restore_delivery_folder(spark, data_dir),
        output_path,
        csv=CsvOptions(LOAN_SCHEMA),
    )
    return flatten_summary(result.summary).withColumn(
        "validation_status", F.lit(result.validation.passed)
    )


def process_parquet_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline on the loan book, write CSV and read the output back."""
    return process_loans(
        spark, table_path(data_dir, "loans"), f"{new_scratch_path(spark)}/processed.csv"
    ).loans


def process_with_reduced_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch pipeline on the legacy extract with ``REDUCED_RULES`` and return the written rows."""
    output_path = f"{new_scratch_path(spark)}/processed.parquet"
    return process_loans(
        spark, table_path(data_dir, "legacy_loans"), output_path, REDUCED_RULES
    ).loans


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the loan book, quarantining incomplete rows, and return counts and amounts by destination and label."""
    output_path = f"{new_scratch_path(spark)}/accepted.parquet"
    result = process_loans(
        spark, table_path(data_dir, "loans"), output_path, gate=Gate.QUARANTINE
    )
    accepted = result.loans.select(F.lit("accepted"), "risk_category", "loan_amount")
    quarantined = result.quarantine.select(
        F.lit("quarantine"), "reasons", "loan_amount"
    )
    df = accepted.union(quarantined).toDF("destination", "label", "loan_amount")
    return df.groupBy("destination", "label").agg(
        F.count("*").alias("n_rows"), total_amount().alias("total_amount")
    )


def score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every loan with its weighted factors, risk score, risk category and duration."""
    return load_scored_book(spark, data_dir)


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loan book summary and return its loan counts, mean duration and total value."""
    return flatten_summary(
        publish_summary(
            load_scored_book(spark, data_dir), f"{new_scratch_path(spark)}/summary.json"
        )
    )


def publish_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard datasets and return all their plotted values."""
    return dashboard_cells(
        publish_dashboard(
            load_scored_book(spark, data_dir), f"{new_scratch_path(spark)}/dashboard"
        )
    )


def synthetic_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic loan book with the same row count as the real one, write it to CSV and read it back."""
    n_loans = read_table(spark, data_dir, "loans").count()
    return generate_book(spark, f"{new_scratch_path(spark)}/synthetic.csv", n_loans)


def first_three_loans_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first three loans to JSON as a sample of the record format and read them back."""
    return save_json(
        first_rows(read_table(spark, data_dir, "loans"), 3),
        f"{new_scratch_path(spark)}/sample.json",
    )
