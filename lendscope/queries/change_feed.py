"""Batch and streaming queries that incrementally update tables from the change feed and incoming CSV files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendscope.functions.money import total_amount
from lendscope.operators import changes
from lendscope.plans.loan_store import LoanStore
from lendscope.plans.stored_totals import StoredTotals
from lendscope.queries.inputs import restore_delivery_folder
from lendscope.scratch import new_scratch_path
from lendscope.sources.files import save_table
from lendscope.sources.tables import read_table, table_path
from lendscope.sources.versions import read_published
from lendscope.streaming import feed
from lendscope.streaming.inbox import CsvInbox
from lendscope.streaming.runtime import StreamSettings

MERGE_BATCHES = 3


def upsert_processed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the scored loan book, merge the change feed in batches and return the resulting table."""
    store = _create_store(spark, data_dir)
    for batch in changes.split_by_received_at(
        read_table(spark, data_dir, "loan_updates"), MERGE_BATCHES
    ):
        store.merge(batch)
    return store.read()


def refresh_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly metrics, refresh the affected months after each change batch and return the result."""
    store = _create_store(spark, data_dir)
    monthly_totals = StoredTotals.by_month(
        store, f"{new_scratch_path(spark)}/monthly_metrics"
    )
    monthly_totals.refresh()
    for batch in changes.split_by_received_at(
        read_table(spark, data_dir, "loan_updates"), MERGE_BATCHES
    ):
        store.merge(batch)
        monthly_totals.refresh()
    return monthly_totals.read()


def risk_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each changed loan's risk category history as validity intervals."""
    history = changes.category_history(read_table(spark, data_dir, "loan_updates"))
    return save_table(history, f"{new_scratch_path(spark)}/category_history.parquet")


def risk_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk category migrations from the change feed, including inserted and deleted loans."""
    return changes.migration_matrix(
        read_table(spark, data_dir, "loans"),
        read_table(spark, data_dir, "loan_updates"),
    )


def summary_as_of_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical month-end totals, both as known at the time and restated for late-arriving changes."""
    loans = read_table(spark, data_dir, "loans")
    updates = read_table(spark, data_dir, "loan_updates")
    return changes.month_end_summaries(loans, updates).select(
        "report_month",
        "basis",
        F.col("n_loans").alias("total_loans"),
        F.col("total_amount").alias("total_loan_value"),
        F.col("avg_duration_days").alias("avg_loan_duration"),
    )


def stream_csv_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a directory of CSV files as a stream and return totals by file and risk category."""
    scratch_dir = new_scratch_path(spark)
    inbox = CsvInbox(
        spark, restore_delivery_folder(spark, data_dir), f"{scratch_dir}/processed"
    )
    inbox.start(StreamSettings(f"{scratch_dir}/checkpoint")).awaitTermination()
    grouped = inbox.read().groupBy("file_name", "risk_category")
    return grouped.agg(
        F.count("*").alias("n_loans"),
        F.count_if(~F.col("is_complete")).alias("n_incomplete"),
        total_amount().alias("total_amount"),
    )


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the change feed as a stream and return the deduplicated changes."""
    return spark.read.parquet(_run_feed_job(spark, data_dir, feed.score_changes))


def stream_daily_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the change feed as a stream and return the published daily data quality report."""
    return read_published(spark, _run_feed_job(spark, data_dir, feed.validate_by_day))


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check streamed changes against the loan book's outlier bounds and return the saved alerts."""
    job = partial(feed.alert_on_outliers, book=read_table(spark, data_dir, "loans"))
    return spark.read.parquet(_run_feed_job(spark, data_dir, job))


def stream_rolling_originations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed originations over rolling seven-day windows and return the published result."""
    return read_published(
        spark, _run_feed_job(spark, data_dir, feed.track_originations)
    )


def stream_live_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed changes into the loan book and return the latest published summary by risk category."""
    totals = StoredTotals.by_category(
        _create_store(spark, data_dir), f"{new_scratch_path(spark)}/category_totals"
    )
    summary_path = _run_feed_job(
        spark, data_dir, partial(feed.keep_book_live, totals=totals)
    )
    return read_published(spark, summary_path).drop("avg_risk_score")


def _create_store(spark: SparkSession, data_dir: str) -> LoanStore:
    store = LoanStore(spark, f"{new_scratch_path(spark)}/processed_loans")
    store.create(read_table(spark, data_dir, "loans"))
    return store


def _run_feed_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str, StreamSettings], StreamingQuery],
) -> str:
    """Run a streaming job until all available changes are processed and return its output path."""
    scratch_dir = new_scratch_path(spark)
    settings = StreamSettings(f"{scratch_dir}/checkpoint")
    stream = feed.read_feed(spark, table_path(data_dir, "loan_updates"), settings)
    job(stream, f"{scratch_dir}/table", settings).awaitTermination()
    return f"{scratch_dir}/table"
