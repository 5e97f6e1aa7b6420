"""Streaming jobs that consume the loan change feed.

No watermark is set: arbitrarily late changes are processed, and redelivered changes are counted only once.
Use ``read_published`` to read the reports these jobs maintain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendscope.functions.dates import utc_date
from lendscope.functions.money import total_amount
from lendscope.functions.values import any_null
from lendscope.operators.changes import is_delete, is_insert
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.moments import compute_table_moments
from lendscope.operators.outliers import has_outlier, find_outliers
from lendscope.operators.scoring import SCORE_COLUMNS, score
from lendscope.plans.stored_totals import StoredTotals
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.schema import CHANGE_SCHEMA, HIGH_RISK
from lendscope.sources.paths import to_glob_pattern
from lendscope.sources.versions import publish_version
from lendscope.streaming.runtime import StreamSettings

LATE_AFTER_HOURS = 24
ORIGINATION_WINDOW_DAYS = 7


def read_feed(spark: SparkSession, path: str, settings: StreamSettings) -> DataFrame:
    """Read the change feed as a stream from a Parquet file or a directory of incoming Parquet files."""
    return settings.reader(spark).schema(CHANGE_SCHEMA).parquet(to_glob_pattern(path))


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate a change stream by ``update_id``.

    Streaming ``dropDuplicates`` shuffles every row, so a burst of redeliveries of one change would
    all go to one task. To limit this skew, each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["update_id"], return_index=True)[1])

    return changes_df.mapInArrow(deduplicate_batches, changes_df.schema).dropDuplicates(
        ["update_id"]
    )


def score_changes(
    feed: DataFrame,
    table_path: str,
    settings: StreamSettings,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Score each inserted or updated loan and append the result to a table with a completeness flag."""
    scored_df = score(feed.filter(~is_delete()), rules).select(
        "update_id",
        "loan_id",
        "changed_at",
        *SCORE_COLUMNS,
        (~any_null(rules.required_fields)).alias("is_complete"),
    )
    return settings.append_to(deduplicate_changes(scored_df), table_path)


def alert_on_outliers(
    feed: DataFrame,
    table_path: str,
    settings: StreamSettings,
    book: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append an alert for each incoming value outside the loan book's outlier thresholds.

    Only changes that trigger an alert are kept in the deduplication state.
    """
    moments = compute_table_moments(nullify_non_finite(book), rules.numerical_fields)
    changes_df = nullify_non_finite(
        feed.filter(~is_delete()).select("update_id", "loan_id", *moments)
    )
    outliers_df = deduplicate_changes(
        changes_df.filter(has_outlier(moments, rules.outlier_sigmas))
    )
    alerts_df = find_outliers(
        outliers_df, moments, rules.outlier_sigmas, keep=["update_id", "loan_id"]
    )
    columns = ["update_id", "column_name", "loan_id", "column_value", "z_score"]
    return settings.append_to(alerts_df.select(columns), table_path)


def validate_by_day(
    feed: DataFrame,
    report_path: str,
    settings: StreamSettings,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain counts of received, distinct, delete, late and incomplete changes per UTC change date."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    received_df = nullify_non_finite(feed).select(
        "update_id",
        utc_date("changed_at").alias("change_day"),
        is_delete().alias("deletes"),
        (delay_micros > LATE_AFTER_HOURS * 3_600_000_000).alias("late"),
        (~is_delete() & any_null(rules.required_fields)).alias("incomplete"),
    )
    # Each received record adds a date-only row, and each distinct change adds a row with its ID and flags.
    union_df = deduplicate_changes(received_df).unionByName(
        received_df.select("change_day"), allowMissingColumns=True
    )
    daily_df = union_df.groupBy("change_day").agg(
        F.count_if(F.isnull("update_id")).alias("n_received"),
        F.count("update_id").alias("n_changes"),
        *(
            F.count_if(flag).alias(f"n_{flag}")
            for flag in ("deletes", "late", "incomplete")
        ),
    )
    return settings.keep_current(
        daily_df.withColumn("validation_status", F.col("n_incomplete") == 0),
        report_path,
    )


def track_originations(
    feed: DataFrame,
    report_path: str,
    settings: StreamSettings,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain a report of loan originations and their high-risk share over seven-day UTC windows sliding daily."""
    inserts_df = score(feed.filter(is_insert()), rules)
    windowed_df = (
        deduplicate_changes(
            inserts_df.select(
                "update_id", "changed_at", "loan_amount", "risk_score", "risk_category"
            )
        )
        .groupBy(
            F.window("changed_at", f"{ORIGINATION_WINDOW_DAYS} days", "1 day").alias(
                "window_start"
            )
        )
        .agg(
            F.count("*").alias("n_loans"),
            total_amount().alias("total_amount"),
            F.avg("risk_score").alias("avg_risk_score"),
            (F.count_if(F.col("risk_category") == HIGH_RISK) / F.count("*")).alias(
                "high_risk_share"
            ),
        )
    )
    return settings.keep_current(
        windowed_df.withColumn("window_start", utc_date("window_start.start")),
        report_path,
    )


def keep_book_live(
    feed: DataFrame, summary_path: str, settings: StreamSettings, totals: StoredTotals
) -> StreamingQuery:
    """Merge each micro-batch into ``totals.store``, publishing the totals at startup and after each batch.

    The query itself is stateless. Merge and refresh are idempotent, so a batch replayed after a
    restart only completes the unfinished work.
    """

    def publish_totals() -> None:
        totals.refresh()
        publish_version(totals.read(), summary_path, totals.store.version())

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        totals.store.merge(batch_df)
        publish_totals()

    publish_totals()
    return settings.for_each_batch(feed, merge_batch)
