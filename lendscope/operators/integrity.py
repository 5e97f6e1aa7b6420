"""Cross-table integrity checks of the change feed and loan outcomes against the loan book."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.statistics import has_multiple_values
from lendscope.functions.values import concat_matching_names
from lendscope.operators.changes import is_delete, is_insert


def find_feed_violations(book: DataFrame, changes: DataFrame) -> DataFrame:
    """Return (loan_id, faults) for each loan whose change history is incomplete or inconsistent.

    The merge accepts all of these changes, so only this check reveals a source system that drops or misdates events.
    Changes are ordered as in the merge: by ``changed_at``, then by ``update_id``.
    The book's loan IDs are unioned with the changes before aggregating, which avoids a join.
    """
    change_order = F.struct("changed_at", "update_id")
    in_book = F.col("in_book")
    history_df = (
        changes.unionByName(book.select("loan_id"), allowMissingColumns=True)
        .filter(F.isnotnull("loan_id"))
        .groupBy("loan_id")
        .agg(
            F.bool_or(F.isnull("update_id")).alias("in_book"),
            F.min(change_order).alias("first_change"),
            F.min(F.when(is_insert(), change_order)).alias("first_insert"),
            F.min(F.when(is_delete(), change_order)).alias("first_delete"),
            F.max(F.when(~is_delete(), change_order)).alias("last_version"),
            has_multiple_values(F.when(is_insert(), F.col("update_id"))).alias(
                "several_inserts"
            ),
            F.bool_or(F.col("received_at") < F.col("changed_at")).alias("came_early"),
        )
    )
    violation_conditions = {
        "never_inserted": ~in_book & F.isnull("first_insert"),
        "inserted_again": F.col("several_inserts")
        | (in_book & F.isnotnull("first_insert")),
        "changed_before_insert": ~in_book
        & (F.col("first_change") < F.col("first_insert")),
        "changed_after_delete": F.col("last_version") > F.col("first_delete"),
        "received_before_made": F.col("came_early"),
    }
    return _filter_violations(history_df, violation_conditions).select(
        "loan_id", "faults"
    )


def find_outcome_violations(book: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return outcomes that would distort a backtest or model, with their violations listed in ``faults``."""
    loans_df = book.groupBy("loan_id").agg(
        F.count("*").alias("_n_rows"), F.min("start_date").alias("_first_start")
    )
    violation_conditions = {
        "unknown_loan": F.isnull("_n_rows"),
        "several_loan_rows": F.col("_n_rows") > 1,
        "observed_before_start": F.col("observed_on") < F.col("_first_start"),
    }
    return _filter_violations(
        outcomes.join(loans_df, "loan_id", "left"), violation_conditions
    ).select(*outcomes.columns, "faults")


def _filter_violations(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    return df.withColumn("faults", concat_matching_names(violation_conditions)).filter(
        F.col("faults") != ""
    )
