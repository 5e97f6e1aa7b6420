"""Change data capture (CDC) feed processing: deduplication, batching and portfolio history.

For each loan, the change with the greatest (changed_at, update_id) takes precedence, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lendscope.functions.dates import (
    SECONDS_PER_HOUR,
    month_label,
    month_start,
    utc_date,
)
from lendscope.functions.risk import category_name, category_order
from lendscope.operators.joins import lookup_join
from lendscope.operators.scoring import score
from lendscope.operators.shaping import explode_records, window_per_id
from lendscope.operators.totals import (
    METRIC_COLUMNS,
    TOTALS_COLUMNS,
    merge_totals_exprs,
    aggregate_loan_totals,
    with_figures,
)
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.scratch import materialize

NOT_IN_BOOK = "Not in book"

_DELETED_STATE = 0


def is_insert() -> Column:
    """Return whether a change inserts a new loan."""
    return F.col("change_type") == "insert"


def is_delete() -> Column:
    """Return whether a change deletes its loan. Any other change is an upsert."""
    return F.col("change_type") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per loan, ignoring null loan ids. Superseded changes are dropped before the shuffle."""
    order_cols = ["changed_at", "update_id"]
    change = F.struct(
        *order_cols,
        *(name for name in changes.columns if name not in (*order_cols, "loan_id")),
    )
    latest = (
        changes.filter(F.isnotnull("loan_id"))
        .groupBy("loan_id")
        .agg(F.max(change).alias("change"))
    )
    return latest.select("loan_id", "change.*")


def split_by_received_at(changes: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a stored feed into batches covering equal ``received_at`` intervals, in arrival order."""
    received_micros = F.unix_micros("received_at")
    [(first, last)] = changes.agg(
        F.min(received_micros), F.max(received_micros)
    ).collect()
    if first is None:
        return []
    bounds = [
        F.timestamp_micros(F.lit(first + (last + 1 - first) * k // n_batches))
        for k in range(n_batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        changes.filter((received_at >= start) & (received_at < stop))
        for start, stop in pairwise(bounds)
    ]


def migration_matrix(
    book: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the loans in each risk category transition, along with their share of the opening category.

    A loan with several rows opens in the worst of their categories. New loans migrate from ``NOT_IN_BOOK``,
    and deleted loans migrate to it.
    """
    opening = (
        score(book.filter(F.isnotnull("loan_id")), rules)
        .groupBy("loan_id")
        .agg(F.max(category_order(F.col("risk_category"))).alias("before"))
    )
    states = score(changes, rules).select(
        "loan_id", "changed_at", "update_id", _state_after_change().alias("after")
    )
    transitions = (
        opening.join(get_latest_changes(states), "loan_id", "full")
        .groupBy(
            F.coalesce("before", F.lit(_DELETED_STATE)).alias("before"),
            F.coalesce("after", "before").alias("after"),
        )
        .agg(F.count("*").alias("n_loans"))
    )

    def label_state(state_col: str) -> Column:
        return F.when(F.col(state_col) == _DELETED_STATE, NOT_IN_BOOK).otherwise(
            category_name(F.col(state_col))
        )

    share = F.col("n_loans") / F.sum("n_loans").over(Window.partitionBy("before"))
    return transitions.select(
        label_state("before").alias("from_category"),
        label_state("after").alias("to_category"),
        "n_loans",
        share.alias("loan_share"),
    )


def category_history(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 history of each loan's risk category. A delete closes an interval without opening one.

    The feed may be heavily skewed towards one loan, so consecutive changes with the same category are first
    merged within each hour. Only the first and last run of an hour can extend into another hour, so only
    those are shuffled to a single task per loan.
    """
    states = (
        score(changes.filter(F.isnotnull("loan_id")), rules)
        .groupBy("loan_id", F.col("changed_at").alias("valid_from"))
        .agg(F.max_by(_state_after_change(), "update_id").alias("state"))
        .withColumns(
            {
                "hour": F.floor(F.unix_seconds("valid_from") / SECONDS_PER_HOUR),
                "n_changes": F.lit(1),
            }
        )
    )
    window = Window.partitionBy("hour", "loan_id").orderBy("valid_from")
    hourly_runs = _merge_adjacent_intervals(
        states.withColumn("valid_to", F.lead("valid_from").over(window)), window
    )

    is_inner_run = (F.col("run") > 1) & F.isnotnull("valid_to")
    regrouped = hourly_runs.withColumn("hour", F.when(is_inner_run, F.col("hour")))
    end_dated = regrouped.withColumn(
        "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(window))
    )
    intervals = _merge_adjacent_intervals(end_dated, window).filter(
        F.col("state") != _DELETED_STATE
    )
    category = category_name(F.col("state")).alias("risk_category")
    return intervals.select("loan_id", "valid_from", "valid_to", category, "n_changes")


def _state_after_change() -> Column:
    """Return the loan's ``category_order`` after a scored change, or ``_DELETED_STATE`` for a delete."""
    return F.when(is_delete(), _DELETED_STATE).otherwise(
        category_order(F.col("risk_category"))
    )


def _merge_adjacent_intervals(intervals: DataFrame, window: WindowSpec) -> DataFrame:
    """Merge contiguous intervals with the same state within each window partition (gaps and islands)."""
    extends_previous = (F.lag("state").over(window) == F.col("state")) & (
        F.lag("valid_to").over(window) == F.col("valid_from")
    )
    return (
        intervals.withColumn("starts_run", F.when(extends_previous, 0).otherwise(1))
        .withColumn("run", F.sum("starts_run").over(window))
        .groupBy("loan_id", "hour", "run", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_changes").alias("n_changes"),
        )
    )


def month_end_summaries(
    book: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute month-end portfolio metrics for each month with changes, as originally ``reported`` and as ``restated``.

    Historical snapshots are not rebuilt. Each loan version contributes a positive delta in the month it takes
    effect and a negative delta in the month it is superseded, and cumulative sums give the month-end totals.
    """
    changed_month = month_start(utc_date("changed_at"))
    received_month = month_start(utc_date("received_at"))
    effective_months = {
        "restated": changed_month,
        "reported": F.greatest(changed_month, received_month),
    }
    valid_changes = changes.filter(F.isnotnull("loan_id"))

    first_changes = valid_changes.groupBy("loan_id").agg(
        *(F.min(m).alias(basis) for basis, m in effective_months.items())
    )
    opening = lookup_join(score(book, rules), materialize(first_changes), ["loan_id"])
    opening_intervals = aggregate_loan_totals(opening, *effective_months).select(
        explode_records(
            {"basis": basis, "added": None, "replaced": F.col(basis)}
            for basis in effective_months
        ),
        *TOTALS_COLUMNS,
    )
    versions = _versions_by_month(score(valid_changes, rules), effective_months)
    intervals = opening_intervals.unionByName(
        aggregate_loan_totals(
            versions.filter(~F.col("deleted")), "basis", "added", "replaced"
        )
    )

    # The opening portfolio is added in a null month, which sorts first. Open-ended intervals get no negative delta.
    is_addition = F.col("adds")
    endpoints = explode_records(
        [
            {"month": F.col("added"), "adds": True},
            {"month": F.col("replaced"), "adds": False},
        ]
    )
    deltas = (
        intervals.select("basis", endpoints, *TOTALS_COLUMNS)
        .filter(is_addition | F.isnotnull("month"))
        .withColumns(
            {
                name: F.when(is_addition, F.col(name)).otherwise(F.negative(name))
                for name in TOTALS_COLUMNS
            }
        )
    )
    report_months = changes.select(changed_month.alias("month")).distinct()
    report_months = report_months.withColumns(
        {"basis": F.explode(F.lit(list(effective_months))), "is_report": F.lit(True)}
    )
    cumulative_window = Window.partitionBy("basis").orderBy("month")
    return (
        deltas.unionByName(report_months, allowMissingColumns=True)
        .groupBy("basis", "month")
        .agg(F.bool_or("is_report").alias("is_report"), *merge_totals_exprs())
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in TOTALS_COLUMNS}
        )
        .filter("is_report")
        .transform(with_figures)
        .select(
            month_label("month").alias("report_month"),
            "basis",
            "n_loans",
            *METRIC_COLUMNS,
        )
    )


def _versions_by_month(
    scored_changes: DataFrame, effective_months: Mapping[str, Column]
) -> DataFrame:
    """Return the effective version and the next change month for each basis, loan and month with a change."""
    version = F.struct(
        "changed_at",
        "update_id",
        is_delete().alias("deleted"),
        "loan_amount",
        "risk_score",
        "loan_duration_days",
    )
    basis_months = explode_records(
        {"basis": basis, "added": month} for basis, month in effective_months.items()
    )
    window = window_per_id("loan_id", "basis").orderBy("added")
    return (
        scored_changes.select("loan_id", version.alias("version"), basis_months)
        .groupBy("loan_id", "basis", "added")
        .agg(F.max("version").alias("version"))
        .withColumns(
            {
                "version": F.max("version").over(window),
                "replaced": F.lead("added").over(window),
            }
        )
        .select("basis", "added", "replaced", "version.*")
    )
