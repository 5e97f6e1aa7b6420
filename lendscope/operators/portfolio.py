"""Aggregate the scored portfolio by dimension and over time.

Time-series windows run over monthly aggregates, so their size depends on the date range, not the portfolio size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import month_label, month_start, calendar_months_between
from lendscope.functions.money import money_sum, total_amount
from lendscope.functions.values import concat_matching_names
from lendscope.operators.hot_keys import HotKeys
from lendscope.operators.shaping import explode_months, window_per_id

CUBE_DIMENSIONS = ("risk_category", "loan_purpose", "payment_frequency", "start_year")

# Nearly all customers have loans in at most this many cells at the cube's finest grain.
_MAX_CELLS_PER_CUSTOMER = 6
# The bitmask has one bit per grouping set and must fit in a bigint.
_MAX_DIMENSIONS = 5


def portfolio_cube(
    scored_df: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute summary metrics and exact distinct customer counts for every grouping set of the dimensions.

    A plain cube with a distinct count would shuffle each loan once per grouping set. Instead, most customers
    are counted only on their first row in each cell, which reduces the distinct count to a sum. Only
    hot keys and the few customers that span many cells keep their IDs for a distinct count.
    """
    if len(dimensions) > _MAX_DIMENSIONS:
        raise ValueError(f"A cube can have at most {_MAX_DIMENSIONS} dimensions")
    score = F.col("risk_score")
    duration = F.col("loan_duration_days")
    partial_aggs = {
        "n_loans": F.count("*"),
        "score_sum": F.sum(score),
        "n_scores": F.count(score),
        "duration_sum": F.sum(duration),
        "n_durations": F.count(duration),
    }
    amount = total_amount().alias("loan_amount")
    merge_aggs = [amount, *(F.sum(name).alias(name) for name in partial_aggs)]
    in_grouping_set = {
        name: F.bit_get("subset", F.lit(bit)) == 1
        for bit, name in enumerate(dimensions)
    }

    cells_df = (
        scored_df.withColumn("start_year", F.year("start_date"))
        .groupBy("customer_id", *dimensions)
        .agg(amount, *(expr.alias(name) for name, expr in partial_aggs.items()))
    )
    n_first_occurrences = F.col("n_rows") * F.bit_get("first_in", "subset")
    cube_df = (
        _with_first_occurrence_mask(
            HotKeys.of(scored_df, ["customer_id"]).mark(cells_df, "is_pooled"),
            dimensions,
        )
        .groupBy("widespread_customer", "first_in", *dimensions)
        .agg(F.count("*").alias("n_rows"), *merge_aggs)
        .withColumn(
            "subset", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
        )
        .withColumns(
            {
                name: F.when(is_included, F.col(name))
                for name, is_included in in_grouping_set.items()
            }
        )
        .groupBy("subset", *dimensions)
        .agg(
            (
                F.sum(n_first_occurrences) + F.count_distinct("widespread_customer")
            ).alias("n_customers"),
            *merge_aggs,
        )
    )
    return cube_df.select(
        concat_matching_names(in_grouping_set).alias("grouped_by"),
        *dimensions,
        "n_loans",
        "n_customers",
        F.col("loan_amount").alias("total_amount"),
        F.try_divide("score_sum", "n_scores").alias("avg_risk_score"),
        F.try_divide("duration_sum", "n_durations").alias("avg_duration_days"),
    )


def _with_first_occurrence_mask(
    cells_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Add ``first_in``, a bitmask of the grouping sets in which no earlier row of the same customer matches this one.

    Customers with too many cells get a zero mask, and their ID is copied to ``widespread_customer``. The same
    applies to hot keys (``is_pooled``), whose rows are not shuffled into a single partition.
    """
    subsets = range(2 ** len(dimensions))
    subset_masks = F.lit(
        [
            sum(2**inner for inner in subsets if inner & outer == inner)
            for outer in subsets
        ]
    )
    window = window_per_id(
        "customer_id", F.when(F.col("is_pooled"), F.xxhash64("cell"))
    ).orderBy("cell")
    lagged_cells = {
        f"earlier_{lag}": F.lag("cell", lag).over(window)
        for lag in range(1, _MAX_CELLS_PER_CUSTOMER)
    }

    current = {name: F.col("cell")[name] for name in dimensions}
    seen_mask = F.lit(0).cast("bigint")
    for prev in map(F.col, lagged_cells):
        match_mask = sum(
            F.equal_null(prev[name], current[name]).cast("int") * 2**bit
            for bit, name in enumerate(current)
        )
        seen_mask = seen_mask.bitwiseOR(
            F.when(F.isnotnull(prev), F.get(subset_masks, match_mask)).otherwise(0)
        )

    n_cells = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    can_use_mask = (
        F.isnotnull("customer_id")
        & ~F.col("is_pooled")
        & (F.col("n_cells") <= _MAX_CELLS_PER_CUSTOMER)
    )
    return (
        cells_df.withColumn("cell", F.struct(*dimensions))
        .withColumns({**lagged_cells, "n_cells": n_cells})
        .withColumns(current)
        .withColumn(
            "first_in", F.when(can_use_mask, F.bitwise_not(seen_mask)).otherwise(0)
        )
        .withColumn("widespread_customer", F.when(~can_use_mask, F.col("customer_id")))
    )


def monthly_trend(loans_df: DataFrame) -> DataFrame:
    """Return gap-filled monthly originations with a running total, three-month average and year-over-year growth."""
    window = Window.orderBy("month")
    originations_df = (
        loans_df.filter(F.isnotnull("start_date"))
        .groupBy(month_start("start_date").alias("lending_month"))
        .agg(F.count("*").alias("n_loans"), total_amount().alias("total_amount"))
        .withColumn(
            "next_lending",
            F.lead("lending_month").over(Window.orderBy("lending_month")),
        )
    )
    gap_end_month = F.coalesce(F.add_months("next_lending", -1), "lending_month")
    has_loans = F.col("month") == F.col("lending_month")
    monthly_df = explode_months(
        originations_df, "month", F.col("lending_month"), gap_end_month
    ).withColumns(
        {
            name: F.when(has_loans, F.col(name)).otherwise(0)
            for name in ("n_loans", "total_amount")
        }
    )
    amount = F.col("total_amount")
    return monthly_df.select(
        month_label("month").alias("start_month"),
        "n_loans",
        amount,
        F.sum(amount).over(window).alias("running_amount"),
        (
            (F.lag(amount, 2).over(window) + F.lag(amount).over(window) + amount) / 3
        ).alias("moving_avg_amount"),
        (F.try_divide(amount, F.lag(amount, 12).over(window)) - 1).alias(
            "yearly_growth"
        ),
    )


def active_book(scored_df: DataFrame) -> DataFrame:
    """Return the active loan count and amount per month end and category, plus the amount maturing the next month.

    Loans are pre-aggregated by start and end month before being exploded into one row per active month.
    """
    terms_df = (
        scored_df.groupBy(
            "risk_category",
            month_start("start_date").alias("first"),
            month_start("end_date").alias("ending"),
        )
        .agg(
            F.count("*").alias("n_loans"),
            money_sum(F.col("loan_amount")).alias("loan_amount"),
        )
        .filter(F.col("ending") > F.col("first"))
    )
    active_df = explode_months(
        terms_df, "month", F.col("first"), F.add_months("ending", -1)
    )
    return active_df.groupBy(
        F.last_day("month").alias("month_end"), "risk_category"
    ).agg(
        F.sum("n_loans").alias("n_active"),
        total_amount().alias("active_amount"),
        total_amount(where=calendar_months_between("month", "ending") == 1).alias(
            "maturing_amount"
        ),
    )
