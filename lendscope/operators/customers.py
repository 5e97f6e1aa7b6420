"""Customer-level aggregations of the loan portfolio.

A pooled account can hold a large share of all loans, which skews ``customer_id``. Its loans are therefore
always pre-aggregated, so its window runs over daily totals rather than individual loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.money import RetractableSum, money_sum, total_amount
from lendscope.functions.risk import category_name, category_order
from lendscope.functions.values import any_null
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.hot_keys import HotKeys
from lendscope.operators.joins import lookup_join
from lendscope.operators.ordering import running_totals
from lendscope.operators.shaping import (
    explode_records,
    window_per_id,
    with_overall_category,
)
from lendscope.schema import HIGH_RISK
from lendscope.scratch import materialize
from lendscope.session import estimate_partition_count

_BOOKING_COLUMNS = ["loan_id", "customer_id", "loan_amount", "start_date", "end_date"]
_OPEN_AMOUNT = RetractableSum("open_amount")
_BALANCE_COLUMNS = ["open_loans", *_OPEN_AMOUNT.columns]


def customer_exposure(scored: DataFrame) -> DataFrame:
    """Summarize each customer's exposure.

    Includes loan counts, total and high-risk amounts, the amount-weighted interest rate, the worst risk
    category, and the first and last start dates.
    """
    amount = F.col("loan_amount")
    rate = F.col("interest_rate")
    category = F.col("risk_category")
    weight = F.when((amount > 0) & F.isnotnull(rate), amount)
    return (
        scored.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("loan_id").alias("n_loans"),
            total_amount().alias("total_amount"),
            total_amount(where=category == HIGH_RISK).alias("high_risk_amount"),
            (F.sum(weight * rate) / F.sum(weight)).alias("weighted_rate"),
            category_name(F.max(category_order(category))).alias("worst_category"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )


def customer_concentration(scored: DataFrame) -> DataFrame:
    """Compute the Herfindahl index, top 1% customer share and Gini coefficient, per risk category and overall."""
    valid_df = scored.filter(F.isnotnull("customer_id") & (F.col("loan_amount") > 0))
    exposure_counts_df = (
        with_overall_category(valid_df)
        .groupBy("risk_category", "customer_id")
        .agg(total_amount().alias("exposure"))
        .groupBy("risk_category", "exposure")
        .agg(F.count("*").alias("n"))
    )
    ranked_df = running_totals(
        materialize(exposure_counts_df), "exposure", ["n"], by=["risk_category"]
    )

    # The n customers tied on an exposure occupy ascending ranks last_rank - n + 1 through last_rank.
    exposure = F.col("exposure")
    n = F.col("n")
    last_rank = F.col("running_n")
    n_customers = F.col("total_n")
    n_below_top = n_customers - F.ceil(n_customers / 100)
    n_in_top = F.greatest(F.least(n, last_rank - n_below_top), F.lit(0))
    total = money_sum(exposure * n)
    return ranked_df.groupBy("risk_category", n_customers.alias("n_customers")).agg(
        total.alias("total_amount"),
        (F.sum(exposure * exposure * n) / total / total).alias("herfindahl"),
        (F.sum(exposure * n_in_top) / total).alias("top_percent_share"),
        (
            F.sum(exposure * n * (last_rank * 2 - n - n_customers) / n_customers)
            / total
        ).alias("gini"),
    )


def open_loans_at_origination(loans: DataFrame) -> DataFrame:
    """Return each loan with the count and amount of the customer's earlier loans still open on its start date.

    A loan counts as open from the day after its start through the day before its end. Each loan emits a
    start and an end event into its customer's running balance, which avoids a pairwise self-join.
    """
    is_valid = (
        ~any_null(_BOOKING_COLUMNS)
        & (F.col("loan_amount") > 0)
        & (F.col("end_date") > F.col("start_date"))
    )
    valid_df = nullify_non_finite(loans.select(_BOOKING_COLUMNS)).filter(is_valid)
    n_partitions = estimate_partition_count(loans)
    hot_df, regular_df = HotKeys.of(valid_df, ["customer_id"], n_partitions).split(
        valid_df
    )

    # A non-skewed customer fits in one task, so a single shuffle covers both deduplication and the running balance.
    regular_balances_df = _compute_balances_at_origination(
        _to_balance_events(
            regular_df.repartition(n_partitions, "customer_id").distinct()
        )
    )

    hot_df = materialize(hot_df.distinct())
    daily_df = (
        _to_balance_events(hot_df)
        .groupBy("customer_id", "day", "is_start")
        .agg(*(F.sum(name).alias(name) for name in _BALANCE_COLUMNS))
    )
    hot_balances_df = lookup_join(
        hot_df,
        materialize(_compute_balances_at_origination(daily_df)),
        ["customer_id", "start_date"],
    )
    return hot_balances_df.unionByName(regular_balances_df)


def _to_balance_events(loans: DataFrame) -> DataFrame:
    """Explode each loan into two balance events: a positive delta on its start date and a negative one on its end date."""
    events = explode_records(
        [
            {"day": F.col("start_date"), "is_start": True},
            {"day": F.col("end_date"), "is_start": False},
        ]
    )
    sign = F.when(F.col("is_start"), 1).otherwise(-1)
    deltas = {"open_loans": sign, **_OPEN_AMOUNT.entries(F.col("loan_amount") * sign)}
    return loans.select("*", events).withColumns(deltas)


def _compute_balances_at_origination(events: DataFrame) -> DataFrame:
    """Return each start event with the customer's balance after that day's end events and before its start events."""
    event_order = F.unix_date("day") * 2 + F.col("is_start").cast("int")
    preceding_window = (
        window_per_id("customer_id")
        .orderBy(event_order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                for name in _BALANCE_COLUMNS
            }
        )
        .filter("is_start")
        .withColumns(
            {"start_date": F.col("day"), "open_amount": _OPEN_AMOUNT.balance()}
        )
        .drop("day", "is_start", *_OPEN_AMOUNT.columns)
    )


def borrower_transitions(scored: DataFrame) -> DataFrame:
    """Summarize risk category transitions between each customer's consecutive loan start dates.

    If a customer starts several loans on the same day, the worst category is used.
    """
    daily_categories_df = (
        scored.filter(~any_null(["customer_id", "start_date"]))
        .groupBy("customer_id", "start_date")
        .agg(F.max(category_order(F.col("risk_category"))).alias("category"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start_date")
    transitions_df = daily_categories_df.select(
        "category",
        F.lead("category").over(customer_window).alias("next_category"),
        F.datediff(F.lead("start_date").over(customer_window), "start_date").alias(
            "gap_days"
        ),
    )
    return (
        transitions_df.filter(F.isnotnull("next_category"))
        .groupBy("category", "next_category")
        .agg(F.count("*").alias("n"), F.avg("gap_days").alias("avg_gap_days"))
        .select(
            category_name(F.col("category")).alias("from_category"),
            category_name(F.col("next_category")).alias("to_category"),
            F.col("n").alias("n_transitions"),
            (F.col("n") / F.sum("n").over(Window.partitionBy("category"))).alias(
                "transition_share"
            ),
            "avg_gap_days",
        )
    )
