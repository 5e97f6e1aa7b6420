"""Scheduled principal and interest cash flows of the portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import month_label, month_start, calendar_months_between
from lendscope.functions.money import total_amount
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.shaping import explode_months
from lendscope.session import shuffle_partitions

INSTALMENTS_PER_YEAR = {"MONTHLY": 12, "WEEKLY": 52, "BIWEEKLY": 26}
DAYS_BETWEEN_INSTALMENTS = {"WEEKLY": 7, "BIWEEKLY": 14}


def scheduled_cash_flow(loans: DataFrame) -> DataFrame:
    """Compute the instalment count, principal and interest due per month, assuming equal instalments.

    Individual instalments are never generated. Payments are proportional to the amount, so loans with the
    same schedule and rate are aggregated, and the annuity formula gives each month's share in closed form.
    """
    first_due = F.col("first_due")
    step_days = F.col("step_days")
    n = F.col("n_instalments")
    last_due = F.coalesce(
        F.date_add(first_due, step_days * (n - 1)), F.add_months(first_due, n - 1)
    )

    def count_due_by(month_end: Column) -> Column:
        elapsed_periods = F.coalesce(
            F.floor(F.datediff(month_end, first_due) / step_days),
            calendar_months_between(first_due, month_end),
        )
        return F.least(F.greatest(elapsed_periods + 1, F.lit(0)), n)

    # The schedules are small but fan out heavily when exploded, so they must not be coalesced into a few partitions.
    schedules = _aggregate_by_schedule(loans).repartition(
        shuffle_partitions(loans.sparkSession), "first_due", "rate"
    )
    months = explode_months(schedules, "due_month", first_due, last_due).withColumns(
        {
            "n_paid": count_due_by(F.last_day("due_month")),
            "n_paid_before": count_due_by(F.date_sub("due_month", 1)),
        }
    )

    n_due = F.col("n_paid") - F.col("n_paid_before")
    rate = F.col("rate")
    log_discount = -F.log1p(rate)
    annuity_denominator = F.expm1(n * log_discount)
    principal_share = (
        F.exp((n - F.col("n_paid")) * log_discount)
        * F.expm1(n_due * log_discount)
        / annuity_denominator
    )
    shares = months.withColumns(
        {
            "principal": F.when(rate > 0, principal_share).otherwise(n_due / n),
            "payment": F.when(rate > 0, -n_due * rate / annuity_denominator).otherwise(
                n_due / n
            ),
        }
    )
    amount = F.col("loan_amount")
    cash_flows = shares.groupBy("due_month").agg(
        F.sum(F.col("n_loans") * n_due).alias("n_instalments"),
        F.sum(amount * F.col("principal")).alias("principal_due"),
        F.sum(amount * (F.col("payment") - F.col("principal"))).alias("interest_due"),
    )
    return cash_flows.withColumn("due_month", month_label("due_month"))


def _aggregate_by_schedule(loans: DataFrame) -> DataFrame:
    """Count loans and sum amounts per (first_due, step_days, n_instalments, rate). A null step_days means monthly."""
    start = F.col("start_date")
    end = F.col("end_date")
    frequency = F.col("payment_frequency")
    periods_per_year = F.coalesce(
        *(
            F.when(frequency == label, count)
            for label, count in INSTALMENTS_PER_YEAR.items()
        )
    )
    step_days = F.coalesce(
        *(
            F.when(frequency == label, days)
            for label, days in DAYS_BETWEEN_INSTALMENTS.items()
        )
    )
    months = calendar_months_between(start, end)
    whole_months = months - (F.add_months(start, months) > end).cast("int")
    valid_loans = (
        nullify_non_finite(loans)
        .filter(
            (F.col("loan_amount") > 0) & (F.col("interest_rate") >= 0) & (end > start)
        )
        .filter(frequency.isin(*INSTALMENTS_PER_YEAR))
        .withColumn(
            "n_periods",
            F.coalesce(F.floor(F.datediff(end, start) / step_days), whole_months).cast(
                "int"
            ),
        )
    )
    # A loan shorter than one period is repaid in a single instalment on its end date.
    has_full_period = F.col("n_periods") > 0
    first_due = F.coalesce(
        F.date_add(start, step_days), F.add_months(month_start(start), 1)
    )
    return valid_loans.groupBy(
        F.when(has_full_period, first_due)
        .otherwise(month_start(end))
        .alias("first_due"),
        F.when(has_full_period, step_days).alias("step_days"),
        F.greatest("n_periods", F.lit(1)).alias("n_instalments"),
        (F.col("interest_rate") / 100 / periods_per_year).alias("rate"),
    ).agg(F.count("*").alias("n_loans"), total_amount().alias("loan_amount"))
