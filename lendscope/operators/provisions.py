"""Expected credit loss provisions for active loans as of a reporting date.

Each risk category is assumed to have a constant daily hazard rate: observed defaults divided by observed loan-days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.duplicates import keep_most_complete
from lendscope.operators.scoring import score
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.schema import EARLY_PLACEHOLDER, LATE_PLACEHOLDER
from lendscope.scratch import stage

LOSS_GIVEN_DEFAULT = 0.45
_DAYS_PER_YEAR = 365


def build_loan_snapshot(
    loans_df: DataFrame,
    outcomes_df: DataFrame,
    as_of_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build and stage a snapshot of each loan at ``as_of_date`` from its most complete row and its outcome.

    A loan is ``usable`` if its amount is positive and its dates are ordered and not placeholders. An outcome is used if it
    is non-null and was observed between the start date and ``as_of_date``. ``days_left`` is null for inactive loans.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    as_of = F.lit(as_of_date)
    is_usable = (
        (F.col("loan_amount") > 0)
        & (start > EARLY_PLACEHOLDER)
        & (start < end)
        & (end < LATE_PLACEHOLDER)
    )
    has_valid_outcome = F.isnotnull("defaulted") & F.col("observed_on").between(
        start, as_of
    )
    joined_df = score(keep_most_complete(loans_df), rules).join(
        outcomes_df, "loan_id", "left"
    )
    return stage(
        joined_df.select(
            "loan_id",
            "customer_id",
            "risk_category",
            "loan_amount",
            "loan_duration_days",
            F.coalesce(is_usable, F.lit(False)).alias("usable"),
            (has_valid_outcome & F.col("defaulted"))
            .eqNullSafe(True)
            .alias("in_default"),
            F.when(has_valid_outcome, F.datediff("observed_on", start)).alias(
                "days_observed"
            ),
            F.when((start <= as_of) & (as_of < end), F.datediff(end, as_of)).alias(
                "days_left"
            ),
        )
    )


def expected_losses(
    snapshot_df: DataFrame, loss_given_default: float = LOSS_GIVEN_DEFAULT
) -> DataFrame:
    """Compute each usable, active loan's exposure and its 12-month and lifetime default probability and expected loss.

    Exposure amortizes linearly over the term. Defaulted loans have probability 1. Other loans have a null
    probability if their category has no observed days.

    Args:
        snapshot_df: The result of ``build_loan_snapshot``.
        loss_given_default: The fraction of the exposure lost on default.
    """
    if not 0 <= loss_given_default <= 1:
        raise ValueError(
            f"loss_given_default must be a share from 0 to 1, not {loss_given_default}"
        )
    usable_df = snapshot_df.filter("usable")
    days_left = F.col("days_left")
    hazard_rate = F.try_divide(F.count_if("in_default"), F.sum("days_observed"))
    hazards_df = usable_df.groupBy("risk_category").agg(hazard_rate.alias("hazard"))

    def compute_default_probability(days: Column) -> Column:
        return F.when(F.col("in_default"), 1.0).otherwise(
            -F.expm1(-F.col("hazard") * days)
        )

    active_df = usable_df.filter(F.isnotnull(days_left)).join(
        F.broadcast(hazards_df), "risk_category"
    )
    loss = loss_given_default * F.col("exposure")
    probability_cols = {
        "expected_loss": "default_probability",
        "lifetime_loss": "lifetime_probability",
    }
    return active_df.select(
        "loan_id",
        "customer_id",
        "risk_category",
        (F.col("loan_amount") * days_left / F.col("loan_duration_days")).alias(
            "exposure"
        ),
        "in_default",
        compute_default_probability(F.least(days_left, F.lit(_DAYS_PER_YEAR))).alias(
            "default_probability"
        ),
        compute_default_probability(days_left).alias("lifetime_probability"),
    ).withColumns(
        {
            name: loss * F.col(probability)
            for name, probability in probability_cols.items()
        }
    )
