"""Backtests of risk scores and categories against the defaults observed by loan servicing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import calendar_months_between
from lendscope.functions.money import total_amount
from lendscope.operators.joins import lookup_join
from lendscope.operators.ordering import running_totals
from lendscope.operators.scoring import weighted_column_name
from lendscope.operators.shaping import fill_missing_keys
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.schema import EARLY_PLACEHOLDER, LATE_PLACEHOLDER
from lendscope.scratch import materialize

UNKNOWN_VINTAGE = "unknown"


def with_outcomes(
    loans: DataFrame,
    outcomes: DataFrame,
    how: str = "left",
    columns: Sequence[str] = ("defaulted",),
) -> DataFrame:
    """Join columns from ``outcomes``, which must have one row per loan id. An inner join keeps only labelled loans."""
    labelled = outcomes.filter(
        F.isnotnull("loan_id") & F.isnotnull("defaulted")
    ).select("loan_id", *columns)
    return lookup_join(loans, labelled, ["loan_id"], how)


def default_rates(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the observed default rate and defaulted amount per start year and risk category."""
    defaulted = F.col("defaulted")
    return (
        with_outcomes(scored.filter(F.isnotnull("start_date")), outcomes)
        .groupBy(F.year("start_date").alias("start_year"), "risk_category")
        .agg(
            F.count("*").alias("n_loans"),
            F.count(defaulted).alias("n_labelled"),
            F.count_if(defaulted).alias("n_defaults"),
            F.try_divide(F.count_if(defaulted), F.count(defaulted)).alias(
                "default_rate"
            ),
            total_amount(where=defaulted).alias("defaulted_amount"),
        )
    )


def vintage_curves(loans: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Estimate the cumulative default rate by start quarter and months on book (Kaplan and Meier, 1958).

    A raw default rate understates the risk of recent loans, which have had less time to default. Performing
    loans are right-censored at their last review, so vintages can be compared at equal age. Outcomes observed
    before the start date are excluded.

    Each loan counts once, from its earliest valid start date. Loans with only null or placeholder start dates
    have no age and are reported in a single ``UNKNOWN_VINTAGE`` row with their raw default rate.
    """
    start = F.col("start_date")
    observed = F.col("observed_on")
    valid_start = F.when(
        (start > EARLY_PLACEHOLDER) & (start < LATE_PLACEHOLDER), start
    )
    exits = (
        loans.groupBy("loan_id")
        .agg(F.min(valid_start).alias("start_date"))
        .join(outcomes.filter(F.isnotnull("defaulted")), "loan_id")
        .filter(F.isnull(start) | (observed >= start))
        .groupBy(
            F.trunc(start, "quarter").alias("quarter"),
            calendar_months_between(start, observed).alias("months_on_book"),
        )
        .agg(F.count("*").alias("n_exits"), F.count_if("defaulted").alias("n_defaults"))
    )
    vintage_window = Window.partitionBy("quarter")
    survival = F.product(1 - F.col("n_defaults") / F.col("n_at_risk")).over(
        vintage_window.orderBy("months_on_book")
    )
    quarter_label = F.format_string("%04d-Q%d", F.year("quarter"), F.quarter("quarter"))
    return exits.withColumn(
        "n_at_risk",
        F.sum("n_exits").over(vintage_window.orderBy(F.desc("months_on_book"))),
    ).select(
        F.nvl2("quarter", quarter_label, F.lit(UNKNOWN_VINTAGE)).alias("start_quarter"),
        "months_on_book",
        "n_at_risk",
        "n_defaults",
        (1 - survival).alias("cumulative_default_rate"),
    )


def discrimination_metrics(
    scored: DataFrame, outcomes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic of the risk score and each weighted factor.

    Both are derived from cumulative counts over the distinct values, which avoids comparing loans pairwise.
    """
    predictors = ["risk_score", *rules.weighted_fields]
    factor_cols = (
        F.col(weighted_column_name(name)).alias(name) for name in rules.weighted_fields
    )
    predictor_values = scored.filter(F.isnotnull("risk_score")).select(
        "loan_id", "risk_score", *factor_cols
    )
    counts = (
        with_outcomes(predictor_values, outcomes, "inner")
        .unpivot("defaulted", predictors, "predictor", "value")
        .groupBy("predictor", "value")
        .agg(
            F.count_if("defaulted").alias("bad"),
            F.count_if(~F.col("defaulted")).alias("good"),
        )
    )
    cum_counts = running_totals(
        materialize(counts), "value", ["bad", "good"], by=["predictor"]
    )

    good_fraction_below = F.try_divide(
        F.col("running_good") - F.col("good") / 2, "total_good"
    )
    cdf_diff = F.try_divide("running_bad", "total_bad") - F.try_divide(
        "running_good", "total_good"
    )
    metrics = cum_counts.groupBy("predictor").agg(
        F.sum("bad").alias("n_defaults"),
        F.sum("good").alias("n_good"),
        F.try_divide(F.sum(good_fraction_below * F.col("bad")), F.sum("bad")).alias(
            "auc"
        ),
        F.max(F.abs(cdf_diff)).alias("ks"),
    )
    return fill_missing_keys(
        metrics, "predictor", predictors, counts=["n_defaults", "n_good"]
    )


def cutoff_tradeoff(
    scored: DataFrame, outcomes: DataFrame, step: int = 10
) -> DataFrame:
    """Compute the loan count, amount and default rate at or below each candidate cutoff (a multiple of ``step``).

    The job fails if a score's cutoff would overflow a bigint.
    """
    score = F.col("risk_score")
    overflow_error = F.raise_error(
        F.format_string("No bigint can hold the cutoff for a risk score of %s", score)
    )
    # Round up to an integer first: floating-point division by the step could round a score onto a cutoff.
    score_ceil = F.when(
        (score >= -(2.0**63)) & (score < 2.0**63), F.ceil(score)
    ).otherwise(overflow_error)
    bands = (
        with_outcomes(scored.filter(F.isnotnull("risk_score")), outcomes)
        .groupBy((score_ceil + F.pmod(-(score_ceil % step), step)).alias("cutoff"))
        .agg(
            F.max(score).alias("top_score"),
            F.count("*").alias("loans"),
            total_amount().alias("lent"),
            F.count("defaulted").alias("labelled"),
            F.count_if("defaulted").alias("defaults"),
        )
    )
    return running_totals(
        materialize(bands), "top_score", ["loans", "lent", "labelled", "defaults"]
    ).select(
        "cutoff",
        F.col("running_loans").alias("n_loans"),
        (F.col("running_loans") / F.col("total_loans")).alias("loan_share"),
        F.col("running_lent").alias("total_amount"),
        F.col("running_labelled").alias("n_labelled"),
        F.try_divide("running_defaults", "running_labelled").alias("default_rate"),
    )
