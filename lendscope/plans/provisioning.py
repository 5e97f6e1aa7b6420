"""Batch job that computes loan loss provisions."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.provisions import (
    LOSS_GIVEN_DEFAULT,
    expected_losses,
    build_loan_snapshot,
)
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.session import create_small_dataframe
from lendscope.sources.files import save_json, save_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Provisions:
    """A run's output tables, read back from storage, and counts of loans with no computable provision."""

    loans: DataFrame
    totals: DataFrame
    n_unusable: int
    n_without_probability: int


def publish_provisions(
    loans: DataFrame,
    outcomes: DataFrame,
    reporting_date: date,
    output_dir: str,
    *,
    loss_given_default: float = LOSS_GIVEN_DEFAULT,
    rules: Rules = DEFAULT_RULES,
) -> Provisions:
    """Save ``loans.parquet``, their ``totals.parquet`` per category and ``gaps.json``, replacing earlier ones.

    The gaps are the loans whose amount or dates are unusable, and the running ones that got no probability.
    """
    snapshot = build_loan_snapshot(loans, outcomes, reporting_date, rules)
    loan_provisions = save_table(
        expected_losses(snapshot, loss_given_default), f"{output_dir}/loans.parquet"
    )
    totals = loan_provisions.groupBy("risk_category").agg(
        F.count("*").alias("n_loans"),
        F.count_if("in_default").alias("n_in_default"),
        F.count_if(F.isnull("default_probability")).alias("n_without_probability"),
        *(
            F.sum(name).alias(name)
            for name in ("exposure", "expected_loss", "lifetime_loss")
        ),
    )
    totals = save_table(totals, f"{output_dir}/totals.parquet")

    gaps = snapshot.filter(~F.col("usable")).count(), sum(
        row.n_without_probability for row in totals.collect()
    )
    schema = "reporting_day date, n_unusable bigint, n_without_probability bigint"
    save_json(
        create_small_dataframe(loans.sparkSession, [(reporting_date, *gaps)], schema),
        f"{output_dir}/gaps.json",
    )
    if any(gaps):
        logger.warning(
            "%d loan(s) are unusable, and %d running one(s) got no default probability",
            *gaps,
        )
    return Provisions(loan_provisions, totals, *gaps)
