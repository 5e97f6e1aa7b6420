"""Portfolio metrics stored as exact sums that support adding and retracting loans incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.money import RetractableSum

_AMOUNTS = RetractableSum("amount")
_SCORES = RetractableSum("score")

_TOTALS_TYPES = {
    "n_loans": "bigint",
    "n_amounts": "bigint",
    "n_scores": "bigint",
    "n_durations": "bigint",
    "duration_sum": "bigint",
    **dict.fromkeys([*_AMOUNTS.columns, *_SCORES.columns], "double"),
}
TOTALS_COLUMNS = tuple(_TOTALS_TYPES)
TOTALS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _TOTALS_TYPES.items()
)
METRIC_COLUMNS = ("total_amount", "avg_risk_score", "avg_duration_days")


def aggregate_loan_totals(
    scored: DataFrame, *keys: Column | str, sign: Column | None = None
) -> DataFrame:
    """Compute the ``TOTALS_COLUMNS`` per group. Rows with a ``sign`` of -1 are subtracted instead of added."""
    sign = F.lit(1) if sign is None else sign
    amount = F.col("loan_amount")
    score = F.col("risk_score")
    duration = F.col("loan_duration_days")
    deltas = {
        "n_loans": sign,
        "n_amounts": F.nvl2(amount, sign, F.lit(0)),
        "n_scores": F.nvl2(score, sign, F.lit(0)),
        "n_durations": F.nvl2(duration, sign, F.lit(0)),
        "duration_sum": duration * sign,
        **_AMOUNTS.entries(amount * sign),
        **_SCORES.entries(score * sign),
    }
    return scored.withColumns(deltas).groupBy(*keys).agg(*merge_totals_exprs())


def merge_totals_exprs() -> list[Column]:
    """Return aggregate expressions that sum each of the ``TOTALS_COLUMNS``."""
    return [F.sum(name).alias(name) for name in TOTALS_COLUMNS]


def with_figures(totals: DataFrame) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` derived from ``TOTALS_COLUMNS``. A metric is null if it has no input values."""
    return totals.withColumns(
        {
            "n_loans": F.coalesce("n_loans", F.lit(0)),
            "total_amount": F.when(F.col("n_amounts") > 0, _AMOUNTS.balance()),
            "avg_risk_score": F.try_divide(_SCORES.balance(), "n_scores"),
            "avg_duration_days": F.try_divide("duration_sum", "n_durations"),
        }
    )
