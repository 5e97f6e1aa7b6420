"""Generate reproducible synthetic loan data of any size for load testing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.draws import KeyedRandom
from lendscope.functions.values import clip, format_id
from lendscope.schema import DECIMALS, ID_FORMATS, LOAN_COLUMNS, RANGES

DEFAULT_SEED = 42

# Distribution parameters for the synthetic data. Normal distributions are (mean, standard deviation).
FIRST_START = date(2023, 1, 1)
LAST_START = date(2024, 1, 1)
TERMS_IN_DAYS = (180, 365, 730, 1095)
LOG_AMOUNT_PARAMS = (9.0, 1.0)
NORMAL_DISTRIBUTION_PARAMS = {
    "interest_rate": (5.0, 2.0),
    "credit_score": (700.0, 100.0),
    "debt_to_income_ratio": (0.4, 0.2),
    "payment_history_score": (85.0, 15.0),
}
LABEL_PROBABILITIES = {
    "payment_frequency": {"MONTHLY": 0.7, "WEEKLY": 0.1, "BIWEEKLY": 0.2},
    "loan_purpose": {
        "DEBT_CONSOLIDATION": 0.4,
        "HOME_IMPROVEMENT": 0.2,
        "MAJOR_PURCHASE": 0.2,
        "BUSINESS": 0.1,
        "EDUCATION": 0.1,
    },
}

# Injected data quality issues: missing credit scores, and outlier amounts that are five times too large.
MISSING_SCORE_RATE = 0.02
OUTLIER_SHARE, OUTLIER_FACTOR = 0.01, 5.0

_ROWS_PER_PARTITION = 2_000_000


def generate_synthetic_loans(
    spark: SparkSession,
    n_loans: int,
    seed: int = DEFAULT_SEED,
    *,
    partitions: int | None = None,
) -> DataFrame:
    """Generate loans 0 to ``n_loans - 1``. Each row depends only on the seed and its index."""
    if n_loans < 0:
        raise ValueError(f"Cannot generate {n_loans} loans")
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, n_loans // _ROWS_PER_PARTITION
    )
    rng = KeyedRandom(seed, F.col("id"))
    n_start_dates = (LAST_START - FIRST_START).days + 1

    base_cols = {
        name: format_id(F.col("id").cast("string"), id_format)
        for name, id_format in ID_FORMATS.items()
    }
    base_cols |= {
        name: rng.choice(name, probabilities)
        for name, probabilities in LABEL_PROBABILITIES.items()
    }
    base_cols |= {
        name: _round_to_precision(rng.normal(name, *params), name)
        for name, params in NORMAL_DISTRIBUTION_PARAMS.items()
    }
    base_cols["loan_amount"] = _round_to_precision(
        F.exp(rng.normal("loan_amount", *LOG_AMOUNT_PARAMS)), "loan_amount"
    )
    base_cols["start_date"] = F.date_add(
        F.lit(FIRST_START), rng.integer("start_date", n_start_dates)
    )

    term_days = F.get(
        F.lit(list(TERMS_IN_DAYS)), rng.integer("term", len(TERMS_IN_DAYS))
    )
    amount_multiplier = F.when(
        rng.uniform("outlier") < OUTLIER_SHARE, OUTLIER_FACTOR
    ).otherwise(1.0)
    final_cols = {
        name: clip(F.col(name), *RANGES[name]) for name in NORMAL_DISTRIBUTION_PARAMS
    }
    final_cols["end_date"] = F.date_add("start_date", term_days)
    final_cols["loan_amount"] = _round_to_precision(
        F.col("loan_amount") * amount_multiplier, "loan_amount"
    )
    final_cols["credit_score"] = F.when(
        rng.uniform("missing") >= MISSING_SCORE_RATE, final_cols["credit_score"]
    )

    ids_df = spark.range(0, n_loans, numPartitions=partitions)
    return ids_df.withColumns(base_cols).withColumns(final_cols).select(*LOAN_COLUMNS)


def _round_to_precision(value: Column, column_name: str) -> Column:
    scale = 10.0 ** DECIMALS[column_name]
    return F.rint(value * scale) / scale + 0.0
