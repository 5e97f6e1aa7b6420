"""Risk score analysis for a loan portfolio: rankings, drift and factor contributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import month_label, month_start
from lendscope.functions.statistics import has_multiple_values
from lendscope.functions.values import any_null
from lendscope.operators.histograms import Histogram, evaluate_exact_statistic
from lendscope.operators.ordering import running_totals
from lendscope.operators.scoring import weighted_column_name
from lendscope.operators.shaping import explode_records, with_overall_category
from lendscope.rules import DEFAULT_RULES, Rules

# Additive smoothing for the stability index bins, which keeps the logarithm finite for empty bins.
_BIN_PSEUDO_COUNT = 0.5
_BUCKETS_PER_RANK = 4


def percentile_ranks(scored: DataFrame) -> DataFrame:
    """Compute each scored loan's exact descending rank, percentile and decile. Ties share all three values."""
    scores = scored.filter(F.isnotnull("risk_score")).select(
        "loan_id", "risk_score", F.lit(1).alias("n")
    )
    cumulative_count = F.col("running_n")
    n_scores = F.col("total_n")
    return running_totals(scores, "risk_score", ["n"]).select(
        "loan_id",
        "risk_score",
        (n_scores - cumulative_count + 1).alias("risk_rank"),
        (cumulative_count / n_scores).alias("score_percentile"),
        F.ceil(cumulative_count * 10 / n_scores).cast("int").alias("risk_decile"),
    )


def riskiest_by_month(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` loans by risk score for each start month.

    The first scan hashes each month's loan IDs into buckets and finds the maximum score per bucket. Buckets hold
    disjoint loans, so the ``top_n``-th largest maximum is a lower bound on the cutoff score, and only rows at or
    above it are shuffled. The thresholds have one row per calendar month, so they are broadcast.
    """
    score = F.col("risk_score")
    month = month_start("start_date").alias("month")
    valid = scored.filter(~any_null(["loan_id", "start_date", "risk_score"])).select(
        month, "loan_id", score
    )
    bucket = F.pmod(F.xxhash64("loan_id"), _BUCKETS_PER_RANK * top_n)
    bound = F.get(F.sort_array(F.collect_list("best"), asc=False), top_n - 1)
    bounds = (
        valid.groupBy("month", bucket)
        .agg(F.max(score).alias("best"))
        .groupBy("month")
        .agg(bound.alias("bound"))
    )
    candidates = (
        valid.join(F.broadcast(bounds), "month")
        .filter(F.isnull("bound") | (score >= F.col("bound")))
        .groupBy("month", "loan_id")
        .agg(F.max(score).alias("risk_score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("risk_score"), "loan_id")
    )
    top_loans = candidates.withColumn("list_position", rank).filter(
        F.col("list_position") <= top_n
    )
    return top_loans.select(
        month_label("month").alias("start_month"),
        "list_position",
        "loan_id",
        "risk_score",
    )


def score_drift(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the population stability index (PSI) of each start month against the whole portfolio.

    Bin edges are the portfolio's exact score quantiles. Null scores go in an extra bin.
    """

    def compute_quantiles(histogram: Histogram) -> list[float]:
        positions = (
            (histogram.n_values * k + n_bins - 1) // n_bins for k in range(1, n_bins)
        )
        return [histogram.value_at(position) for position in positions if position]

    dated_loans = scored.filter(F.isnotnull("start_date"))
    score = F.col("risk_score")
    bin_edges = evaluate_exact_statistic(
        dated_loans, ["risk_score"], compute_quantiles
    )["risk_score"]
    bin_id = sum(((score > edge).cast("int") for edge in bin_edges), F.lit(0))

    bins = list(range(n_bins + 1))
    monthly_counts = (
        dated_loans.select(
            month_start("start_date").alias("month"),
            F.nvl2(score, bin_id, F.lit(n_bins)).alias("bin"),
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("n_loans"),
            *(F.count_if(F.col("bin") == k).alias(f"bin_{k}") for k in bins),
        )
    )

    def share(bin_count: Column, total_count: Column) -> Column:
        return (bin_count + _BIN_PSEUDO_COUNT) / (
            total_count + _BIN_PSEUDO_COUNT * len(bins)
        )

    def compute_psi_term(name: str) -> Column:
        window = Window.partitionBy()
        p = share(F.col(name), F.col("n_loans"))
        q = share(F.sum(name).over(window), F.sum("n_loans").over(window))
        return (p - q) * F.log(p / q)

    psi = sum(compute_psi_term(f"bin_{k}") for k in bins)
    return monthly_counts.select(
        month_label("month").alias("start_month"),
        "n_loans",
        psi.alias("stability_index"),
    )


def score_contributions(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each factor's mean weighted term and share of score variance, per risk category and overall."""
    score = F.col("risk_score")
    terms = {name: F.col(weighted_column_name(name)) for name in rules.weighted_fields}
    category_stats = (
        with_overall_category(scored.filter(F.isnotnull(score)))
        .groupBy("risk_category")
        .agg(
            F.count("*").alias("n_loans"),
            F.when(has_multiple_values(score), F.var_samp(score)).alias("variance"),
            F.array(*map(F.avg, terms.values())).alias("means"),
            F.array(*(F.covar_samp(term, score) for term in terms.values())).alias(
                "covariances"
            ),
        )
    )
    factor_rows = explode_records(
        {
            "factor": name,
            "n_loans": F.col("n_loans"),
            "mean_term": F.get("means", index),
            "variance_share": F.try_divide(F.get("covariances", index), "variance"),
        }
        for index, name in enumerate(terms)
    )
    return category_stats.select("risk_category", factor_rows)
