"""Train models and save them for downstream jobs."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.models.default_probability import predict_defaults, train_default_model
from lendscope.models.risk_weights import FittedWeights, fit_risk_weights
from lendscope.operators.duplicates import single_row_loans
from lendscope.operators.scoring import score
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.sources.rule_files import save_rules

logger = logging.getLogger(__name__)


def publish_fitted_rules(
    loans: DataFrame,
    outcomes: DataFrame,
    rules_path: str,
    rules: Rules = DEFAULT_RULES,
    *,
    quantiles: tuple[float, float] = (0.5, 0.8),
) -> FittedWeights:
    """Fit risk weights to the outcomes and save them as scoring rules readable by ``load_rules``.

    The fitted weights change the score scale, so thresholds are recomputed at the given quantiles. By default, about
    50% of scored loans are Low Risk and 20% are High Risk. Nothing is saved if the fit yields no finite weights.
    """
    fitted = fit_risk_weights(loans, outcomes, rules.weighted_fields)
    if fitted.weights is None:
        logger.warning(
            "The %d decided loans do not determine finite weights; no rules saved",
            fitted.n_rows,
        )
    else:
        rules = replace(rules, risk_weights=fitted.weights)
        [(thresholds,)] = (
            score(loans, rules)
            .agg(F.percentile_approx("risk_score", list(quantiles)))
            .collect()
        )
        save_rules(
            loans.sparkSession, replace(rules, risk_thresholds=thresholds), rules_path
        )
    return fitted


def forecast_defaults(
    loans: DataFrame, outcomes: DataFrame, cutoff_date: date, model_path: str
) -> DataFrame:
    """Train and save a model on loans starting before ``cutoff_date``, then reload it to score the newer loans.

    Loans with duplicate IDs are excluded because there is no way to tell which row is correct.
    """
    loans = single_row_loans(loans)
    is_new = F.col("start_date") >= cutoff_date
    train_default_model(loans.filter(~is_new), outcomes).write().overwrite().save(
        model_path
    )
    return predict_defaults(
        LogisticRegressionModel.load(model_path), loans.filter(is_new)
    )
