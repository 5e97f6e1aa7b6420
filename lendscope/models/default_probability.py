"""Estimate the probability of default from all loan features, or calibrate it from the risk score alone."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.models.features import LOAN_FEATURES, with_features
from lendscope.operators.backtest import with_outcomes
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.scratch import cached, materialize
from lendscope.session import create_small_dataframe

# Keeps the coefficients of rare indicators finite without noticeably shrinking the others.
_REG_PARAM = 1e-3


def train_default_model(
    loans: DataFrame, outcomes: DataFrame
) -> LogisticRegressionModel:
    """Fit a logistic regression on the labelled loans, including those with missing values.

    Adds one all-null row of weight 0.5 per class as a prior, so a portfolio without defaults still yields a model.
    """
    labelled = with_outcomes(nullify_non_finite(loans), outcomes, "inner").drop(
        "loan_id", "customer_id"
    )
    examples = labelled.withColumns(
        {"label": F.col("defaulted").cast("double"), "weight": F.lit(1.0)}
    )
    prior = create_small_dataframe(
        loans.sparkSession, [(0.0, 0.5), (1.0, 0.5)], "label double, weight double"
    )
    with cached(examples.unionByName(prior, allowMissingColumns=True)) as training:
        regression = LogisticRegression(
            weightCol="weight", regParam=_REG_PARAM, tol=1e-5, family="binomial"
        )
        return regression.fit(with_features(training, LOAN_FEATURES))


def predict_defaults(model: LogisticRegressionModel, loans: DataFrame) -> DataFrame:
    """Add each loan's ``default_probability``."""
    predictions = model.transform(
        with_features(nullify_non_finite(loans), LOAN_FEATURES)
    )
    return predictions.select(
        *loans.columns,
        F.get(vector_to_array("probability"), 1).alias("default_probability"),
    )


def calibration_table(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fit a non-decreasing default probability for each integer risk score using isotonic regression."""
    score_counts = materialize(
        with_outcomes(scored.filter(F.isnotnull("risk_score")), outcomes, "inner")
        .groupBy(F.floor("risk_score").alias("score_step"))
        .agg(F.count("*").alias("n_loans"), F.count_if("defaulted").alias("n_defaults"))
    )
    default_rate = F.col("n_defaults") / F.col("n_loans")
    if score_counts.isEmpty():
        return score_counts.withColumn("default_probability", default_rate)
    training = score_counts.withColumns(
        {"features": F.col("score_step").cast("double"), "label": default_rate}
    )
    model = IsotonicRegression(
        weightCol="n_loans", predictionCol="default_probability"
    ).fit(training)
    return model.transform(training).select(
        *score_counts.columns, "default_probability"
    )
