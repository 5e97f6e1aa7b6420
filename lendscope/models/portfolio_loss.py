"""Portfolio tail loss under correlated defaults, using the one-factor model (Vasicek, 2002).

A loan defaults if its customer's asset value, a weighted sum of standard normal systematic and idiosyncratic factors,
falls below the quantile of its default probability. Customers are independent given the systematic factor, so one pass
sums the conditional mean and variance of their losses over a grid of factor values. This approximates all but the
largest customers well. Those are simulated individually to capture the concentration risk of a pooled account or a
small portfolio.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.provisions import LOSS_GIVEN_DEFAULT
from lendscope.operators.shaping import with_overall_category
from lendscope.scratch import stage
from lendscope.workers import ship_library

_SYSTEMATIC_FACTOR_GRID = np.linspace(-7, 7, 141)
_N_LARGEST_CUSTOMERS = 200
_N_SIMULATED_YEARS = 1 << 18
_TAIL_RISK_SCHEMA = "risk_category string, one_in_years int, value_at_risk double, expected_shortfall double"


def loss_distribution(
    provisions: DataFrame,
    *,
    one_in_years: Sequence[int] = (10, 100, 1_000),
    correlation: float = 0.15,
    loss_given_default: float = LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Compute value at risk and expected shortfall for each return period, per risk category and overall.

    Loans in default or without a probability are excluded, and a loan with a null ``customer_id`` is treated as its own
    customer. Counts and expected loss are exact. The tail is simulated with a fixed seed, so results are reproducible.

    Args:
        provisions: The result of ``expected_losses``. It has at most 365 probabilities per category, which bounds
            the array collected per customer regardless of its loan count.
        one_in_years: Return periods in years.
        correlation: Asset correlation, the share of asset value variance explained by the systematic factor.
        loss_given_default: Fraction of the exposure lost on default, as used in the provisions.
    """
    ship_library(provisions.sparkSession)
    model = _LossModel(correlation, tuple(one_in_years))
    probability = F.col("default_probability")
    customer_key = F.struct(
        "customer_id",
        F.when(F.isnull("customer_id"), F.col("loan_id")).alias("loan_id"),
    )
    sums = [F.sum(name).alias(name) for name in ("n_loans", "expected_loss", "loss")]
    customers = stage(
        with_overall_category(
            provisions.filter(~F.col("in_default") & F.isnotnull(probability))
        )
        .withColumns(
            {
                "customer": customer_key,
                "n_loans": F.lit(1),
                "loss": loss_given_default * F.col("exposure"),
            }
        )
        .groupBy("risk_category", "customer", probability)
        .agg(*sums)
        .groupBy("risk_category", "customer")
        .agg(
            *sums,
            F.sort_array(
                F.collect_list(F.struct(probability, "loss")), asc=False
            ).alias("steps"),
        )
    )

    # loss * expected_loss approximates the variance of a customer's loss.
    by_size = Window.partitionBy("risk_category").orderBy(
        (F.col("loss") * F.col("expected_loss")).desc(), "customer"
    )
    largest = customers.withColumn("place", F.row_number().over(by_size)).filter(
        F.col("place") <= _N_LARGEST_CUSTOMERS
    )
    keys = ["risk_category", "customer"]
    remaining = customers.join(
        F.broadcast(largest.select(keys)), keys, "left_anti"
    ).select("risk_category", "steps")
    moments = (
        remaining.mapInArrow(
            model.moments_by_state,
            "risk_category string, state long, mean double, variance double",
        )
        .groupBy("risk_category", "state")
        .agg(F.sum("mean").alias("mean"), F.sum("variance").alias("variance"))
    )
    tail_risk = (
        largest.groupBy("risk_category")
        .cogroup(moments.groupBy("risk_category"))
        .applyInArrow(
            lambda largest_group, moments_group: model.tail(
                largest_group, moments_group
            ),
            _TAIL_RISK_SCHEMA,
        )
    )
    return tail_risk.join(
        customers.groupBy("risk_category").agg(*sums), "risk_category"
    ).select(
        "risk_category",
        "one_in_years",
        "n_loans",
        "expected_loss",
        "value_at_risk",
        "expected_shortfall",
    )


@dataclass(frozen=True)
class _LossModel:
    """One-factor loss model. A customer's ``steps`` list its losses in order of default, by descending probability."""

    correlation: float
    one_in_years: tuple[int, ...]

    def moments_by_state(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for category in batch["risk_category"].unique().to_pylist():
                steps = batch["steps"].filter(
                    np.array(batch["risk_category"]) == category
                )
                mean, variance = np.array(list(self._moments(steps))).T
                columns = {
                    "state": np.arange(len(_SYSTEMATIC_FACTOR_GRID)),
                    "mean": mean,
                    "variance": variance,
                }
                yield pa.record_batch(
                    {
                        "risk_category": [category] * len(_SYSTEMATIC_FACTOR_GRID),
                        **columns,
                    }
                )

    def tail(self, largest: pa.Table, moments: pa.Table) -> pa.Table:
        rng = np.random.default_rng(0)
        systematic = _normal_quantiles(
            (np.arange(_N_SIMULATED_YEARS) + 0.5) / _N_SIMULATED_YEARS
        )
        losses = np.zeros(_N_SIMULATED_YEARS)
        for steps in largest.sort_by("place")["steps"]:
            probabilities, amounts = (
                field.to_numpy() for field in steps.values.flatten()
            )
            idiosyncratic = rng.standard_normal(_N_SIMULATED_YEARS, np.float32)
            asset_value = (
                math.sqrt(self.correlation) * systematic
                + math.sqrt(1 - self.correlation) * idiosyncratic
            )
            thresholds = _normal_quantiles(probabilities)
            default_years = np.flatnonzero(asset_value < thresholds[0])
            losses[default_years] += amounts.cumsum()[
                np.searchsorted(-thresholds, -asset_value[default_years]) - 1
            ]
        if len(moments):
            losses += _sample_moment_matched_losses(
                moments.sort_by("state"), systematic, rng
            )

        value_at_risk = np.sort(losses)[::-1][
            [_N_SIMULATED_YEARS // years for years in self.one_in_years]
        ]
        mean_excess = (
            np.array([(losses - loss).clip(0).mean() for loss in value_at_risk])
            * self.one_in_years
        )
        return pa.table(
            {
                "risk_category": [largest["risk_category"][0].as_py()]
                * len(value_at_risk),
                "one_in_years": pa.array(self.one_in_years, pa.int32()),
                "value_at_risk": value_at_risk,
                "expected_shortfall": value_at_risk + mean_excess,
            }
        )

    def _moments(self, steps: pa.ListArray) -> Iterator[tuple[float, float]]:
        """Yield the conditional mean and variance of these customers' total loss at each systematic factor value."""
        probabilities, amounts = (
            field.to_numpy() for field in steps.flatten().flatten()
        )
        n_steps = steps.value_lengths().to_numpy()
        offsets = n_steps.cumsum() - n_steps
        prefix_sums = amounts.cumsum() - amounts
        squared_loss_increments = amounts * (
            2 * (prefix_sums - np.repeat(prefix_sums[offsets], n_steps)) + amounts
        )
        unique_probabilities, inverse = np.unique(probabilities, return_inverse=True)
        thresholds = _normal_quantiles(unique_probabilities)
        for systematic in _SYSTEMATIC_FACTOR_GRID:
            distances = (
                math.sqrt(self.correlation) * systematic - thresholds
            ) / math.sqrt(2 - 2 * self.correlation)
            conditional_pds = np.array([math.erfc(x) / 2 for x in distances.tolist()])[
                inverse
            ]
            means = np.add.reduceat(amounts * conditional_pds, offsets)
            yield means.sum(), (squared_loss_increments * conditional_pds).sum() - (
                means**2
            ).sum()


def _sample_moment_matched_losses(
    moments: pa.Table, systematic: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a scaled Poisson matching the mean and variance: near-normal for many defaults, discrete for few."""
    mean, variance = (
        np.exp(
            np.interp(
                systematic,
                _SYSTEMATIC_FACTOR_GRID,
                np.log(moments[name].to_numpy().clip(1e-100)),
            )
        )
        for name in ("mean", "variance")
    )
    # Round to float32 for reproducibility: floating-point noise in a sum could alter one draw and shift all later ones.
    poisson_rate = (
        np.minimum(mean**2 / variance, 1e15)
        .astype(np.float32)
        .clip(1e-30)
        .astype(float)
    )
    return rng.poisson(poisson_rate) * (mean / poisson_rate)


def _normal_quantiles(probabilities: np.ndarray) -> np.ndarray:
    return np.array(
        list(map(NormalDist().inv_cdf, probabilities.clip(1e-300, 1 - 2**-53).tolist()))
    )
