"""A credit scorecard that bins each loan field into a few bands and sums their points into a score.

Loans are first counted in fine bands with round-number edges. Adjacent bands are merged until the
default rate is monotonic and every band meets a minimum size. A logistic regression on the bands'
weights of evidence (WoE) then keeps correlated fields from double-counting the same risk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models.features import LOAN_FEATURES, valid_or_null
from lendscope.operators.backtest import with_outcomes
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.shaping import with_buckets
from lendscope.schema import LABELS
from lendscope.scratch import cached
from lendscope.session import create_small_dataframe

# A score of 600 corresponds to odds of 50:1 against default, and every additional 20 points doubles the odds.
ANCHOR_POINTS = 600
ANCHOR_ODDS = 50
POINTS_TO_DOUBLE_ODDS = 20

_POINTS_PER_LOG_ODDS = POINTS_TO_DOUBLE_ODDS / math.log(2)
_MIN_BAND_FRACTION = 0.05
_MISSING_BAND = -1
_FINE_EDGES = {
    "credit_score": tuple(range(320, 850, 20)),
    "debt_to_income_ratio": tuple(step / 20 for step in range(1, 20)),
    "payment_history_score": tuple(range(5, 101, 5)),
    "loan_amount": tuple(
        base * 10**power for power in range(1, 6) for base in (10, 15, 20, 30, 50, 75)
    ),
    "interest_rate": tuple(range(2, 15)),
    "loan_duration_days": (90, 270, 540, 900, 1260, 1800),
}


@dataclass(frozen=True)
class Band:
    """A band spanning a field's fine bands ``first`` to ``last`` inclusive, with its labelled loan counts."""

    field: str
    first: int
    last: int
    n_loans: int = 0
    n_defaults: int = 0
    weight_of_evidence: float = 0.0
    points: int = 0

    @property
    def default_rate(self) -> float | None:
        """The observed default rate, or None for an empty band."""
        return self.n_defaults / self.n_loans if self.n_loans else None

    @property
    def bounds(self) -> tuple[float | None, float | None]:
        """The inclusive lower and exclusive upper bounds of a numeric band; None where unbounded."""
        if self.first == _MISSING_BAND or self.field in LABELS:
            return None, None
        edges = (None, *map(float, _FINE_EDGES[self.field]), None)
        return edges[self.first], edges[self.last + 1]

    @property
    def label(self) -> str:
        """A human-readable description of the band."""
        if self.first == _MISSING_BAND:
            return "missing or invalid"
        if self.field in LABELS:
            return LABELS[self.field][self.first]
        lower, upper = self.bounds
        if lower is None:
            return "any value" if upper is None else f"below {upper:g}"
        return (
            f"{lower:g} or more" if upper is None else f"{lower:g} to below {upper:g}"
        )

    def joined(self, next_band: Band) -> Band:
        """Return this band merged with the next one."""
        n_loans = self.n_loans + next_band.n_loans
        n_defaults = self.n_defaults + next_band.n_defaults
        return Band(self.field, self.first, next_band.last, n_loans, n_defaults)


@dataclass(frozen=True)
class Scorecard:
    """Bands that cover every value of every field. A higher score means lower risk."""

    bands: Sequence[Band]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the scorecard as a DataFrame with one row per band."""
        rows = [
            (field, band_no, band.label, *band.bounds, band.n_loans, band.n_defaults)
            + (band.default_rate, band.weight_of_evidence, band.points)
            for field, bands in groupby(self.bands, lambda band: band.field)
            for band_no, band in enumerate(bands)
        ]
        schema = (
            "field string, band_no int, band string, lower_bound double, upper_bound double, n_loans bigint,"
            " n_defaults bigint, default_rate double, weight_of_evidence double, points int"
        )
        return create_small_dataframe(spark, rows, schema)

    def apply(self, loans: DataFrame, n_reasons: int = 3) -> DataFrame:
        """Add each loan's ``scorecard_points``, the implied ``default_probability``, and ``reasons``.

        The reason codes are the fields that score furthest below their best band, largest shortfall first.
        """
        max_points = {
            field: max(band.points for band in bands)
            for field, bands in groupby(self.bands, lambda b: b.field)
        }
        points = dict(
            zip(max_points, _lookup_band_values(self.bands, "points"), strict=True)
        )
        gaps = F.array(
            *(
                F.struct(
                    (points[f] - max_points[f]).alias("gap"), F.lit(f).alias("field")
                )
                for f in max_points
            )
        )
        reasons = F.filter(
            F.slice(F.sort_array(gaps), 1, n_reasons), lambda entry: entry["gap"] < 0
        )
        odds = (
            F.exp((F.col("scorecard_points") - ANCHOR_POINTS) / _POINTS_PER_LOG_ODDS)
            * ANCHOR_ODDS
        )
        return (
            _with_fine_bands(loans)
            .withColumns(
                {
                    "scorecard_points": sum(points.values()),
                    "reasons": F.array_join(reasons["field"], ","),
                }
            )
            .select(
                *loans.columns,
                "scorecard_points",
                (1 / (odds + 1)).alias("default_probability"),
                "reasons",
            )
        )


def learn_scorecard(loans: DataFrame, outcomes: DataFrame) -> Scorecard:
    """Fit bands and points on the labelled loans. Unless both classes are present, all loans get the same score."""
    band_cols = [f"_band_{field}" for field in LOAN_FEATURES]
    labelled = with_outcomes(loans, outcomes, "inner")
    examples = _with_fine_bands(labelled).select(
        F.col("defaulted").cast("int").alias("label"), *band_cols
    )
    with cached(examples):
        by_band = examples.unpivot("label", band_cols, "column", "level").groupBy(
            "column", "level"
        )
        counts = {
            (column, level): totals
            for column, level, *totals in by_band.agg(
                F.count("*"), F.sum("label")
            ).collect()
        }
        n_loans, n_defaults = (
            sum(count[i] for count in counts.values()) // len(band_cols) for i in (0, 1)
        )
        bands = [
            replace(
                band, weight_of_evidence=_weight_of_evidence(band, n_loans, n_defaults)
            )
            for field in LOAN_FEATURES
            for band in _build_bands(field, counts)
        ]
        slopes, log_odds = np.zeros(len(band_cols)), math.log(
            (n_loans - n_defaults + 0.5) / (n_defaults + 0.5)
        )
        if 0 < n_defaults < n_loans:
            slopes, log_odds = _fit_log_odds(examples, bands)

    base_points = (
        ANCHOR_POINTS + (log_odds - math.log(ANCHOR_ODDS)) * _POINTS_PER_LOG_ODDS
    ) / len(band_cols)
    points_per_woe = dict(
        zip(LOAN_FEATURES, (slopes * _POINTS_PER_LOG_ODDS).tolist(), strict=True)
    )
    return Scorecard(
        [
            replace(
                band,
                points=round(
                    base_points + points_per_woe[band.field] * band.weight_of_evidence
                ),
            )
            for band in bands
        ]
    )


def _with_fine_bands(loans: DataFrame) -> DataFrame:
    """Add ``_band_<field>`` columns holding each field's fine band index or category index."""
    numeric = {
        f"_band_{field}": (valid_or_null(field), edges)
        for field, edges in _FINE_EDGES.items()
    }
    categorical = {
        f"_band_{field}": (
            F.array_position(F.lit(list(values)), F.col(field)) - 1
        ).cast("int")
        for field, values in LABELS.items()
    }
    return (
        with_buckets(nullify_non_finite(loans), numeric)
        .withColumns(categorical)
        .fillna(_MISSING_BAND, [*numeric, *categorical])
    )


def _build_bands(field: str, counts: dict[tuple[str, int], list[int]]) -> list[Band]:
    """Return a field's missing-value band, followed by its category bands or merged numeric bands."""
    n_levels = len(LABELS[field]) if field in LABELS else len(_FINE_EDGES[field]) + 1
    missing, *fine_bands = (
        Band(field, level, level, *counts.get((f"_band_{field}", level), ()))
        for level in range(_MISSING_BAND, n_levels)
    )
    if field in LABELS:
        return [missing, *fine_bands]
    candidates = (
        _merge_monotonic_bands(fine_bands, direction) for direction in (1, -1)
    )
    best = max(
        candidates,
        key=lambda bands: sum(
            band.n_defaults * (band.default_rate or 0) for band in bands
        ),
    )
    return [missing, *best]


def _merge_monotonic_bands(fine_bands: Sequence[Band], direction: int) -> list[Band]:
    """Merge adjacent bands until each meets the minimum size and the default rate strictly rises (1) or falls (-1)."""
    min_loans = max(_MIN_BAND_FRACTION * sum(band.n_loans for band in fine_bands), 1)
    merged: list[Band] = []
    for band in fine_bands:
        while merged and (
            merged[-1].n_loans < min_loans
            or band.n_loans < (min_loans if band.last == fine_bands[-1].last else 1)
            or (band.default_rate - merged[-1].default_rate) * direction <= 0
        ):
            band = merged.pop().joined(band)
        merged.append(band)
    return merged


def _weight_of_evidence(band: Band, n_loans: int, n_defaults: int) -> float:
    """Return the log ratio of band to portfolio odds against default, smoothed towards the portfolio odds."""
    portfolio_odds = (n_loans - n_defaults + 0.5) / (n_defaults + 0.5)
    return math.log(
        (band.n_loans - band.n_defaults + portfolio_odds)
        / (band.n_defaults + 1)
        / portfolio_odds
    )


def _fit_log_odds(
    examples: DataFrame, bands: Sequence[Band]
) -> tuple[np.ndarray, float]:
    """Fit the slopes and intercept of the log-odds against default.

    Slopes are constrained to be non-negative, so a safer band never scores lower.
    """
    woe_features = array_to_vector(
        F.array(_lookup_band_values(bands, "weight_of_evidence"))
    )
    training = examples.select(
        (1 - F.col("label")).alias("label"), woe_features.alias("features")
    )
    lower_bounds = Matrices.dense(1, len(LOAN_FEATURES), [0.0] * len(LOAN_FEATURES))
    model = LogisticRegression(
        lowerBoundsOnCoefficients=lower_bounds, regParam=1e-4, tol=1e-5
    ).fit(training)
    return model.coefficients.toArray(), model.intercept


def _lookup_band_values(bands: Sequence[Band], attribute: str) -> list[Column]:
    """Return one column per field, mapping a loan's fine band index to ``attribute`` of the band containing it."""
    columns = []
    for field, field_bands in groupby(bands, lambda band: band.field):
        lookup = [
            getattr(band, attribute)
            for band in field_bands
            for _ in range(band.first, band.last + 1)
        ]
        columns.append(F.get(F.lit(lookup), F.col(f"_band_{field}") - _MISSING_BAND))
    return columns
