"""Configuration for validation and scoring."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from lendscope.schema import HIGH_RISK


@dataclass(frozen=True)
class Rules:
    """Validation and scoring rules. The defaults are the lender's standard configuration.

    Attributes:
        required_fields: Columns that must be non-null to pass validation.
        numerical_fields: Columns to check for outliers.
        risk_weights: Column-to-weight mapping, or (column, weight) pairs. Terms are summed in this
            order, which affects floating-point rounding and thus the category of a score at a threshold.
        risk_thresholds: Inclusive upper score bounds for Low Risk and Medium Risk.
        outlier_sigmas: Number of standard deviations from the mean beyond which a value is an outlier.
        unscored_category: Risk category assigned to loans with a missing value in any weighted field.
    """

    required_fields: Sequence[str] = (
        "loan_id",
        "customer_id",
        "loan_amount",
        "start_date",
        "end_date",
        "interest_rate",
        "payment_frequency",
    )
    numerical_fields: Sequence[str] = (
        "loan_amount",
        "interest_rate",
        "credit_score",
        "debt_to_income_ratio",
    )
    risk_weights: Sequence[tuple[str, float]] | Mapping[str, float] = (
        ("credit_score", -0.4),
        ("debt_to_income_ratio", 0.3),
        ("payment_history_score", -0.2),
        ("loan_amount", 0.1),
    )
    risk_thresholds: tuple[float, float] = (30.0, 70.0)
    outlier_sigmas: float = 3.0
    unscored_category: str = HIGH_RISK

    def __post_init__(self) -> None:
        for setting in ("required_fields", "numerical_fields"):
            column_names = getattr(self, setting)
            if isinstance(column_names, str):
                raise ValueError(
                    f"{setting} must be a list of column names, not the text {column_names!r}"
                )
            object.__setattr__(self, setting, tuple(dict.fromkeys(column_names)))

        weights = self.risk_weights
        weight_pairs = list(
            weights.items() if isinstance(weights, Mapping) else weights
        )
        for name, weight in weight_pairs:
            if weight is None or not math.isfinite(float(weight)):
                raise ValueError(
                    f"The weight of {name} must be a finite number, not {weight}"
                )
        object.__setattr__(
            self,
            "risk_weights",
            tuple((name, float(weight)) for name, weight in weight_pairs),
        )

        low, medium = map(float, self.risk_thresholds)
        if not low <= medium:
            raise ValueError(f"risk_thresholds must ascend, got {low} and {medium}")
        object.__setattr__(self, "risk_thresholds", (low, medium))

        if not self.outlier_sigmas > 0:
            raise ValueError(
                f"outlier_sigmas must be positive, got {self.outlier_sigmas}"
            )

    @property
    def weighted_fields(self) -> tuple[str, ...]:
        """The distinct columns required for scoring, in ``risk_weights`` order."""
        return tuple(dict.fromkeys(name for name, _ in self.risk_weights))


DEFAULT_RULES = Rules()
