from __future__ import annotations

import math

import pytest

from lendscope import DEFAULT_RULES, Rules, load_rules
from lendscope.sources.rule_files import save_rules


@pytest.mark.parametrize(
    "settings",
    [
        {"required_fields": "loan_id"},
        {"risk_weights": {"loan_amount": math.nan}},
        {"risk_weights": {"loan_amount": None}},
        {"risk_thresholds": (70, 30)},
        {"outlier_sigmas": 0},
    ],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        Rules(**settings)


def test_saved_rules_round_trip_and_overwrite_existing_file(spark, tmp_path):
    rules = Rules(
        required_fields=["b", "a"],
        risk_weights={"z": 0.1, "y": -1 / 3},
        risk_thresholds=(1, 2),
    )
    path = str(tmp_path / "rules.json")
    save_rules(spark, DEFAULT_RULES, path)
    save_rules(spark, rules, path)
    assert load_rules(spark, path) == rules


def test_yaml_rules_preserve_order_and_fall_back_to_defaults(spark, tmp_path, caplog):
    pytest.importorskip("yaml")
    path = tmp_path / "rules.yml"
    path.write_text(
        "owner: risk team\nrisk_weights:\n  loan_amount: 1\n  credit_score: -0.5\n"
    )
    rules = load_rules(spark, str(path))
    assert rules.risk_weights == (("loan_amount", 1.0), ("credit_score", -0.5))
    assert rules.required_fields == DEFAULT_RULES.required_fields
    assert "owner" in caplog.text
