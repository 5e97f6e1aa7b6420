"""Rescore loans with alternative weights, standardized inputs or imputed values."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from lendscope.functions.money import total_amount
from lendscope.functions.risk import risk_category, weighted_sum
from lendscope.functions.values import any_null
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.joins import lookup_join
from lendscope.operators.moments import compute_table_moments
from lendscope.operators.ordering import medians, value_counts
from lendscope.operators.scoring import score, get_score_inputs
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.scratch import materialize

logger = logging.getLogger(__name__)

# Stored weights are inlined in the query plan, which limits how many one run can handle.
_MAX_STORED_WEIGHTS = 10_000


def load_weight_sets(
    rules_df: DataFrame, loan_schema: StructType, base: Rules = DEFAULT_RULES
) -> dict[str, Rules]:
    """Return a copy of ``base`` for each stored weight set, with the weights in ``rule_id`` order.

    A set is skipped with a warning if any weight is null, is non-finite or does not refer to a numeric loan column.
    """
    weights = (
        rules_df.filter(F.col("rule_kind") == "risk_weights")
        .orderBy("rule_id")
        .take(_MAX_STORED_WEIGHTS + 1)
    )
    if len(weights) > _MAX_STORED_WEIGHTS:
        raise ValueError(
            f"More than {_MAX_STORED_WEIGHTS} stored weights; compare the sets in several runs"
        )

    numeric_cols = {
        field.name for field in loan_schema if isinstance(field.dataType, NumericType)
    }
    weight_sets = defaultdict(list)
    invalid_sets = set()
    for entry in weights:
        if entry.column_name not in numeric_cols:
            reason = "is not a numeric column of the loans"
        elif entry.weight is None or not math.isfinite(entry.weight):
            reason = "has no weight"
        else:
            weight_sets[entry.rule_set].append((entry.column_name, entry.weight))
            continue
        logger.warning(
            "Leaving out rule set %s: %s %s", entry.rule_set, entry.column_name, reason
        )
        invalid_sets.add(entry.rule_set)
    return {
        name: replace(base, risk_weights=pairs)
        for name, pairs in weight_sets.items()
        if name not in invalid_sets
    }


def category_migrations(
    loans_df: DataFrame, rule_sets: Mapping[str, Rules], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate loan counts and amounts by current and new category for each alternative rule set, in one scan."""
    scored_df = score(loans_df, rules)
    categories = [
        risk_category(
            weighted_sum(rule_set.risk_weights, get_score_inputs(scored_df, rule_set)),
            rule_set,
        )
        for rule_set in rule_sets.values()
    ]
    migrations_df = scored_df.select(
        "risk_category",
        "loan_amount",
        F.posexplode(F.array(categories).cast("array<string>")).alias(
            "rule_set", "new_category"
        ),
    )
    return (
        migrations_df.groupBy("rule_set", "risk_category", "new_category")
        .agg(F.count("*").alias("n_loans"), total_amount().alias("total_amount"))
        .withColumn(
            "rule_set", F.get(F.lit(list(rule_sets)).cast("array<string>"), "rule_set")
        )
    )


def standardized_scores(loans_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score loans and add ``standardized_score``, which applies the same weights to the factors' z-scores."""
    scored_df = score(loans_df, rules)
    moments = compute_table_moments(scored_df, rules.weighted_fields)
    z_scores = {
        name: moments[name].z_score(value)
        for name, value in get_score_inputs(scored_df, rules).items()
    }
    return scored_df.withColumn(
        "standardized_score", weighted_sum(rules.risk_weights, z_scores)
    )


def rescore_with_medians(
    loans_df: DataFrame, group_col: str = "loan_purpose", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score the unscorable loans after imputing nulls with the exact group median, falling back to the global median."""
    factors = rules.weighted_fields
    inputs = (
        value.alias(name) for name, value in get_score_inputs(loans_df, rules).items()
    )
    loans_df = nullify_non_finite(loans_df.select("loan_id", group_col, *inputs))

    counts_df = materialize(value_counts(loans_df, factors, by=[group_col]))
    scoped_df = counts_df.withColumn("book_wide", F.explode(F.lit([False, True])))
    scoped_df = scoped_df.withColumn(
        group_col, F.when(~F.col("book_wide"), F.col(group_col))
    )
    medians_df = materialize(
        medians(scoped_df, ["book_wide", group_col, "column_name"])
        .groupBy("book_wide", group_col)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column_name", "median"))).alias(
                "medians"
            )
        )
    )
    global_row = medians_df.filter("book_wide").first()
    global_medians = global_row.medians if global_row else {}

    unscorable_df = lookup_join(
        loans_df.filter(any_null(factors)),
        medians_df.filter(~F.col("book_wide")),
        [group_col],
    )
    values = {
        name: F.coalesce(name, F.col("medians")[name], F.lit(global_medians.get(name)))
        for name in factors
    }
    n_imputed = sum(
        (F.isnull(name) & F.isnotnull(value)).cast("int")
        for name, value in values.items()
    )
    imputed_df = unscorable_df.select(
        "loan_id",
        group_col,
        *(value.alias(name) for name, value in values.items()),
        n_imputed.alias("n_filled"),
    )
    return score(imputed_df, rules).select(
        *imputed_df.columns, "risk_score", "risk_category"
    )
