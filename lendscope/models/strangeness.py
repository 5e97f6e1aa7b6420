"""Anomaly scoring of loan records against the portfolio's joint distribution.

Each field is discretized into a bounded number of levels, and one pass builds all pairwise contingency
tables. These determine the best-fitting dependency tree (Chow and Liu, 1968). A value's surprisal is its
negative log-probability given its parent field. For example, a low rate is normal with a good credit
score but anomalous with a poor one, even though each value passes validation on its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.values import in_domain
from lendscope.operators.cleaning import nullify_non_finite
from lendscope.operators.ordering import running_totals
from lendscope.operators.shaping import with_buckets
from lendscope.schema import ID_FORMATS, LABELS, RANGES
from lendscope.scratch import stage

FieldPair = tuple[str, str]

# Prior weight, in loans, used to smooth each conditional distribution towards the portfolio-wide marginal.
_PRIOR_LOANS = 20


@dataclass(frozen=True)
class _Dependency:
    """A tree edge with the squared excess surprisal of each field level (columns) given its parent's level (rows)."""

    field: str
    parent: str
    penalties: np.ndarray


def rank_by_anomaly_score(loans: DataFrame) -> DataFrame:
    """Add each record's anomaly score (``strangeness``), its descending rank and its top contributing field.

    The score is the L2 norm of the fields' surprisals in excess of their means. With a plain sum,
    many typical values would mask a single gross error.
    """
    discretized, n_levels = _discretize_fields(nullify_non_finite(loans))
    tree = _build_dependency_tree(
        list(n_levels), _build_contingency_tables(discretized, n_levels)
    )

    penalty_lookup = F.lit(np.concatenate([edge.penalties.ravel() for edge in tree]))
    cell_indices = _cells([(edge.parent, edge.field) for edge in tree], n_levels)
    penalties = F.col("_penalties")
    top_field_position = F.array_position(penalties, F.array_max(penalties)).cast("int")
    scored = (
        discretized.select(*loans.columns, cell_indices.alias("_cells"))
        .withColumn(
            "_penalties",
            F.transform("_cells", lambda index: F.get(penalty_lookup, index)),
        )
        .select(
            *loans.columns,
            F.sqrt(F.aggregate(penalties, F.lit(0.0), lambda acc, x: acc + x)).alias(
                "strangeness"
            ),
            F.element_at(
                F.lit([edge.field for edge in tree]), top_field_position
            ).alias("strangest_field"),
        )
    )
    ranked = running_totals(
        stage(scored).withColumn("records", F.lit(1)), "strangeness", ["records"]
    )
    rank = F.col("total_records") - F.col("running_records") + 1
    return ranked.select(
        *loans.columns, "strangeness", rank.alias("strangeness_rank"), "strangest_field"
    )


def _discretize_fields(loans: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the loans with a ``_level_<field>`` column for each field, and the number of levels per field.

    Level 0 encodes a missing value. Values outside a documented range get their own levels.
    """
    bucket_specs = {
        name: (F.col(name), np.linspace(low, math.nextafter(high, math.inf), 15))
        for name, (low, high) in RANGES.items()
    }
    bucket_specs["loan_amount"] = (
        F.col("loan_amount"),
        [math.ulp(0.0), *(2.0**power for power in range(4, 28))],
    )
    bucket_specs["start_year"] = (
        F.year("start_date"),
        [1971, 2000, 2010, *range(2015, 2036), 2050],
    )
    bucket_specs["loan_duration_days"] = (
        F.datediff("end_date", "start_date"),
        [1, *range(30, 1300, 60), 1900, 3700],
    )
    bucketed = with_buckets(
        loans, {f"_level_{name}": spec for name, spec in bucket_specs.items()}
    )

    # Map each field to (zero-based code, maximum code).
    codes = {
        name: (F.col(f"_level_{name}"), len(edges))
        for name, (_, edges) in bucket_specs.items()
    }
    codes |= {name: (in_domain(name), 1) for name in ID_FORMATS}
    codes |= {
        name: (F.array_position(F.lit(list(labels)), F.col(name)), len(labels))
        for name, labels in LABELS.items()
    }
    codes["start_weekday"] = (F.weekday("start_date"), 6)

    levels = {
        f"_level_{name}": F.coalesce(code.cast("int") + 1, F.lit(0))
        for name, (code, _) in codes.items()
    }
    return bucketed.withColumns(levels), {
        name: max_code + 2 for name, (_, max_code) in codes.items()
    }


def _table_offsets(pairs: list[FieldPair], n_levels: Mapping[str, int]) -> list[int]:
    """Return the offset of each pair's table in a flat array of all tables, followed by the total length."""
    return list(accumulate((n_levels[x] * n_levels[y] for x, y in pairs), initial=0))


def _cells(pairs: list[FieldPair], n_levels: Mapping[str, int]) -> Column:
    """Return a record's index into the flattened tables for each field pair."""
    offsets = dict(zip(pairs, _table_offsets(pairs, n_levels)[:-1], strict=True))
    return F.array(
        *(
            F.expr(f"{offsets[x, y]} + _level_{x} * {n_levels[y]} + _level_{y}")
            for x, y in pairs
        )
    )


def _build_contingency_tables(
    discretized: DataFrame, n_levels: Mapping[str, int]
) -> dict[FieldPair, np.ndarray]:
    """Return the contingency table of record counts for each ordered pair of fields."""
    pairs = list(combinations(n_levels, 2))
    offsets = _table_offsets(pairs, n_levels)
    flat_counts = np.zeros(offsets[-1])
    cells = discretized.select(F.explode(_cells(pairs, n_levels)).alias("cell"))
    for cell, count in cells.groupBy("cell").count().collect():
        flat_counts[cell] = count
    flat_tables = dict(zip(pairs, np.split(flat_counts, offsets[1:-1]), strict=True))
    tables = {
        (x, y): flat_table.reshape(n_levels[x], n_levels[y])
        for (x, y), flat_table in flat_tables.items()
    }
    return tables | {(y, x): table.T for (x, y), table in tables.items()}


def _build_dependency_tree(
    fields: list[str], tables: dict[FieldPair, np.ndarray]
) -> list[_Dependency]:
    """Build the maximum spanning tree weighted by mutual information. The root is its own parent."""
    root, other = fields[:2]
    root_counts = tables[root, other].sum(axis=1)
    tree = [
        _build_dependency(
            root,
            root,
            np.diag(root_counts),
            np.tile(_smoothed_probabilities(root_counts), (len(root_counts), 1)),
        )
    ]
    mutual_info = {pair: _mutual_information(table) for pair, table in tables.items()}
    while len(tree) < len(fields):
        visited = {edge.field for edge in tree}
        parent, field = max(
            ((x, y) for x, y in tables if x in visited and y not in visited),
            key=mutual_info.get,
        )
        table = tables[parent, field]
        smoothed = table + _PRIOR_LOANS * _smoothed_probabilities(table.sum(axis=0))
        tree.append(
            _build_dependency(
                field, parent, table, smoothed / smoothed.sum(axis=1, keepdims=True)
            )
        )
    return tree


def _build_dependency(
    field: str, parent: str, table: np.ndarray, probabilities: np.ndarray
) -> _Dependency:
    surprisal = -np.log(probabilities)
    mean_surprisal = (table * surprisal).sum() / max(table.sum(), 1)
    return _Dependency(field, parent, np.maximum(surprisal - mean_surprisal, 0) ** 2)


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    return (counts + 1 / len(counts)) / (counts.sum() + 1)


def _mutual_information(table: np.ndarray) -> float:
    expected_counts = np.outer(table.sum(axis=1), table.sum(axis=0)) / max(
        table.sum(), 1
    )
    nonzero = table > 0
    return float(table[nonzero] @ np.log(table[nonzero] / expected_counts[nonzero]))
