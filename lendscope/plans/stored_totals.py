"""Materialized per-group loan aggregates, updated incrementally from a ``LoanStore``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.functions.dates import month_label
from lendscope.operators.totals import (
    METRIC_COLUMNS,
    TOTALS_SCHEMA,
    merge_totals_exprs,
    aggregate_loan_totals,
    with_figures,
)
from lendscope.plans.loan_store import LoanStore
from lendscope.sources.versions import VersionedTable

# Limits the number of small delta directories that a reader has to open.
_VERSIONS_PER_SNAPSHOT = 16


class StoredTotals:
    """Loan count, total amount, mean score and mean duration, grouped by a string expression.

    Each store version is applied exactly once and, between snapshots, writes only the affected groups.
    Each row stores exact sums alongside its metrics to support later incremental updates.
    """

    def __init__(
        self, store: LoanStore, path: str, name: str, group_expr: Column
    ) -> None:
        self.store = store
        self._name = name
        self._group = group_expr.alias(name)
        metrics_ddl = ", ".join(f"{metric} double" for metric in METRIC_COLUMNS)
        schema = StructType.fromDDL(
            f"{name} string, version int, {metrics_ddl}, {TOTALS_SCHEMA}"
        )
        self._table = VersionedTable(store.spark, path, schema)

    @classmethod
    def by_month(cls, store: LoanStore, path: str) -> StoredTotals:
        """Create totals grouped by ``start_month``."""
        return cls(store, path, "start_month", month_label("start_date"))

    @classmethod
    def by_category(cls, store: LoanStore, path: str) -> StoredTotals:
        """Create totals grouped by ``risk_category``."""
        return cls(store, path, "risk_category", F.col("risk_category"))

    def refresh(self) -> None:
        """Apply all pending store versions, including any missed by an interrupted run."""
        applied_version = self._table.latest_version()
        latest_version = self.store.version()
        if applied_version is None:
            initial_totals = with_figures(
                aggregate_loan_totals(self.store.read(latest_version), self._group)
            )
            self._table.write_snapshot(
                latest_version,
                initial_totals.withColumn("version", F.lit(latest_version)),
            )
            return
        for version in range(applied_version + 1, latest_version + 1):
            deltas = aggregate_loan_totals(
                self.store.movements(version), self._group, sign=F.col("sign")
            )
            combined = (
                self._current()
                .drop(*METRIC_COLUMNS)
                .unionByName(deltas.withColumn("version", F.lit(version)))
            )
            merged_totals = combined.groupBy(self._name).agg(
                F.max("version").alias("version"), *merge_totals_exprs()
            )
            updated_totals = with_figures(merged_totals)
            if version % _VERSIONS_PER_SNAPSHOT == 0:
                self._table.write_snapshot(version, updated_totals)
            else:
                self._table.append(
                    version, updated_totals.filter(F.col("version") == version)
                )

    def read(self) -> DataFrame:
        """Return the stored metrics for each non-empty group, excluding null group keys."""
        groups = self._current().filter(
            F.isnotnull(self._name) & (F.col("n_loans") > 0)
        )
        return groups.select(self._name, "n_loans", *METRIC_COLUMNS).fillna(
            {"total_amount": 0.0}
        )

    def _current(self) -> DataFrame:
        df = self._table.rows()
        return df.groupBy(self._name).agg(
            *(F.max_by(name, "version").alias(name) for name in df.columns[1:])
        )
