"""Merge all sources and the change feed into one current record per loan, with row count reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.changes import is_delete
from lendscope.operators.cleaning import standardize, cast_loan_columns
from lendscope.operators.duplicates import by_completeness
from lendscope.operators.hot_keys import reduce_per_key
from lendscope.operators.shaping import aggregate_to_rows
from lendscope.schema import ID_FORMATS, LOAN_COLUMNS
from lendscope.scratch import stage

FEED_SOURCE = "feed"


@dataclass(frozen=True)
class Mastering:
    """Staged tables of all standardized source rows (``gathered``) and each loan's master record (``winners``).

    The latest change in the feed takes precedence over all other sources. Otherwise, the most complete row from the
    highest-priority source is used. Selection uses a min aggregate, so hot-key duplicates are reduced before the shuffle.
    """

    source_names: Sequence[str]
    gathered: DataFrame
    winners: DataFrame

    @classmethod
    def of(cls, changes_df: DataFrame, sources: Mapping[str, DataFrame]) -> Mastering:
        """Deduplicate the change feed and merge it with ``sources``, which are ordered highest priority first."""
        union_df = reduce_per_key(
            changes_df, ["update_id"], lambda df: df.dropDuplicates(["update_id"])
        )
        union_df = union_df.withColumn("rank", F.lit(0))
        for rank, source_df in enumerate(sources.values(), 1):
            typed_df = cast_loan_columns(source_df, add_absent=True).select(
                *LOAN_COLUMNS, F.lit(rank).alias("rank")
            )
            union_df = union_df.unionByName(typed_df, allowMissingColumns=True)
        names = [FEED_SOURCE, *sources]
        standardized_df = stage(standardize(union_df))

        latest_first = -F.unix_micros("changed_at"), F.bitwise_not("update_id")
        is_deleted = F.coalesce(is_delete(), F.lit(False)).alias("deleted")
        sort_key = F.struct(
            "rank",
            *latest_first,
            by_completeness(LOAN_COLUMNS[1:]).alias("row"),
            is_deleted,
        )
        rows_by_source = F.array(
            *(F.count_if(F.col("rank") == rank) for rank in range(len(names)))
        )
        agg_exprs = F.min(sort_key).alias("best"), rows_by_source.alias(
            "rows_by_source"
        )
        valid_df = standardized_df.filter(_has_valid_loan_id())
        master_df = reduce_per_key(
            valid_df, ["loan_id"], lambda df: df.groupBy("loan_id").agg(*agg_exprs)
        )
        value_cols = (f"best.row.{name}" for name in LOAN_COLUMNS[1:])
        master_df = master_df.select(
            "loan_id", *value_cols, "best.rank", "best.deleted", "rows_by_source"
        )
        return cls(names, standardized_df, stage(master_df))

    def loans(self) -> DataFrame:
        """Return non-deleted master records with their ``source_name`` and row count across all sources (``n_rows``)."""
        n_rows = sum(
            F.get("rows_by_source", rank) for rank in range(len(self.source_names))
        )
        return self.winners.filter(~F.col("deleted")).select(
            *LOAN_COLUMNS, self._source_name(), n_rows.alias("n_rows")
        )

    def rejected(self) -> DataFrame:
        """Return the full rows whose loan ID is invalid after standardization, with their ``source_name``."""
        return (
            self.gathered.filter(~_has_valid_loan_id())
            .select(self._source_name(), "*")
            .drop("rank")
        )

    def accounts(self) -> DataFrame:
        """Reconcile each source's input row count into rejected, superseded, deleted and kept rows.

        If the feed deletes a loan, all of its rows count as deleted in their respective sources.
        """
        rejected_counts = dict(
            self.gathered.filter(~_has_valid_loan_id())
            .groupBy("rank")
            .count()
            .collect()
        )

        def build_source_counts(rank: int) -> dict[str, Column | str]:
            n_rows = F.get("rows_by_source", rank)
            n_rejected = F.lit(rejected_counts.get(rank, 0)).cast("bigint")
            n_valid = F.zeroifnull(F.sum(n_rows))
            n_deleted = F.zeroifnull(F.sum(F.when(F.col("deleted"), n_rows)))
            n_kept = F.count_if(~F.col("deleted") & (F.col("rank") == rank))
            return {
                "source_name": self.source_names[rank],
                "n_gathered": n_valid + n_rejected,
                "n_rejected": n_rejected,
                "n_superseded": n_valid - n_deleted - n_kept,
                "n_deleted": n_deleted,
                "n_kept": n_kept,
            }

        return aggregate_to_rows(
            self.winners, map(build_source_counts, range(len(self.source_names)))
        )

    def _source_name(self) -> Column:
        return F.get(F.lit(list(self.source_names)), "rank").alias("source_name")


def _has_valid_loan_id() -> Column:
    return F.coalesce(
        F.col("loan_id").rlike(rf"\A{ID_FORMATS['loan_id'].prefix}[0-9]+\z"),
        F.lit(False),
    )
