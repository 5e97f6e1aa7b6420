"""A merge-on-read table of processed loans, updated from batches of changes.

Changes are spread across the table, so copy-on-write would rewrite every file. Instead, a merge appends
only the latest change per loan, recording the version it supersedes. Readers filter out superseded
rows, and ``compact`` removes them permanently. Deletes are retained as tombstones so that an older,
late-arriving change cannot restore a deleted loan.

Snapshots are hash-bucketed and sorted by loan ID, so a small batch reads only the buckets containing its loans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.operators.changes import is_delete, get_latest_changes
from lendscope.operators.cleaning import cast_loan_columns
from lendscope.operators.joins import lookup_join
from lendscope.operators.scoring import SCORE_COLUMNS, score
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.schema import LOAN_COLUMNS, LOAN_SCHEMA
from lendscope.scratch import materialize
from lendscope.sources.paths import escape_glob, mark, glob_paths
from lendscope.sources.versions import BUCKET_COLUMN, VersionedTable

INITIAL_VERSION = 0

_ROWS_PER_BUCKET = 4_000_000
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 65_536
# Name prefix of an empty marker file in the store. The suffix is the bucket count.
_BUCKETS_MARKER = "_BUCKETS_"

_ADDED_COLUMNS = (
    "risk_score double, risk_category string, loan_duration_days int,"
    " update_id bigint, changed_at timestamp, deleted boolean, version int, replaces int"
)


class LoanStore:
    """Versioned store of scored loans at ``path``. Always open it with the same rules, and use one writer at a time.

    Compaction runs automatically every ``compact_every`` merges to limit the number of directories a reader opens.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = DEFAULT_RULES,
        *,
        compact_every: int = 100,
    ) -> None:
        self.spark = spark
        self.rules = rules
        self.compact_every = compact_every
        self._table = VersionedTable(
            spark, path, StructType([*LOAN_SCHEMA, *StructType.fromDDL(_ADDED_COLUMNS)])
        )

    def create(self, book: DataFrame) -> None:
        """Score the loans and write the initial snapshot, unless the store is already initialized."""
        metadata_columns = {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp"),
            "deleted": F.lit(False),
            "version": F.lit(INITIAL_VERSION),
            "replaces": F.lit(None).cast("int"),
        }
        if self._table.latest_version() is None:
            n_buckets = min(
                max(math.ceil(book.count() / _ROWS_PER_BUCKET), _FEWEST_BUCKETS),
                _MOST_BUCKETS,
            )
            mark(self.spark, self._table.path, f"{_BUCKETS_MARKER}{n_buckets}")
            scored = score(cast_loan_columns(book, add_absent=True), self.rules)
            self._write_snapshot(INITIAL_VERSION, scored.withColumns(metadata_columns))

    def version(self) -> int:
        """Return the current version, which is the number of merges that wrote changes."""
        version = self._table.latest_version()
        if version is None:
            raise FileNotFoundError(
                f"No loan store has been created at {self._table.path}"
            )
        return version

    def merge(self, changes: DataFrame) -> None:
        """Apply upserts and deletes that are newer than the stored records. Nothing is written if there are none."""
        version = self.version() + 1
        latest_changes = materialize(get_latest_changes(changes)).withColumn(
            "replaces", F.lit(INITIAL_VERSION)
        )
        if version > INITIAL_VERSION + 1:
            latest_changes = materialize(
                self._newer_than_stored(latest_changes.drop("replaces"))
            )
        if not latest_changes.isEmpty():
            scored = score(latest_changes, self.rules).withColumns(
                {"deleted": is_delete(), "version": F.lit(version)}
            )
            self._table.append(version, scored.drop(BUCKET_COLUMN))
            if version - self._table.latest_snapshot() >= self.compact_every:
                self.compact()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the loans as of ``version`` (default: latest), with each changed loan's last applied ``update_id``."""
        return (
            self._current_rows(version)
            .filter(~F.col("deleted"))
            .select(*LOAN_COLUMNS, *SCORE_COLUMNS, "update_id")
        )

    def movements(self, version: int) -> DataFrame:
        """Return the changelog for a version: rows added (``sign`` 1) and rows retracted (``sign`` -1)."""
        added = self._table.increment(version)
        removed = _join_superseded_versions(
            self._table.rows(version - 1, buckets=self._buckets_of(added)),
            added,
            "left_semi",
        )
        changelog = added.withColumn("sign", F.lit(1)).unionByName(
            removed.withColumn("sign", F.lit(-1))
        )
        return changelog.filter(~F.col("deleted")).select(
            *LOAN_COLUMNS, *SCORE_COLUMNS, "sign"
        )

    def compact(self) -> None:
        """Write a snapshot without superseded rows. Older versions stay readable until their files are deleted."""
        version = self.version()
        self._write_snapshot(version, self._current_rows(version))

    def _write_snapshot(self, version: int, df: DataFrame) -> None:
        # Rebalance to split buckets that are skewed by a hot loan ID.
        bucketed = df.withColumn(BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", BUCKET_COLUMN
        )
        self._table.write_snapshot(
            version, bucketed.sortWithinPartitions(BUCKET_COLUMN, "loan_id")
        )

    def _n_buckets(self) -> int:
        """Return the bucket count from the marker file, or 1 for legacy stores that predate bucketing."""
        marker_paths = glob_paths(
            self.spark, f"{escape_glob(self._table.path)}/{_BUCKETS_MARKER}*"
        )
        return max((int(path.rpartition("_")[2]) for path in marker_paths), default=1)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("loan_id"), self._n_buckets())

    def _buckets_of(self, changes: DataFrame) -> list[int] | None:
        """Return the buckets affected by the changes, or None if all buckets are affected."""
        buckets = [
            bucket for (bucket,) in changes.select(self._bucket()).distinct().collect()
        ]
        return buckets if len(buckets) < self._n_buckets() else None

    def _newer_than_stored(self, latest_changes: DataFrame) -> DataFrame:
        """Return changes newer than each loan's stored record, with the superseded version in ``replaces``.

        Stored changes are first semi-joined to the batch's loan IDs to limit the shuffle for small batches.
        """
        stored_changes = self._table.rows(
            buckets=self._buckets_of(latest_changes)
        ).filter(F.isnotnull("update_id"))
        current = (
            lookup_join(
                stored_changes,
                latest_changes.select("loan_id"),
                ["loan_id"],
                "left_semi",
            )
            .groupBy("loan_id")
            .agg(
                F.max("version").alias("replaces"),
                F.max_by("changed_at", "version").alias("stored_at"),
                F.max_by("update_id", "version").alias("stored_id"),
            )
        )
        is_newer = F.isnull("replaces") | (
            F.struct("changed_at", "update_id") > F.struct("stored_at", "stored_id")
        )
        return (
            latest_changes.join(current, "loan_id", "left")
            .filter(is_newer)
            .fillna({"replaces": INITIAL_VERSION})
        )

    def _current_rows(self, version: int | None) -> DataFrame:
        version = self.version() if version is None else version
        return _join_superseded_versions(
            self._table.rows(version),
            self._table.rows(version, buckets=()),
            "left_anti",
        )


def _join_superseded_versions(df: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        df,
        changes.select("loan_id", F.col("replaces").alias("version")),
        ["loan_id", "version"],
        how,
    )
