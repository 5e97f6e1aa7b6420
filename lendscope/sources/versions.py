"""Versioned Parquet tables stored as numbered directories, so that readers never see a partial write."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope.session import create_small_dataframe
from lendscope.sources.paths import escape_glob, glob_paths

BUCKET_COLUMN = "bucket"

_SNAPSHOT, _INCREMENT = "snapshot", "increment"


def publish_version(report: DataFrame, path: str, version: int) -> None:
    """Atomically publish a new version of a report. Republishing a committed version is a no-op."""
    VersionedTable(report.sparkSession, path, report.schema).write_snapshot(
        version, report
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version committed by ``publish_version``.

    Raises:
        FileNotFoundError: If no version has been published yet.
    """
    version = VersionedTable(spark, path, StructType()).latest_snapshot()
    if version is None:
        raise FileNotFoundError(f"No report has been published at {path}")
    return spark.read.parquet(escape_glob(f"{path}/{_SNAPSHOT}-{version}"))


@dataclass(frozen=True)
class VersionedTable:
    """A table of ``increment-<n>`` (rows added by version n) and ``snapshot-<n>`` (all rows up to n) directories.

    A directory is committed once Spark writes its ``_SUCCESS`` marker, and is immutable from then on.
    Directories superseded by a later snapshot are no longer read; cleanup is left to the storage
    owner. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._versions("*"), default=None)

    def latest_snapshot(self) -> int | None:
        """Return the version of the latest committed snapshot, or None if there is none."""
        return max(self._versions(_SNAPSHOT), default=None)

    def append(self, version: int, df: DataFrame) -> None:
        """Write a version's increment. This is a no-op if an earlier attempt already committed it."""
        self._write(_INCREMENT, version, df)

    def write_snapshot(self, version: int, df: DataFrame) -> None:
        """Write a snapshot superseding all versions up to this one, partitioned by ``BUCKET_COLUMN`` if present."""
        self._write(_SNAPSHOT, version, df)

    def increment(self, version: int) -> DataFrame:
        """Read the rows added by the given version."""
        return self._read([self._folder(_INCREMENT, version)])

    def rows(
        self,
        as_of_version: int | None = None,
        *,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot and subsequent increments, optionally as of a given version.

        ``buckets`` prunes only the snapshot; increments are always read in full.
        """
        snapshots, increments = (
            [
                version
                for version in self._versions(kind)
                if as_of_version is None or version <= as_of_version
            ]
            for kind in (_SNAPSHOT, _INCREMENT)
        )
        snapshot_version = max(snapshots, default=-1)
        paths = [
            self._folder(_INCREMENT, version)
            for version in increments
            if version > snapshot_version
        ]
        snapshot_path = self._folder(_SNAPSHOT, snapshot_version)
        if snapshots and buckets is None:
            paths.append(snapshot_path)
        elif snapshots and buckets:
            paths += glob_paths(
                self.spark,
                f"{escape_glob(snapshot_path)}/{BUCKET_COLUMN}={{{','.join(map(str, buckets))}}}",
            )
        return self._read(paths)

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}-{version}"

    def _versions(self, kind: str, version_pattern: int | str = "*") -> list[int]:
        markers = glob_paths(
            self.spark, f"{escape_glob(self.path)}/{kind}-{version_pattern}/_SUCCESS"
        )
        return [
            int(marker.removesuffix("/_SUCCESS").rpartition("-")[2])
            for marker in markers
        ]

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        if not self._versions(kind, version):
            partition_cols = [BUCKET_COLUMN] if BUCKET_COLUMN in df.columns else []
            writer = (
                df.select(*self.schema.names, *partition_cols)
                .write.partitionBy(partition_cols)
                .mode("overwrite")
            )
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(self._folder(kind, version))

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(escape_glob, paths), recursiveFileLookup=True
        )
