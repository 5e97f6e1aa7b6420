"""Helpers to limit Python worker memory and the disk usage of intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.blocks import BLOCK_BYTES
from lendscope.scratch import new_scratch_path, stage
from lendscope.sources.paths import escape_glob
from lendscope.workers import ship_library

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BLOCK_BYTES))


def store(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory, clean up its shuffle files, and read it back."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return stage(df, *partition_by)


class Workspace:
    """Context manager that provides a temporary directory for intermediate tables and deletes it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = new_scratch_path(spark)
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._delete(self._root)

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize a DataFrame like the module-level ``store``, but only for the lifetime of the workspace."""
        path = f"{self._root}/{len(self._tables)}"
        with _shuffle_cleanup_enabled(self._spark):
            df.write.parquet(path, partitionBy=list(partition_by) or None)
        self._tables.append(
            self._spark.read.schema(df.schema).parquet(escape_glob(path))
        )
        return self._tables[-1]

    def discard(self, stored_df: DataFrame) -> None:
        """Delete one of this workspace's tables early."""
        self._delete(f"{self._root}/{self._tables.index(stored_df)}")

    def _delete(self, path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup unless it is explicitly configured.

    Spark otherwise keeps the shuffle files of a finished job until garbage collection happens to run.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
