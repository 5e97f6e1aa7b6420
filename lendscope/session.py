"""Spark session configuration and utilities. The library never stops a caller-provided session."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM's built-in case mappings are sufficient for header names, and loading ICU's takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which makes parsing a wide CSV three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Repartition to use idle cores only if there are at least this many cores per task.
_IDLE_FACTOR = 4
# Sorting this many full loan rows takes about 50 MB.
_ROWS_PER_TASK = 250_000


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with ``SETTINGS`` and the given overrides."""
    return (
        SparkSession.builder.appName("lendscope")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate how many partitions are needed for each to fit in memory. Triggers a count, so pass plain scans."""
    spark = dfs[0].sparkSession
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(
        min_partitions, math.ceil(sum(df.count() for df in dfs) / _ROWS_PER_TASK)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has far fewer partitions than cores, such as a single compressed file.

    Worth the shuffle before expensive per-row work like parsing or writing CSV. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if df.rdd.getNumPartitions() * _IDLE_FACTOR <= num_cores
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before returning or raising. Actions inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
