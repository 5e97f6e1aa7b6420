"""Intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``.

Every executor can reach that folder, so what is stored there outlives the loss of any of them.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.paths import escape_glob

_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lendscope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex[:12]}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that plans can reuse it without recomputation."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def stage(table: DataFrame, *partition_by: str) -> DataFrame:
    """Stage a DataFrame as Parquet. Slower to write than ``materialize``, but allows column and partition pruning."""
    spark = table.sparkSession
    staging_path = new_scratch_path(spark)
    table.write.parquet(staging_path, partitionBy=list(partition_by) or None)
    return spark.read.schema(table.schema).parquet(escape_glob(staging_path))


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    table = table.persist()
    try:
        yield table
    finally:
        table.unpersist()
