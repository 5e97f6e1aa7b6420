"""Source, sink, trigger and startup configuration for the streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from lendscope.scratch import materialize
from lendscope.sources.versions import publish_version

# Changes may be redelivered after any delay, so deduplication state never expires. Store it on disk with RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a single streaming job.

    Attributes:
        checkpoint_path: Directory on shared storage, unique to this job. It is tied to the job's output:
            to start from scratch, use new paths for both.
        interval: Processing-time trigger interval, such as ``1 minute``. If unset, the job processes
            the available files and then stops, which suits scheduled runs.
        files_per_batch: Maximum number of files per micro-batch; the rest are deferred to later batches.
    """

    checkpoint_path: str
    interval: str | None = None
    files_per_batch: int = 1_000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that discovers new files in a directory recursively."""
        return spark.readStream.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=self.files_per_batch,
            # By default Spark skips new files whose modification time is over a week older than the latest file's.
            maxFileAge="36500d",
        )

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        return self._start(
            df.sparkSession, df.writeStream.format("parquet").option("path", path)
        )

    def keep_current(self, report_df: DataFrame, path: str) -> StreamingQuery:
        """Publish a small aggregate after each micro-batch. ``read_published`` always sees a complete snapshot."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize even if this batch was published before a restart, since that commits the streaming state.
            publish_version(materialize(batch_df).coalesce(1), path, batch_id)

        return self._start(
            report_df.sparkSession,
            report_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        )

    def for_each_batch(
        self, df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``batch_handler`` on each micro-batch. It must be idempotent, as a restart may replay the last batch."""
        return self._start(df.sparkSession, df.writeStream.foreachBatch(batch_handler))

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.checkpoint_path
        )
        # A query copies the session config at startup, so the caller's config can be restored afterwards.
        with _QUERY_START_LOCK:
            unset_keys = [
                key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    spark.conf.set(key, _STATE_SETTINGS[key])
                return writer.start()
            finally:
                for key in unset_keys:
                    spark.conf.unset(key)
