"""Detection and salting of hot keys: skewed keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import (
    shuffle_partitions,
    create_small_dataframe,
    estimate_partition_count,
)

SALT = "_salt"

# A key that would fill half a partition still has hundreds of rows at this sampling rate.
_SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned, so with only one salt per task some tasks would get several and others none.
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """Keys whose row count exceeds half an average partition, so at most two keys per partition.

    Hot keys are detected from a sample and identified by hash. This only affects partitioning:
    results are the same regardless of which keys are classified as hot.
    """

    on: Sequence[str]
    salt_counts: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, on: Sequence[str], n_partitions: int | None = None
    ) -> HotKeys:
        """Scan the key columns once, and assign each hot key a salt count proportional to its row count.

        ``n_partitions`` is the target partition count and defaults to the session's shuffle partitions.
        """
        spark = df.sparkSession
        key_counts_df = (
            df.select(F.xxhash64(*on).alias("_key"))
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupBy("_key")
            .count()
        )
        partitions_needed = (
            F.col("count")
            / key_counts_df.agg(F.sum("count")).scalar()
            * (n_partitions or shuffle_partitions(spark))
        )
        salt_counts_df = key_counts_df.select(
            "_key",
            F.ceil(partitions_needed * _SALTS_PER_TASK).cast("int").alias("_n_salts"),
        )
        hot_keys_df = salt_counts_df.filter(F.col("_n_salts") > _SALTS_PER_TASK / 2)
        return cls(
            on, create_small_dataframe(spark, hot_keys_df.collect(), hot_keys_df.schema)
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that flags rows with a hot key."""
        return (
            self._with_salt_count(df)
            .withColumn(flag_col, F.col("_n_salts") > 1)
            .drop("_n_salts")
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the DataFrame into (hot-key rows, remaining rows)."""
        flagged_df = self.mark(df, "_is_hot")
        is_hot = F.col("_is_hot")
        return flagged_df.filter(is_hot).drop(is_hot), flagged_df.filter(~is_hot).drop(
            is_hot
        )

    def with_one_salt(self, df: DataFrame) -> DataFrame:
        """Add a ``SALT`` column that spreads each hot key's rows across partitions."""
        # The partition ID can separate exact duplicates and, unlike rand(), is stable across task retries.
        salt = F.spark_partition_id() % F.col("_n_salts")
        return self._with_salt_count(df).withColumn(SALT, salt).drop("_n_salts")

    def with_every_salt(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per possible ``SALT`` value of its key."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
        return self._with_salt_count(df).withColumn(SALT, salts).drop("_n_salts")

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        joined_df = df.join(
            F.broadcast(self.salt_counts), F.xxhash64(*self.on) == F.col("_key"), "left"
        )
        return joined_df.drop("_key").withColumn(
            "_n_salts", F.coalesce("_n_salts", F.lit(1))
        )


def reduce_per_key(
    df: DataFrame, on: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a sort-based reduction that keeps a few rows per key, with partition size independent of table size.

    Most keys have few rows, so an extra sort before the shuffle would use memory for no benefit. Only hot keys
    are reduced both before and after the shuffle. Pass a plain scan, because ``df`` is read several times.
    """
    n_partitions = estimate_partition_count(df)
    hot_df, regular_df = HotKeys.of(df, on, n_partitions).split(df)
    return reduce_fn(regular_df.repartition(n_partitions, *on)).unionByName(
        reduce_fn(hot_df)
    )
