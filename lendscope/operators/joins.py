"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from lendscope.operators.hot_keys import SALT, HotKeys
from lendscope.session import get_broadcast_threshold, shuffle_partitions

# Spark compares its broadcast threshold to compressed file sizes. Rows are about this many times larger in memory.
_MEMORY_EXPANSION_FACTOR = 8


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    broadcast_bytes: int | None = None,
    lookup_bytes: int | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a DataFrame to a lookup table with at most one row per key, using null-safe equality.

    The lookup is scanned first to estimate its size, so pass one that is stored or materialized. A small
    lookup is broadcast. Otherwise hot keys are salted and a shuffle hash join is used, falling back to
    a sort-merge join only if a single partition of the lookup is too large to fit in memory.

    Args:
        df: The left side of the join, whose keys may be skewed.
        lookup: The lookup table, with unique keys.
        on: The join keys, which must have the same names on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        broadcast_bytes: Maximum lookup size per task; by default derived from the session's broadcast threshold.
        lookup_bytes: The lookup's in-memory size, if already known.
        keys_like: A DataFrame with the same keys as ``df`` that is cheaper to scan for hot keys.
    """
    spark = df.sparkSession
    max_bytes = (
        get_broadcast_threshold(spark) * _MEMORY_EXPANSION_FACTOR
        if broadcast_bytes is None
        else broadcast_bytes
    )
    size_bytes = (
        _estimate_size_in_bytes(lookup) if lookup_bytes is None else lookup_bytes
    )
    if size_bytes <= max_bytes:
        return _null_safe_join(df, F.broadcast(lookup), on, how)

    hot_keys = HotKeys.of(df if keys_like is None else keys_like, on)
    strategy = (
        "shuffle_hash"
        if size_bytes <= max_bytes * shuffle_partitions(spark)
        else "merge"
    )
    return _null_safe_join(
        hot_keys.with_one_salt(df),
        hot_keys.with_every_salt(lookup).hint(strategy),
        [*on, SALT],
        how,
    ).drop(SALT)


def fixed_width_bytes(n_rows: int, n_columns: int) -> int:
    """Estimate the in-memory size of rows of numbers and dates: 8 bytes per column, plus 8 for the null bitmap."""
    return n_rows * 8 * (n_columns + 1)


def _null_safe_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_lookup_{name}" for name in on}
    join_conditions = [F.equal_null(name, alias) for name, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    length_aggs = [
        F.sum(F.octet_length(F.col(field.name).cast(StringType())))
        for field in df.schema
        if isinstance(field.dataType, StringType | ArrayType | MapType | StructType)
    ]
    [(n_rows, *variable_sizes)] = df.agg(F.count("*"), *length_aggs).collect()
    return fixed_width_bytes(n_rows, len(df.columns)) + sum(
        size or 0 for size in variable_sizes
    )
