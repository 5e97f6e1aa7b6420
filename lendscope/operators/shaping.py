"""DataFrame reshaping helpers shared across reports."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lendscope.functions.dates import month_start, calendar_months_between
from lendscope.session import create_small_dataframe

ALL_CATEGORIES = "ALL"


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. Each record maps output names to columns or literals."""
    return F.inline(_to_struct_array(records))


def aggregate_to_rows(df: DataFrame, records: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Compute one row per record of aggregates and literals in a single scan, even if the input is empty."""
    return df.agg(_to_struct_array(records).alias("records")).select(
        F.inline("records")
    )


def with_overall_category(df: DataFrame) -> DataFrame:
    """Duplicate each row under the ``ALL`` category so that one aggregation also produces overall metrics."""
    return df.withColumn(
        "risk_category", F.explode(F.array("risk_category", F.lit(ALL_CATEGORIES)))
    )


def fill_missing_keys(
    report: DataFrame, key: str, key_values: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Reindex a report with unique keys to ``key_values``. Added rows have 0 in ``counts`` and null elsewhere."""
    expected_keys = create_small_dataframe(
        report.sparkSession, [(value,) for value in key_values], f"{key} string"
    )
    return expected_keys.join(F.broadcast(report), key, "left").fillna(0, list(counts))


def explode_months(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Explode rows by month from ``start`` to ``end`` inclusive, with each month's first day in ``output_col``."""
    exploded = df.withColumn(
        output_col, F.explode(F.sequence(F.lit(0), calendar_months_between(start, end)))
    )
    return exploded.withColumn(
        output_col, F.add_months(month_start(start), F.col(output_col))
    )


def with_buckets(
    df: DataFrame, buckets: Mapping[str, tuple[Column, Iterable[float]]]
) -> DataFrame:
    """Add a bucket index column for each ``name: (value, ascending edges)`` entry.

    The index is the number of edges at or below the value, or null for a null value. At least one edge is required.
    """
    inputs = {
        f"{name}_input": value.cast("double") + 0.0
        for name, (value, _) in buckets.items()
    }
    splits = [
        [-math.inf, *(float(edge) + 0.0 for edge in edges), math.inf]
        for _, edges in buckets.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(inputs), outputCols=list(buckets)
    )
    bucketed = bucketizer.transform(df.withColumns(inputs)).drop(*inputs)
    return bucketed.withColumns({name: F.col(name).cast("int") for name in buckets})


def window_per_id(id_col: str, *extra_keys: Column | str) -> WindowSpec:
    """Return a window partitioned by an ID column and any extra keys.

    The ID's hash comes first because Spark's fast prefix sort uses only the first eight bytes of the
    first key, and IDs share a common prefix.
    """
    return Window.partitionBy(F.xxhash64(id_col), id_col, *extra_keys)


def _to_struct_array(records: Iterable[Mapping[str, Any]]) -> Column:
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
            for record in records
        )
    )
