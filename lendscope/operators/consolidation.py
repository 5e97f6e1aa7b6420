"""Consolidation and reconciliation of loan tables from different source systems."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lendscope.functions.statistics import has_multiple_values
from lendscope.functions.values import concat_matching_names
from lendscope.operators.cleaning import (
    cast_column_or_null,
    nullify_non_finite,
    cast_loan_columns,
)
from lendscope.operators.joins import lookup_join
from lendscope.operators.shaping import explode_records
from lendscope.schema import DATE_COLUMNS, LOAN_COLUMNS, LOAN_SCHEMA, NUMBER_COLUMNS
from lendscope.scratch import materialize


def combine_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge sources into one typed table without exact duplicates, taking each loan from the first source that has it.

    All distinct versions within that source are kept, as are rows with a null id from any source.
    The first source, usually by far the largest, skips the join because its rows always take precedence.
    """
    primary, *secondary_dfs = (
        nullify_non_finite(cast_loan_columns(df, add_absent=True)).select(
            F.lit(rank).alias("rank"), *LOAN_COLUMNS
        )
        for rank, df in enumerate(sources.values())
    )
    combined = primary
    if secondary_dfs:
        secondary = materialize(reduce(DataFrame.unionByName, secondary_dfs))
        source_ranks = (
            primary.unionByName(secondary)
            .filter(F.isnotnull("loan_id"))
            .groupBy("loan_id")
            .agg(
                F.min("rank").alias("best_rank"),
                has_multiple_values(F.col("rank")).alias("contested"),
            )
        )
        overlaps = materialize(
            source_ranks.filter("contested").select("loan_id", "best_rank")
        )
        retained_secondary = lookup_join(secondary, overlaps, ["loan_id"]).filter(
            F.coalesce("best_rank", "rank") == F.col("rank")
        )
        combined = primary.unionByName(retained_secondary.drop("best_rank"))
    return combined.distinct().select(
        F.get(F.lit(list(sources)), "rank").alias("source_name"), *LOAN_COLUMNS
    )


def reconcile(legacy: DataFrame, book: DataFrame) -> DataFrame:
    """Report whether each loan in a legacy extract exists in the portfolio and which shared columns differ.

    A loan may have many rows on either side. A column matches if both sides have the same set of
    values, which two aggregations determine without a many-to-many join or collecting sets.
    """
    shared_cols = [
        name
        for name in LOAN_COLUMNS[1:]
        if name in legacy.columns and name in book.columns
    ]
    legacy = legacy.filter(F.isnotnull("loan_id"))
    legacy_ids = materialize(legacy.select("loan_id").distinct())
    book = lookup_join(
        book.select("loan_id", *shared_cols), legacy_ids, ["loan_id"], "left_semi"
    )

    in_legacy = F.col("in_legacy")
    value_counts = (
        _unpivot_for_comparison(legacy, shared_cols, in_legacy=True)
        .unionByName(_unpivot_for_comparison(book, shared_cols, in_legacy=False))
        .groupBy("loan_id", "column_no", "number", "text")
        .agg(
            F.count_if(in_legacy).alias("legacy_rows"),
            F.count_if(~in_legacy).alias("book_rows"),
        )
    )
    column_no = F.col("column_no")
    is_unmatched = F.least("legacy_rows", "book_rows") == 0
    differing_cols = concat_matching_names(
        {
            name: F.bool_or(is_unmatched & (column_no == index))
            for index, name in enumerate(shared_cols)
        }
    )
    loan_diffs = value_counts.groupBy("loan_id").agg(
        *(
            F.sum(F.when(column_no == 0, F.col(count_col))).alias(count_col)
            for count_col in ("legacy_rows", "book_rows")
        ),
        differing_cols.alias("differing"),
    )
    is_missing = F.col("book_rows") == 0
    return loan_diffs.select(
        "loan_id",
        "legacy_rows",
        "book_rows",
        F.when(is_missing, "missing")
        .when(F.col("differing") != "", "different")
        .otherwise("equal")
        .alias("status"),
        F.when(is_missing, "").otherwise(F.col("differing")).alias("differing_columns"),
    )


def _unpivot_for_comparison(
    df: DataFrame, columns: list[str], in_legacy: bool
) -> DataFrame:
    """Unpivot to one row per input row and column, with values normalized to be independent of the source types."""
    df = nullify_non_finite(df)
    records = (
        {"column_no": index, **_to_comparable_columns(df, name)}
        for index, name in enumerate(columns)
    )
    return df.select(
        "loan_id", F.lit(in_legacy).alias("in_legacy"), explode_records(records)
    )


def _to_comparable_columns(df: DataFrame, name: str) -> dict[str, Column]:
    value = cast_column_or_null(df, name, LOAN_SCHEMA[name].dataType)
    number, text = F.lit(None), F.lit(None)
    if name in DATE_COLUMNS:
        number = F.unix_date(value)
    elif name not in NUMBER_COLUMNS:
        text = value
    elif df.schema[name].dataType == LongType():
        # A bigint with no exact double representation must not compare equal to any double.
        number = value
        text = F.nullif(F.col(name), value.try_cast("bigint"))
    else:
        number = value
    return {"number": number.cast("double"), "text": text.cast("string")}
