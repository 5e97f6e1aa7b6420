"""Helpers for row-level expressions built on Spark's native array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.corpus import quoted_columns


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once. With ``withColumn``, Spark may re-evaluate it in each downstream filter or UDF.
    """
    fields = F.inline(F.array(struct))
    field_names = df.select(fields).columns
    new_names = {name.lower() for name in field_names}
    passthrough_columns = [
        column
        for column, name in zip(quoted_columns(df), df.columns)
        if name.lower() not in new_names
    ]
    return df.select(*passthrough_columns, fields)
