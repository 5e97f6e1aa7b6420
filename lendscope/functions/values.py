"""Parsing and formatting of scalar values. Malformed values become null instead of failing the job."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, StringType

from lendscope.schema import ID_FORMATS, LABELS, RANGES, IdFormat

# Spark's casts are too lenient on their own: they accept '1d' as a number and '2024-03' as a date.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number such as ``+5``, ``12.`` or ``1.5E3``, ignoring surrounding spaces."""
    number = text.try_cast(DoubleType())
    return F.when(text.rlike(NUMBER_PATTERN), finite(number))


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring surrounding spaces."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast(DateType()))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given data type."""
    if data_type == DoubleType():
        return parse_number(text)
    if data_type == DateType():
        return parse_date(text)
    return text if data_type == StringType() else text.try_cast(data_type)


def clip(number: Column, low: float, high: float) -> Column:
    """Clamp a number to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def round_half_even(number: Column, decimals: int) -> Column:
    """Round a double half-even on its shortest decimal representation: 2.675 becomes 2.68 and 2.665 becomes 2.66.

    ``bround`` converts through a decimal string, so it is only called for values that need rounding.
    """
    scale = 10.0**decimals
    is_rounded = F.rint(number * scale) / scale == number
    return F.when(is_rounded, number + 0.0).otherwise(F.bround(number, decimals))


def format_id(digits: Column, id_format: IdFormat) -> Column:
    """Zero-pad a string of digits without truncating it, and prepend the id prefix."""
    width = F.greatest(F.length(digits), F.lit(id_format.digits))
    return F.concat(F.lit(id_format.prefix), F.lpad(digits, width, "0"))


def in_domain(name: str) -> Column:
    """Return whether a loan column conforms to its documented format or range, or null if the value is null."""
    value = F.col(name)
    if name in ID_FORMATS:
        prefix, digits = ID_FORMATS[name]
        return value.rlike(rf"\A{prefix}[0-9]{{{digits},}}\z")
    if name in LABELS:
        return value.isin(*LABELS[name])
    if name in RANGES:
        return value.between(*RANGES[name])
    if name == "loan_amount":
        return value > 0
    if name == "end_date":
        return value > F.col("start_date")
    raise ValueError(f"{name} has no documented format or range")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def any_null(names: Iterable[str]) -> Column:
    """Return whether any of the named columns is null."""
    return any_of(F.isnull(quoted_col(name)) for name in names)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
