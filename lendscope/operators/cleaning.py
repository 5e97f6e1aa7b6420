"""Row-level type casting and format standardization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from lendscope.functions.values import (
    clip,
    finite,
    format_id,
    quoted_col,
    parse_as,
    round_half_even,
)
from lendscope.schema import DECIMALS, ID_FORMATS, LABELS, LOAN_SCHEMA, RANGES, IdFormat


def cast_column_or_null(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Cast a column to the given type, returning null for unparseable strings or if the column is missing."""
    if name not in df.columns:
        return F.lit(None).cast(data_type)
    source_type = df.schema[name].dataType
    if source_type == data_type:
        return quoted_col(name)
    return (
        parse_as(quoted_col(name), data_type)
        if source_type == StringType()
        else quoted_col(name).cast(data_type)
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null so they do not propagate through sums and means."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, FloatType | DoubleType)
    ]
    return df.withColumns({name: finite(quoted_col(name)) for name in float_cols})


def cast_loan_columns(df: DataFrame, *, add_absent: bool = False) -> DataFrame:
    """Cast the loan columns to their ``LOAN_SCHEMA`` types. With ``add_absent``, add missing columns as nulls."""
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: cast_column_or_null(df, field.name, field.dataType)
        for field in LOAN_SCHEMA
        if source_types.get(field.name) != field.dataType
        and (add_absent or field.name in source_types)
    }
    return df.withColumns(casts) if casts else df


def standardize(loans: DataFrame) -> DataFrame:
    """Standardize ids, labels and numbers to their documented formats, precision and ranges.

    Unrecognised strings are left unchanged. The operation is idempotent.
    """
    exprs = {
        name: _standardize_id(F.col(name), id_format)
        for name, id_format in ID_FORMATS.items()
    }
    exprs |= {
        name: _standardize_label(F.col(name), labels) for name, labels in LABELS.items()
    }
    exprs |= {
        name: round_half_even(F.col(name), decimals)
        for name, decimals in DECIMALS.items()
    }
    rounded = nullify_non_finite(loans).withColumns(exprs)
    return rounded.withColumns(
        {name: clip(F.col(name), *bounds) for name, bounds in RANGES.items()}
    )


def _standardize_id(text: Column, id_format: IdFormat) -> Column:
    prefix = id_format.prefix
    width = len(id_format.prefix) + id_format.digits
    # Fast path: most ids would be unchanged regardless of what follows the prefix, so skip the regex for them.
    has_valid_width = (F.length(text) == width) | (
        (F.length(text) > width) & ~text.startswith(f"{prefix}0")
    )
    can_skip_regex = text.startswith(prefix) & has_valid_width & ~text.endswith(" ")
    digits = F.regexp_extract(
        text, rf"\A *(?i:{prefix})?(?:0(?=[0-9]))*+([0-9]+) *\z", 1
    )
    return F.when(can_skip_regex, text).otherwise(
        F.coalesce(format_id(F.nullif(digits, F.lit("")), id_format), text)
    )


def _standardize_label(text: Column, labels: tuple[str, ...]) -> Column:
    # Avoid upper(), which would also map Unicode look-alikes such as the dotless i to ASCII capitals.
    normalized = F.translate(F.trim(text), ascii_lowercase + " ", ascii_uppercase + "_")
    return F.when(~text.isin(*labels) & normalized.isin(*labels), normalized).otherwise(
        text
    )
