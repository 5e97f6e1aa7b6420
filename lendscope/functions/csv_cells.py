"""Column expressions for parsing single CSV lines with RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent stack overflows on long cells and long lines.
_OPEN_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
# Matches one quoted or unquoted cell and its trailing comma.
_CELL_PATTERN = rf'({_OPEN_QUOTE}"|[^,]*+),'
_UNCLOSED_PATTERN = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or all spaces, and therefore not a record."""
    return F.trim(line) == ""


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line ends inside a quoted cell, as the first line of a multiline record does."""
    return line.contains('"') & line.rlike(_UNCLOSED_PATTERN)


def split_cells(line: Column) -> Column:
    """Split a line into an array of cells with CSV quoting removed."""
    return F.when(
        line.contains('"'), F.transform(_extract_raw_cells(line), _unquote)
    ).otherwise(F.split(line, ","))


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of trimmed column names."""
    return F.transform(
        _extract_raw_cells(line), lambda cell: F.trim(_unquote(F.trim(cell)))
    )


def find_column_indices(names: Sequence[str], header: Column) -> Column:
    """Return the index of each name's first case-insensitive match in the header, or -1 if it is missing."""
    lower_names = F.lit([name.lower() for name in names]).cast("array<string>")
    lower_header = F.transform(header, lambda name: F.lower(name))
    return F.transform(
        lower_names, lambda name: (F.array_position(lower_header, name) - 1).cast("int")
    )


def _extract_raw_cells(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_PATTERN), 1)


def _unquote(cell: Column) -> Column:
    length = F.length(cell)
    unquoted = F.replace(F.substr(cell, F.lit(2), length - 2), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"') & cell.endswith('"') & (length > 1), unquoted
    ).otherwise(cell)
