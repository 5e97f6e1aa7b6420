"""Load and save tables, inferring the file format from the path's extension.

Every ``save_`` function overwrites previous output, including partial output from an interrupted run, but
refuses to overwrite a directory containing other files. Each returns a DataFrame that reads the written files.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from lendscope.sources.csv_files import (
    CSV_DIALECT,
    CsvOptions,
    UnclosedQuoteCounter,
    read_csv,
)
from lendscope.sources.paths import (
    escape_glob,
    has_marker,
    mark,
    require_safe_to_overwrite,
)

CSV, PARQUET = FORMATS = ("csv", "parquet")
_CODECS = {
    "gz": "gzip",
    "bz2": "bzip2",
    "snappy": "snappy",
    "lz4": "lz4",
    "zst": "zstd",
}
# Empty marker file indicating that records in its directory may span multiple lines.
_MULTI_LINE = "_MULTI_LINE"
# Multi-line CSV files are not splittable, so cap their size. This many scored loans take about 17 MB.
_RECORDS_PER_CSV_FILE = 100_000


def resolve_table_format(path: str, file_format: str | None = None) -> str:
    """Return the given format, or infer it case-insensitively from the extension, e.g. ``loans.CSV.gz``.

    Raises:
        ValueError: If the format is neither CSV nor Parquet.
    """
    resolved_format = (file_format or _split_suffixes(path)[0]).lower()
    if resolved_format not in FORMATS:
        raise ValueError(
            f"Unsupported format {resolved_format!r} for {path}; use one of {', '.join(FORMATS)}"
        )
    return resolved_format


def load_table(
    spark: SparkSession,
    path: str,
    *,
    file_format: str | None = None,
    csv: CsvOptions | None = None,
    quotes: UnclosedQuoteCounter | None = None,
) -> DataFrame:
    """Load a file or directory. A missing path fails immediately, not at the first action. See ``read_csv``."""
    if resolve_table_format(path, file_format) == PARQUET:
        return spark.read.parquet(path)
    options = csv or CsvOptions()
    if has_marker(spark, path, _MULTI_LINE):
        options = replace(options, multi_line=True)
    return read_csv(spark, [path], options, quotes=quotes)


def save_table(
    df: DataFrame, path: str, *, file_format: str | None = None
) -> DataFrame:
    """Save a DataFrame as Parquet, or as CSV with a header.

    CSV output preserves leading and trailing whitespace, quotes and line breaks, but empty strings read back as null.
    A marker file tells ``load_table`` to use multi-line mode. Multi-line files are not splittable, so records per
    file are capped by default; the session's ``spark.sql.files.maxRecordsPerFile`` takes precedence if set.
    """
    writer = create_overwrite_writer(df, path)
    reader = df.sparkSession.read.schema(df.schema)
    codec = _split_suffixes(path)[1]
    if resolve_table_format(path, file_format) == PARQUET:
        writer.parquet(path, compression=codec)
        return reader.parquet(escape_glob(path))
    max_records = (
        max(int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")), 0)
        or _RECORDS_PER_CSV_FILE
    )
    writer.options(**CSV_DIALECT, maxRecordsPerFile=max_records).csv(
        path,
        compression=codec,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    mark(df.sparkSession, path, _MULTI_LINE)
    return reader.options(**CSV_DIALECT).csv(
        escape_glob(path), multiLine=True, lineSep="\n"
    )


def save_json(df: DataFrame, path: str) -> DataFrame:
    """Save a DataFrame as JSON Lines, with explicit nulls and dates formatted as ``yyyy-MM-dd``."""
    create_overwrite_writer(df, path).json(
        path, ignoreNullFields=False, dateFormat="yyyy-MM-dd"
    )
    return df.sparkSession.read.schema(df.schema).json(escape_glob(path))


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode after checking that the path is safe to overwrite.

    Raises:
        FileExistsError: If the path is a directory containing anything other than Spark output.
    """
    require_safe_to_overwrite(df.sparkSession, path)
    return df.write.mode("overwrite")


def _split_suffixes(path: str) -> tuple[str, str | None]:
    """Return a path's format extension (empty if absent) and the codec for its compression extension, if any."""
    _, *suffixes = path.rstrip("/").rpartition("/")[2].lower().split(".")
    codec = _CODECS[suffixes.pop()] if suffixes and suffixes[-1] in _CODECS else None
    return (suffixes[-1] if suffixes else ""), codec
