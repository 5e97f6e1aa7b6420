"""Read lines and headers from text files. A file's header is its first non-blank line."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.csv_cells import is_blank
from lendscope.scratch import materialize

# Extensions of compressed files that Spark can read but that cannot be read directly with PyArrow.
_HADOOP_SUFFIXES = (".deflate", ".lz4", ".snappy", ".gzip", ".zstd")


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines as (path, block, place, line_text). ``place`` is consecutive within each file block."""
    return spark.read.text(list(paths), recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )


def is_header_candidate() -> Column:
    """Return a predicate for non-blank lines in a file's first block. The first match is the header."""
    return (F.col("block") == 0) & ~is_blank(F.col("line_text"))


def read_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return a materialized DataFrame of each file's (path, header_text). Fails fast on a missing path.

    Tasks open the files directly and read only up to the header. Falls back to a Spark scan if PyArrow cannot
    access the file system or decompress a file.
    """
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    headers = materialize(
        _with_header_text(files.select(F.col("_metadata.file_path").alias("path")))
    )
    if headers.filter(F.isnull("header_text")).count() == 0:
        return headers
    header_candidates = scan_lines(spark, paths).filter(is_header_candidate())
    return materialize(
        header_candidates.groupBy("path").agg(
            F.min_by("line_text", "place").alias("header_text")
        )
    )


def _with_header_text(files: DataFrame) -> DataFrame:
    """Add ``header_text``: empty if the file has no header, and null if it cannot be opened from Python.

    The helpers are nested so that they are pickled by value and workers do not need to import the library.
    """

    def read_header(uri: str) -> str | None:
        if uri.endswith(_HADOOP_SUFFIXES):
            return None
        try:
            file_system, path = fs.FileSystem.from_uri(
                quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%/:@")
            )
            with io.TextIOWrapper(
                file_system.open_input_stream(path), "utf-8-sig", errors="replace"
            ) as lines:
                return next(
                    (line.rstrip("\n") for line in lines if line.strip(" \n")), ""
                )
        except (OSError, pa.ArrowException):
            return None

    def add_header_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "header_text",
                pa.array(map(read_header, batch["path"].to_pylist()), pa.string()),
            )

    return files.mapInArrow(add_header_column, "path string, header_text string")
