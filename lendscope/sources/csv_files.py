"""Read CSV files with differing headers.

Spark's CSV reader applies one schema by position to all files in a read, which silently swaps columns
in files with a different layout. This module reads files as lines, splits them with ``split_cells`` (as for
archived deliveries), and maps each record's values to columns using its own file's header.

A delivery is either a single file or a ``delivery=<name>`` directory of part files that each start with the header.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendscope.functions.csv_cells import (
    has_unclosed_quote,
    parse_header,
    is_blank,
    find_column_indices,
    split_cells,
)
from lendscope.functions.values import parse_as
from lendscope.operators.joins import lookup_join
from lendscope.schema import LOAN_COLUMNS, LOAN_SCHEMA
from lendscope.session import get_broadcast_threshold, ensure_parallelism
from lendscope.sources.text_files import read_headers, scan_lines

logger = logging.getLogger(__name__)

# RFC 4180: a quote inside a quoted cell is doubled, and a backslash is an ordinary character.
CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}

_MAX_COLUMNS = 2_000
# Spark's CSV reader preallocates space for this many cells and fails on a record with more.
_MAX_CELLS = 1_000_000


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV files.

    Attributes:
        schema: Columns to load, matched case-insensitively to header names; others are ignored. Defaults
            to the union of all header columns, with loan columns typed and the rest read as strings.
        infer_types: Use Spark's schema inference instead. All files must then have the same
            header, and one malformed cell causes its whole column to be inferred as string.
        multi_line: Allow line breaks in quoted cells. Records are then parsed by Spark's CSV reader,
            files are not splittable, and only empty lines count as blank.
    """

    schema: StructType | None = None
    infer_types: bool = False
    multi_line: bool = False

    def __post_init__(self) -> None:
        if self.infer_types and self.schema is not None:
            raise ValueError("Give either a schema or infer_types, not both")


class UnclosedQuoteCounter:
    """Counts lines that end inside a quoted cell when a DataFrame is first evaluated.

    An unclosed quote usually means that the record continues on the next line and both lines were misparsed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.lines = spark.sparkContext.accumulator(0)

    def report(self, source: str) -> int:
        """Return the current count and log a warning if it is nonzero."""
        if self.lines.value:
            message = "%s has %d line(s) with an unclosed quote; if its cells hold line breaks, read it as multi-line"
            logger.warning(message, source, self.lines.value)
        return self.lines.value


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    options: CsvOptions,
    *,
    with_file_name: bool = False,
    quotes: UnclosedQuoteCounter | None = None,
) -> DataFrame:
    """Read CSV files as one row per record. Missing, empty and unparseable cells are null; extra cells are ignored.

    Unclosed quotes are counted unless ``multi_line`` is set. Pass ``quotes`` to count them while a large input is
    read. Otherwise they are counted eagerly, which costs an extra scan, and any found are reported in a warning.
    """
    lines = scan_lines(spark, paths)
    is_small = _input_size_in_bytes(lines) <= get_broadcast_threshold(spark)
    if not options.multi_line and (quotes is None or is_small or options.infer_types):
        quote_counter = quotes or UnclosedQuoteCounter(spark)
        quote_counter.lines.add(
            lines.filter(has_unclosed_quote(F.col("line_text"))).count()
        )
        if quotes is None:
            quote_counter.report(", ".join(paths))

    if options.infer_types:
        inferred_df = _create_csv_reader(spark, options).csv(
            list(paths), inferSchema=True, enforceSchema=False
        )
        file_name = delivery_name(F.col("_metadata.file_path")).alias("file_name")
        return inferred_df.select(file_name, "*") if with_file_name else inferred_df

    if is_small and not options.multi_line:
        schema, records = _parse_records_with_window(lines, options)
    else:
        schema, records = _parse_records_with_join(lines, paths, options, quotes)

    def parse_field(index: int, field: StructField) -> Column:
        cell = F.get("cells", F.get("positions", index))
        return (
            F.when(cell != "", cell)
            if field.dataType == StringType()
            else parse_as(cell, field.dataType)
        )

    columns = (
        parse_field(index, field).alias(field.name)
        for index, field in enumerate(schema)
    )
    return records.select(*(["file_name"] if with_file_name else []), *columns)


def delivery_name(uri: Column) -> Column:
    """Extract the delivery name from a file URI's ``delivery=`` partition, falling back to the file name."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    encoded = F.regexp_extract(path, r"/delivery=([^/]+)/first_line=[^/]+/[^/]+\z", 1)
    # Decode twice: the name was encoded once to be path-safe and again as a partition value.
    return F.when(encoded != "", F.url_decode(F.url_decode(encoded))).otherwise(
        F.substring_index(path, "/", -1)
    )


def _input_size_in_bytes(df: DataFrame) -> int:
    return int(
        str(
            df._jdf.queryExecution()
            .analyzed()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )


def _build_file_layout(schema: StructType, header_text: Column) -> list[Column]:
    """Build the per-file layout columns: the delivery name and the header position of each schema column."""
    positions = find_column_indices(schema.names, parse_header(header_text))
    return [
        delivery_name(F.col("path")).alias("file_name"),
        positions.alias("positions"),
    ]


def _parse_records_with_window(
    lines: DataFrame, options: CsvOptions
) -> tuple[StructType, DataFrame]:
    """Return the schema and each record's ``cells`` and file layout, for inputs within the broadcast threshold.

    At this size, shuffling by file is faster than the extra steps used to avoid a shuffle on large inputs.
    """
    line = F.col("line_text")
    file_window = Window.partitionBy("path").orderBy("block", "place")
    non_blank_df = lines.filter(~is_blank(line)).withColumn(
        "is_header", F.row_number().over(file_window) == 1
    )
    schema = options.schema or _schema_from_headers(
        non_blank_df.filter("is_header").select(line.alias("header_text"))
    )
    layout = F.first(
        F.when(F.col("is_header"), F.struct(_build_file_layout(schema, line)))
    ).over(file_window)
    records = non_blank_df.withColumn("layout", layout).filter(~F.col("is_header"))
    return schema, records.select("layout.*", split_cells(line).alias("cells"))


def _parse_records_with_join(
    lines: DataFrame,
    paths: Sequence[str],
    options: CsvOptions,
    quotes: UnclosedQuoteCounter | None,
) -> tuple[StructType, DataFrame]:
    """Return the schema and records for inputs of any size, reading headers separately and joining them by file."""
    spark = lines.sparkSession
    lines = lines.withColumn("file", F.xxhash64("path"))
    headers = read_headers(spark, paths)
    schema = options.schema or _schema_from_headers(headers)
    layouts = headers.select(
        F.xxhash64("path").alias("file"),
        *_build_file_layout(schema, F.col("header_text")),
    )
    if options.multi_line:
        records = ensure_parallelism(
            _read_multi_line_records(_create_csv_reader(spark, options), paths, layouts)
        )
    else:
        records = ensure_parallelism(_filter_record_lines(lines, quotes)).withColumn(
            "cells", split_cells(F.col("line_text"))
        )
    return schema, lookup_join(
        records.select("file", "cells"), layouts, ["file"], keys_like=lines
    )


def _filter_record_lines(
    lines: DataFrame, quotes: UnclosedQuoteCounter | None
) -> DataFrame:
    """Drop blank lines and headers, returning (file, line_text).

    Only its position distinguishes a header from an identical record. A column expression would need a shuffle
    or a second scan to determine that, so headers are filtered out of the Arrow batches instead.
    """
    quote_accumulator = quotes and quotes.lines

    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_file_ids: set[int] = set()
        for batch in batches:
            candidate_indices = np.flatnonzero(batch["in_first_block"])
            file_ids, first_indices = np.unique(
                batch["file"].to_numpy()[candidate_indices], return_index=True
            )
            is_record = np.ones(len(batch), bool)
            is_record[candidate_indices[first_indices]] = [
                file_id in seen_file_ids for file_id in file_ids
            ]
            seen_file_ids.update(file_ids)
            if quote_accumulator is not None:
                quote_accumulator.add(batch["unclosed"].true_count)
            yield batch.select(["file", "line_text"]).filter(is_record)

    line = F.col("line_text")
    flags = (F.col("block") == 0).alias("in_first_block"), has_unclosed_quote(
        line
    ).alias("unclosed")
    non_blank_df = lines.filter(~is_blank(line)).select("file", line, *flags)
    return non_blank_df.mapInArrow(drop_headers, "file long, line_text string")


def _read_multi_line_records(
    reader: DataFrameReader, paths: Sequence[str], layouts: DataFrame
) -> DataFrame:
    """Read multi-line records as (file, cells), with enough cells to cover every file layout."""
    [(max_position,)] = layouts.agg(
        F.greatest(F.max(F.array_max("positions")), F.lit(0))
    ).collect()
    # Declare one extra, unread column so that Spark pads short records instead of treating them as malformed.
    raw_schema = StructType(
        [
            StructField(f"cell_{index}", StringType())
            for index in range(max_position + 2)
        ]
    )
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    return (
        reader.schema(raw_schema)
        .csv(list(paths))
        .select(file_id, F.array(raw_schema.names[:-1]).alias("cells"))
    )


def _create_csv_reader(spark: SparkSession, options: CsvOptions) -> DataFrameReader:
    reader = spark.read.options(**CSV_DIALECT, recursiveFileLookup=True)
    return reader.options(multiLine=options.multi_line, maxColumns=_MAX_CELLS)


def _schema_from_headers(headers: DataFrame) -> StructType:
    """Build a schema from the union of header columns, ordered by average position.

    Loan columns get their documented name and type. Other columns are strings and keep a header's spelling.
    Falls back to ``LOAN_SCHEMA`` if the headers contain no column names.
    """
    names = headers.select(
        F.posexplode(parse_header(F.col("header_text"))).alias("position", "name")
    )
    grouped_names = names.filter(F.col("name") != "").groupBy(
        F.lower("name").alias("key")
    )
    columns_df = grouped_names.agg(
        F.min("name").alias("name"), F.avg("position").alias("position")
    )
    rows = columns_df.orderBy("position", "key").take(_MAX_COLUMNS + 1)
    if len(rows) > _MAX_COLUMNS:
        raise ValueError(
            f"The headers name more than {_MAX_COLUMNS} columns; give a schema to choose among them"
        )
    fields = [
        LOAN_SCHEMA[key] if key in LOAN_COLUMNS else StructField(name, StringType())
        for key, name, _ in rows
    ]
    return StructType(fields) if fields else LOAN_SCHEMA
