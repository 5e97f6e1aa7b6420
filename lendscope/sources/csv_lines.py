"""Convert CSV deliveries to and from a table of (file_name, line_no, line_text).

Deliveries are archived and audited in this format because it preserves every raw line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.csv_cells import parse_header, is_blank
from lendscope.operators.deliveries import (
    get_header_lines,
    build_header_layout,
    to_typed_records,
)
from lendscope.operators.joins import lookup_join
from lendscope.schema import LOAN_COLUMNS
from lendscope.scratch import materialize, stage
from lendscope.sources.csv_files import delivery_name
from lendscope.sources.text_files import is_header_candidate, scan_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries as numbered lines. Delivery names must be unique. Fails fast on a missing path."""
    lines = _read_numbered_lines(spark, path).filter(
        ~(F.col("is_header") & F.col("is_later_part"))
    )
    return lines.select("file_name", "line_no", "line_text")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries as typed records, like ``parse_records`` on their archive, using only the line-numbering join."""
    return to_typed_records(
        _read_numbered_lines(spark, path).filter(
            ~F.col("is_header") & ~is_blank(F.col("line_text"))
        )
    )


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_part: int = 100_000
) -> None:
    """Restore archived deliveries to CSV files for reprocessing.

    Each delivery is split into part files under ``delivery=<name>/first_line=<n>`` so that large deliveries
    are written in parallel. Each part starts with the header, and gaps in line numbers are padded with blank
    lines so that ``read_lines`` recovers the original numbering. ``output_dir`` must not already exist.
    """
    line_no = F.col("line_no")
    header_no = F.col("header_no")
    # Write a blank header as "", or readers would skip it and treat the first record as the header.
    header_text = F.when(is_blank(F.col("header_text")), '""').otherwise(
        F.col("header_text")
    )
    headers = materialize(
        get_header_lines(lines).withColumn("header_text", header_text)
    )
    record_index = F.greatest(line_no - header_no - 1, F.lit(0))
    parts = lookup_join(lines, headers, ["file_name"]).withColumns(
        {
            "delivery": F.url_encode("file_name"),
            "first_line": header_no + record_index - record_index % lines_per_part,
        }
    )

    prev_line_no = F.lag(line_no).over(
        Window.partitionBy("delivery", "first_line").orderBy(line_no)
    )
    header_prefix = F.when(
        F.isnull(prev_line_no), F.concat("header_text", F.lit("\n"))
    ).otherwise("")
    padding = F.repeat(
        F.lit("\n"), (line_no - F.coalesce(prev_line_no, "first_line") - 1).cast("int")
    )
    text = F.when(line_no == header_no, F.col("header_text")).otherwise(
        F.concat(header_prefix, padding, "line_text")
    )
    sorted_df = parts.withColumn("text", text).sortWithinPartitions(
        "delivery", "first_line", "line_no"
    )
    sorted_df.select("delivery", "first_line", "text").write.partitionBy(
        "delivery", "first_line"
    ).text(output_dir)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line with its delivery name, line number within the delivery, and file layout.

    Large files are read in parallel blocks. A line's number is its position in its block, offset by the line
    counts of the preceding blocks. The aggregation that counts those lines also finds the header.
    """
    # Stage the scan so that counting and numbering see the same file splits.
    lines = stage(scan_lines(spark, [path]))
    first_line = F.regexp_extract(
        "path", r"/first_line=(-?[0-9]+)/[^/]+\z", 1
    ).try_cast("bigint")
    header = F.min(F.when(is_header_candidate(), F.struct("place", "line_text")))
    block_stats = (
        lines.groupBy("path", "block")
        .agg(
            F.min("place").alias("first_place"),
            F.count("*").alias("n_lines"),
            header.alias("header"),
        )
        .withColumns(
            {
                "file_name": delivery_name(F.col("path")),
                "first_line": F.coalesce(first_line, F.lit(1)),
            }
        )
    )
    file_window = Window.partitionBy("file_name", "path").orderBy("block")
    preceding_line_count = F.sum("n_lines").over(file_window) - F.col("n_lines")
    block_offsets = block_stats.withColumn(
        "header_text", F.first("header.line_text").over(file_window)
    ).select(
        "path",
        "block",
        "file_name",
        F.col("header.place").alias("header_place"),
        (
            F.col("first_line")
            > F.min("first_line").over(Window.partitionBy("file_name"))
        ).alias("is_later_part"),
        (F.col("first_line") + preceding_line_count - F.col("first_place")).alias(
            "shift"
        ),
        *build_header_layout(parse_header(F.col("header_text")), LOAN_COLUMNS),
    )
    return lookup_join(
        lines, materialize(block_offsets), ["path", "block"]
    ).withColumns(
        {
            "line_no": F.col("place") + F.col("shift"),
            "is_header": F.equal_null("place", "header_place"),
        }
    )
