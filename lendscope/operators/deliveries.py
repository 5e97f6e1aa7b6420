"""Parsing and validation of CSV deliveries supplied as (file_name, line_no, line_text) rows.

The lowest-numbered line of a file is its header, and every later non-blank line is a record. Headers
are joined to the lines, so even a very large file is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.csv_cells import (
    parse_header,
    is_blank,
    find_column_indices,
    split_cells,
)
from lendscope.functions.values import (
    INTEGER_PATTERN,
    any_of,
    quoted_col,
    concat_matching_names,
    parse_as,
    parse_date,
    parse_number,
)
from lendscope.operators.joins import lookup_join
from lendscope.operators.moments import with_group_moments
from lendscope.operators.shaping import explode_records
from lendscope.operators.validation import NUMERICAL, REQUIRED
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.schema import DATE_COLUMNS, LOAN_COLUMNS, LOAN_SCHEMA, NUMBER_COLUMNS
from lendscope.scratch import materialize

_TYPED_COLUMNS = (*NUMBER_COLUMNS, *DATE_COLUMNS)


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return (file_name, header_no, header_text) for each file."""
    return lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each record into a typed loan row with its file name and line number.

    A record is flagged ``malformed`` if its cell count differs from the header's, or if a numeric or
    date cell cannot be parsed. Malformed records are still loaded, with nulls for unparseable values.
    """
    return to_typed_records(
        _records_with_layout(lines, _parse_headers(lines), LOAN_COLUMNS)
    )


def build_header_layout(header: Column, columns: Sequence[str]) -> list[Column]:
    """Build expressions for the header's column count and the positions of the given columns within it."""
    return [
        F.size(header).alias("_width"),
        find_column_indices(columns, header).alias("_positions"),
    ]


def to_typed_records(records: DataFrame) -> DataFrame:
    """Parse record lines into typed loan rows, as ``parse_records`` does.

    The input must already include the output of ``build_header_layout`` for the loan columns.
    """
    cells_df = _extract_named_cells(records, LOAN_COLUMNS)
    parsed_values = {
        f"_value_{name}": parse_as(F.col(name), LOAN_SCHEMA[name].dataType)
        for name in _TYPED_COLUMNS
    }
    has_parse_error = any_of(
        F.isnotnull(name) & F.isnull(f"_value_{name}") for name in _TYPED_COLUMNS
    )
    return cells_df.withColumns(parsed_values).select(
        "file_name",
        "line_no",
        *(
            F.col(f"_value_{name}").alias(name) if name in _TYPED_COLUMNS else name
            for name in LOAN_COLUMNS
        ),
        (F.col("_misshapen") | has_parse_error).alias("malformed"),
    )


def find_unparseable_cells(lines: DataFrame) -> DataFrame:
    """Return every non-empty numeric or date cell that would parse to null, with its location and raw line."""
    cells_df = _extract_named_cells(
        _records_with_layout(lines, _parse_headers(lines), _TYPED_COLUMNS),
        _TYPED_COLUMNS,
    ).unpivot(
        ["file_name", "line_no", "line_text"],
        list(_TYPED_COLUMNS),
        "column_name",
        "cell_text",
    )
    text = F.col("cell_text")
    is_date = F.col("column_name").isin(*DATE_COLUMNS)
    is_unparseable = F.when(is_date, F.isnull(parse_date(text))).otherwise(
        F.isnull(parse_number(text))
    )
    unparseable_df = cells_df.filter(F.isnotnull(text) & is_unparseable)
    return unparseable_df.select(
        "file_name", "line_no", "column_name", "cell_text", "line_text"
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types, choosing the first of integer, double, date and string that fits all values."""
    headers_df = _parse_headers(lines)
    text = F.col("text")
    cells_df = (
        _select_record_lines(lines, headers_df.drop("header"))
        .select(
            "file_name",
            F.posexplode(split_cells(F.col("line_text"))).alias("position", "text"),
        )
        .withColumn("text", F.trim(text))
        .filter(text != "")
    )
    type_checks = {
        "integer": text.rlike(INTEGER_PATTERN),
        "double": F.isnotnull(parse_number(text)),
        "date": F.isnotnull(parse_date(text)),
    }
    types_df = cells_df.groupBy("file_name", "position").agg(
        F.count("*").alias("n_values"),
        F.coalesce(
            *(F.when(F.bool_and(check), name) for name, check in type_checks.items())
        ).alias("inferred_type"),
    )
    columns_df = headers_df.select(
        "file_name", F.posexplode("header").alias("position", "column_name")
    )
    return (
        columns_df.join(types_df, ["file_name", "position"], "left")
        .withColumn("column_name", F.lower("column_name"))
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            "n_values",
            "inferred_type",
        )
        .fillna({"n_values": 0, "inferred_type": "string"})
    )


def validate_files(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate each file independently, detecting outliers from that file's mean and standard deviation.

    A file fails if a required field is missing from its header or contains a null.
    """
    headers_df = _parse_headers(lines)
    columns = list(dict.fromkeys([*rules.required_fields, *rules.numerical_fields]))
    values = {
        name: parse_as(quoted_col(name), LOAN_SCHEMA[name].dataType)
        for name in columns
        if name in LOAN_COLUMNS
    }
    values |= {name: quoted_col(name) for name in columns if name not in values}
    n_nulls = sum(
        (F.isnull(values[name]).cast("int") for name in rules.required_fields), F.lit(0)
    )
    records_df = _extract_named_cells(
        _records_with_layout(lines, headers_df, columns), columns
    ).select(
        "file_name",
        n_nulls.alias("_n_nulls"),
        *(
            parse_number(quoted_col(name)).alias(name)
            for name in rules.numerical_fields
        ),
    )

    records_df, moments = with_group_moments(
        materialize(records_df), rules.numerical_fields, by="file_name"
    )
    outlier_counts = (
        F.count_if(moments[name].is_outlier(quoted_col(name), rules.outlier_sigmas))
        for name in moments
    )
    counts_df = records_df.groupBy("file_name").agg(
        F.count("*").alias("total_records"),
        F.sum("_n_nulls").alias("n_nulls"),
        sum(outlier_counts, F.lit(0).cast("bigint")).alias("n_outliers"),
    )

    is_missing = {
        name: find_column_indices([name], F.col("header"))[0] < 0
        for name in rules.required_fields
    }
    n_missing = sum(
        (condition.cast("int") for condition in is_missing.values()), F.lit(0)
    )
    files_df = headers_df.join(counts_df, "file_name", "left").fillna(
        0, ["total_records", "n_nulls", "n_outliers"]
    )
    return files_df.select(
        "file_name",
        "total_records",
        concat_matching_names(is_missing).alias("absent_required"),
        (F.col("n_nulls") - n_missing * F.col("total_records")).alias("required_nulls"),
        "n_outliers",
        (n_missing + F.col("n_nulls") == 0).alias("validation_status"),
    )


def validate_source_columns(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return one validation result per file and rule. Rules may name any source column, case-insensitively.

    A required cell fails if it is missing or empty. A numerical cell is counted if it parses as a number, and fails
    if it is an outlier within its file. ``header_name`` is the column name as spelled in the file; if the column is
    missing, the metrics are null. A file's ``validation_status`` is false if a required column is missing or has
    a failing cell.
    """
    headers_df = _parse_headers(lines)
    required = rules.required_fields
    numerical = rules.numerical_fields
    columns = list(dict.fromkeys(name.lower() for name in (*required, *numerical)))
    if not columns:
        raise ValueError("The rules name no required or numerical field")
    non_null_flags = {
        f"_filled_{index}": F.isnotnull(quoted_col(name.lower()))
        for index, name in enumerate(required)
    }
    numeric_values = {
        f"_number_{index}": parse_number(quoted_col(name.lower()))
        for index, name in enumerate(numerical)
    }
    records_df = _extract_named_cells(
        _records_with_layout(lines, headers_df, columns), columns
    ).withColumns(non_null_flags | numeric_values)
    records_df = materialize(
        records_df.select("file_name", *non_null_flags, *numeric_values)
    )
    records_df, moments = with_group_moments(
        records_df, list(numeric_values), by="file_name"
    )

    def build_metrics(
        n_values: Column, n_failed: Column, mean: Column, std_dev: Column
    ) -> Column:
        schema = "struct<n_values: bigint, n_failed: bigint, mean_value: double, std_dev: double>"
        return F.struct(n_values, n_failed, mean, std_dev).cast(schema)

    metric_aggs = [
        build_metrics(
            F.count_if(name), F.count_if(~F.col(name)), F.lit(None), F.lit(None)
        )
        for name in non_null_flags
    ]
    for name, stats in moments.items():
        n_outliers = F.count_if(stats.is_outlier(F.col(name), rules.outlier_sigmas))
        metric_aggs.append(
            build_metrics(
                F.count(name), n_outliers, F.max(stats.mean), F.max(stats.std_dev)
            )
        )
    checks = [
        *((REQUIRED, name) for name in required),
        *((NUMERICAL, name) for name in numerical),
    ]
    files_df = headers_df.join(
        records_df.groupBy("file_name").agg(F.array(metric_aggs).alias("figures")),
        "file_name",
        "left",
    )
    files_df = files_df.withColumn(
        "positions", find_column_indices([name for _, name in checks], F.col("header"))
    )

    def build_check_result(index: int) -> dict[str, Column | str]:
        position = F.get("positions", index)
        metrics = F.get("figures", index)
        return {
            "rule_kind": checks[index][0],
            "column_name": checks[index][1],
            "header_name": F.get("header", position),
            **{
                field: F.when(position >= 0, F.coalesce(metrics[field], F.lit(0)))
                for field in ("n_values", "n_failed")
            },
            **{field: metrics[field] for field in ("mean_value", "std_dev")},
        }

    results = list(map(build_check_result, range(len(checks))))
    has_failure = any_of(
        ~result["n_failed"].eqNullSafe(0) for result in results[: len(required)]
    )
    return files_df.select(
        "file_name", explode_records(results), (~has_failure).alias("validation_status")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same header and records as a file whose name sorts earlier.

    Loading both would double-count loans. Blank lines and record order are ignored. Files are compared by an
    order-independent 128-bit fingerprint summed from line hashes, which avoids collecting a file's lines or
    comparing files pairwise. Header-only files are excluded.
    """
    join_keys = ["n_lines", "fingerprint"]
    hash_sums = (
        F.sum(F.shiftright(F.xxhash64(F.lit(seed), "line_text"), 32))
        for seed in range(4)
    )
    fingerprint = F.array(F.min_by(F.xxhash64("line_text"), "line_no"), *hash_sums)
    non_blank_df = lines.filter(~is_blank(F.col("line_text")))
    files_df = non_blank_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"), fingerprint.alias("fingerprint")
    )
    files_df = materialize(files_df.filter(F.col("n_lines") > 1))
    groups_df = files_df.groupBy(*join_keys).agg(
        F.min("file_name").alias("original_name"), F.count("*").alias("n_files")
    )
    duplicates_df = lookup_join(
        files_df,
        materialize(groups_df.filter(F.col("n_files") > 1)),
        join_keys,
        "inner",
    )
    return duplicates_df.filter(F.col("file_name") != F.col("original_name")).select(
        "file_name", "original_name", "n_lines"
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return (file_name, header_no, header) for each file, where ``header`` is an array of column names."""
    header = parse_header(F.col("header_text")).alias("header")
    return materialize(get_header_lines(lines).select("file_name", "header_no", header))


def _select_record_lines(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Join each line to its file's metadata, and drop header and blank lines."""
    joined_df = lookup_join(lines, file_metadata, ["file_name"])
    return joined_df.filter(
        (F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line_text"))
    )


def _records_with_layout(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return _select_record_lines(
        lines,
        headers.select(
            "file_name", "header_no", *build_header_layout(F.col("header"), columns)
        ),
    )


def _extract_named_cells(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract a string column for each name in the header layout. Missing or empty cells become null."""
    cells_df = records.withColumn("_cells", split_cells(F.col("line_text"))).select(
        "file_name",
        "line_no",
        "line_text",
        (F.size("_cells") != F.col("_width")).alias("_misshapen"),
        *(
            F.get("_cells", F.get("_positions", index)).alias(name)
            for index, name in enumerate(columns)
        ),
    )
    return cells_df.withColumns(
        {name: F.when(quoted_col(name) != "", quoted_col(name)) for name in columns}
    )
