"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendscope.schema import CHANGE_SCHEMA, LOAN_SCHEMA
from lendscope.scratch import materialize
from lendscope.session import create_small_dataframe

Record = dict[str, Any]
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
OUTCOMES_SCHEMA = "loan_id string, observed_on date, defaulted boolean"


def loan(number: int = 1, **values: Any) -> Record:
    """Build a valid Low Risk loan record, with ``values`` overriding the defaults."""
    return {
        "loan_id": f"LOAN{number:08d}",
        "customer_id": f"CUST{number:06d}",
        "loan_amount": 1000.0,
        "interest_rate": 5.0,
        "start_date": date(2023, 1, 15),
        "end_date": date(2024, 1, 15),
        "payment_frequency": "MONTHLY",
        "loan_purpose": "EDUCATION",
        "credit_score": 700.0,
        "debt_to_income_ratio": 0.0,
        "payment_history_score": 100.0,
    } | values


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def change(
    update_id: int, change_type: str, changed_at: str, number: int = 1, **values: Any
) -> Record:
    """Build a CDC record for ``loan(number)``. ``received_at`` defaults to ``changed_at``."""
    row = (
        {"loan_id": loan(number)["loan_id"]}
        if change_type == "delete"
        else loan(number)
    )
    timestamps = {
        "changed_at": parse_utc(changed_at),
        "received_at": parse_utc(changed_at),
    }
    return {
        "update_id": update_id,
        "change_type": change_type,
        **timestamps,
        **row,
        **values,
    }


def create_df(
    spark: SparkSession,
    records: Iterable[Mapping[str, Any]],
    schema: StructType = LOAN_SCHEMA,
) -> DataFrame:
    return create_small_dataframe(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def create_three_loan_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of three valid loans with only eight columns, integer credit scores and string dates."""
    return create_small_dataframe(
        spark,
        [
            ("LOAN001", "CUST001", 10000.0, 5.0, "2023-01-01", "2024-01-01", 700, 0.3),
            ("LOAN002", "CUST002", 20000.0, 7.0, "2023-02-01", "2024-02-01", 650, 0.4),
            ("LOAN003", "CUST003", 15000.0, 6.0, "2023-03-01", "2024-03-01", 800, 0.2),
        ],
        "loan_id string, customer_id string, loan_amount double, interest_rate double,"
        " start_date string, end_date string, credit_score bigint, debt_to_income_ratio double",
    )


def create_changes_df(spark: SparkSession, records: Iterable[Record]) -> DataFrame:
    return create_df(spark, records, CHANGE_SCHEMA)


def create_outcomes_df(
    spark: SparkSession, outcomes: Iterable[tuple[str, bool | None]]
) -> DataFrame:
    return create_small_dataframe(spark, outcomes, "loan_id string, defaulted boolean")


def create_lines_df(
    spark: SparkSession, lines_by_file: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        (name, *numbered_line)
        for name, lines in lines_by_file.items()
        for numbered_line in enumerate(lines, 1)
    ]
    return create_small_dataframe(spark, rows, LINES_SCHEMA)


def write_parquet(
    path: Path, records: Sequence[Record], schema: StructType | pa.Schema
) -> None:
    arrow_schema = to_arrow_schema(schema) if isinstance(schema, StructType) else schema
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), path, row_group_size=200
    )


def collect_records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"]
        for row in materialize(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def compute_roc_auc(values: pd.Series, is_positive: pd.Series) -> float:
    return (values.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert_same_records(actual.to_pylist(), expected.to_pylist())


def assert_same_records(actual: Sequence[Record], expected: Sequence[Record]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _is_close(actual_row[name], value)
        }
        assert not mismatches, f"in {expected_row}"


def _type_name(data_type: pa.DataType) -> str:
    return str(data_type).partition("[")[0].removeprefix("large_")


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(record: Record) -> tuple:
    values = [record[name] for name in sorted(record)]
    non_float_keys = [
        str(x.timestamp() if isinstance(x, datetime) else x)
        for x in values
        if type(x) is not float
    ]
    return (
        non_float_keys,
        [value is None for value in values],
        [value for value in values if type(value) is float],
    )
