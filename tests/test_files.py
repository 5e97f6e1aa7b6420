"""Tests for reading and writing files. The malformed values are synthetic."""

from __future__ import annotations

import gzip
import json
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from lendscope import CsvOptions, load_table, save_table
from lendscope.operators.deliveries import parse_records
from lendscope.schema import LOAN_SCHEMA
from lendscope.session import create_small_dataframe
from lendscope.sources.csv_files import read_csv
from lendscope.sources.csv_lines import read_lines, restore_files
from lendscope.sources.files import save_json, resolve_table_format
from tests.awkward_tables import awkward_tables, format_csv_line
from tests.support import (
    LINES_SCHEMA,
    assert_same_records,
    create_df,
    loan,
    collect_records,
    create_three_loan_df,
)


def generate_random_strings(characters: list[str], count: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(count)]


@pytest.fixture
def archive(spark):
    return create_df(
        spark, awkward_tables()["loan_csv_lines"], StructType.fromDDL(LINES_SCHEMA)
    )


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("a.csv", "csv"),
        ("x.parquet/a.CSV.gz", "csv"),
        ("s3a://b/a.parquet/", "parquet"),
        ("a.snappy.parquet", "parquet"),
    ],
)
def test_format_is_inferred_from_extension(path, expected):
    assert resolve_table_format(path) == expected


@pytest.mark.parametrize("path", ["a.json", "csv", "a.csv/part", "a.gz"])
def test_unsupported_extension_requires_explicit_format(spark, path):
    with pytest.raises(ValueError, match="Unsupported"):
        load_table(spark, path)
    with pytest.raises(ValueError, match="Unsupported"):
        save_table(create_df(spark, []), path)
    assert resolve_table_format(path, "CSV") == "csv"


@pytest.mark.parametrize("name", ["missing.csv", "missing.parquet"])
@pytest.mark.parametrize("load", [load_table, read_lines])
def test_missing_input_raises_on_load(spark, tmp_path, load, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load(spark, str(tmp_path / name))


@pytest.mark.parametrize("name", ["loans.csv", "loans.csv.gz", "loans.parquet"])
def test_save_table_round_trips_and_overwrites_existing_output(spark, tmp_path, name):
    loans = [
        loan(1, loan_purpose=' a, "b" \\ '),
        loan(2, end_date=None, loan_amount=0.1 + 0.2),
    ]
    save_table(create_df(spark, [loan(9)]), str(tmp_path / name))
    save_table(create_df(spark, loans), str(tmp_path / name))
    assert_same_records(collect_records(load_table(spark, str(tmp_path / name))), loans)


@pytest.mark.parametrize(
    "name", ["notes.txt", "payments.csv", "partners.csv", "2024/part-0.csv"]
)
def test_save_table_does_not_overwrite_directory_with_unrelated_files(
    spark, tmp_path, name
):
    unrelated_file = tmp_path / "a[1].csv" / name
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="Not replacing"):
        save_table(create_df(spark, [loan()]), str(tmp_path / "a[1].csv"))
    assert unrelated_file.read_text() == "keep me"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = generate_random_strings(
        ["a", " ", ",", '"', "\\", "\n", "\r", "\r\n", "#", "\t", "é", "\0"], 2_000
    )
    loans = [loan(i, loan_id=text, loan_purpose=text) for i, text in enumerate(texts)]
    path = str(tmp_path / "loans.csv")
    assert_same_records(
        collect_records(save_table(create_df(spark, loans), path)), loans
    )
    assert_same_records(
        collect_records(load_table(spark, path, csv=CsvOptions(multi_line=True))), loans
    )
    assert_same_records(collect_records(load_table(spark, path)), loans)


def test_csv_columns_match_header_with_declared_or_inferred_types(spark, tmp_path):
    path = str(tmp_path / "extract.csv")
    save_table(create_three_loan_df(spark), path)
    declared_df = load_table(spark, path)
    inferred_df = load_table(spark, path, csv=CsvOptions(infer_types=True))
    assert (
        declared_df.columns
        == inferred_df.columns
        == create_three_loan_df(spark).columns
    )
    assert declared_df.count() == inferred_df.count() == 3
    assert (
        dict(declared_df.dtypes)["credit_score"],
        dict(inferred_df.dtypes)["credit_score"],
    ) == ("double", "int")


def test_each_file_is_parsed_with_its_own_header(any_spark, tmp_path):
    (tmp_path / "a b+c.csv").write_bytes(
        b"\xef\xbb\xbfloan_amount,start_date\r\n1,2024-01-02\r\nn/a,2024-02-30,9\r\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'\n"Note", START_DATE ,Loan_Amount\nhi,2024-03-04, 2. \nshort')
    )
    assert_same_records(
        collect_records(
            read_csv(any_spark, [str(tmp_path)], CsvOptions(), with_file_name=True)
        ),
        [
            {
                "file_name": "a b+c.csv",
                "loan_amount": 1.0,
                "start_date": date(2024, 1, 2),
                "Note": None,
            },
            {
                "file_name": "a b+c.csv",
                "loan_amount": None,
                "start_date": None,
                "Note": None,
            },
            {
                "file_name": "b.csv.gz",
                "loan_amount": 2.0,
                "start_date": date(2024, 3, 4),
                "Note": "hi",
            },
            {
                "file_name": "b.csv.gz",
                "loan_amount": None,
                "start_date": None,
                "Note": "short",
            },
        ],
    )


def test_header_and_line_numbers_are_preserved_across_input_splits(
    strained_spark, tmp_path
):
    lines = ["loan_amount,loan_id", *(f"{i},LOAN{i:08d}" for i in range(2, 6_000))]
    path = tmp_path / "large.csv"
    path.write_text("\n".join(lines))
    assert strained_spark.read.text(str(path)).rdd.getNumPartitions() > 4

    rows = read_lines(strained_spark, str(path)).collect()
    assert sorted((row.line_no, row.line_text) for row in rows) == list(
        enumerate(lines, 1)
    )
    assert sorted(
        row.loan_amount for row in load_table(strained_spark, str(path)).collect()
    ) == list(range(2, 6_000))


def test_parse_records_handles_stdlib_csv_output(spark):
    texts = [
        *generate_random_strings(["a", " ", ",", '"', "\\", "é"], 2_000),
        '"' * 30_000,
    ]
    lines = [
        "loan_id,loan_purpose",
        *(format_csv_line([text, text[::-1]]) for text in texts),
    ]
    df = parse_records(
        create_small_dataframe(
            spark, [("a.csv", *line) for line in enumerate(lines)], LINES_SCHEMA
        )
    )
    parsed = [
        (row.loan_id, row.loan_purpose, row.malformed)
        for row in df.orderBy("line_no").collect()
    ]
    assert parsed == [(text, text[::-1], False) for text in texts]


def test_line_with_malformed_quotes_yields_one_record(spark, tmp_path):
    path = tmp_path / "broken.csv"
    path.write_text('loan_id,loan_amount\n"open,1\na"b",2\n"a"b,3\nfine,4\n')
    for df in (
        load_table(spark, str(path)),
        parse_records(read_lines(spark, str(path))),
    ):
        rows = df.collect()
        assert len(rows) == 4
        assert ("fine", 4.0) in [(row.loan_id, row.loan_amount) for row in rows]


def test_restore_files_preserves_records_and_limits_part_file_size(
    spark, archive, tmp_path
):
    output_dir = tmp_path / "restored"
    restore_files(archive, str(output_dir), lines_per_part=50)
    assert (
        max(
            len(part_file.read_bytes().splitlines())
            for part_file in output_dir.rglob("part-*")
        )
        == 51
    )

    expected = parse_records(archive)
    assert_same_records(
        collect_records(parse_records(read_lines(spark, str(output_dir)))),
        collect_records(expected),
    )
    restored = read_csv(
        spark, [str(output_dir)], CsvOptions(LOAN_SCHEMA), with_file_name=True
    )
    assert_same_records(
        collect_records(restored),
        collect_records(expected.drop("line_no", "malformed")),
    )


def test_save_json_writes_iso_dates_and_explicit_nulls(spark, tmp_path):
    record = loan(customer_id="", loan_purpose=None)
    assert collect_records(
        save_json(create_df(spark, [record]), str(tmp_path / "a[1].json"))
    ) == [record]
    [part_file] = (tmp_path / "a[1].json").glob("part-*")
    assert json.loads(part_file.read_text()) == record | {
        "start_date": "2023-01-15",
        "end_date": "2024-01-15",
    }


def test_csv_written_from_single_partition_is_read_back_in_parallel(
    strained_spark, tmp_path
):
    df = strained_spark.range(250_000, numPartitions=1).selectExpr(
        "id", "concat('a', chr(10), id) AS note"
    )
    saved_df = save_table(df, f"{tmp_path}/notes.csv").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    result_pdf = saved_df.toArrow().to_pandas()
    assert sorted(zip(result_pdf.id, result_pdf.note)) == [
        (i, f"a\n{i}") for i in range(250_000)
    ]
    assert result_pdf.task.value_counts().max() <= 100_000
