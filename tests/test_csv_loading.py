"""Tests for consistent behaviour across all CSV readers. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
import random
import zlib

import pytest
from pyspark.sql import functions as F

from lendscope import CsvOptions, Rules, load_table, process_loans, save_table, validate
from lendscope.cli import SUCCESS, main
from lendscope.functions.csv_cells import has_unclosed_quote
from lendscope.operators.deliveries import validate_files, validate_source_columns
from lendscope.plans.delivery_checks import check_deliveries
from lendscope.queries.data_quality import EVENT_RULES
from lendscope.schema import LOAN_COLUMNS
from lendscope.session import create_small_dataframe
from lendscope.sources.csv_lines import read_lines, read_records
from lendscope.sources.tables import read_table
from lendscope.sources.text_files import read_headers
from lendscope.streaming.inbox import CsvInbox
from lendscope.streaming.runtime import StreamSettings
from tests.awkward_tables import format_csv_line
from tests.support import create_lines_df, loan, get_physical_plan

HEADER = format_csv_line(LOAN_COLUMNS)
RECORD = format_csv_line(loan().values())
MULTILINE_RECORD = RECORD.replace("EDUCATION", '"school\nfees"')


def test_all_readers_count_the_same_records(any_spark, tmp_path):
    input_dir = tmp_path / "inbox.csv"
    input_dir.mkdir()
    wide_line = RECORD + ",x" * 21_000
    quoted_wide_line = RECORD + ',"x"' * 21_000
    (input_dir / "a.csv").write_text(
        "\n".join([HEADER, "\t", "", "  ", RECORD, wide_line, quoted_wide_line, HEADER])
    )

    run = process_loans(any_spark, str(input_dir), str(tmp_path / "out.parquet"))
    inbox = CsvInbox(any_spark, str(input_dir), str(tmp_path / "table"))
    inbox.start(StreamSettings(str(tmp_path / "checkpoint"))).awaitTermination()
    records_df = read_records(any_spark, str(input_dir))
    for df in (run.loans, inbox.read(), records_df):
        assert sorted(row.loan_id for row in df.collect()) == [
            "\t",
            *["LOAN00000001"] * 3,
            "loan_id",
        ]
    validation_df = validate_files(read_lines(any_spark, str(input_dir)))
    assert validation_df.select("total_records", "validation_status").collect() == [
        (5, False)
    ]
    assert (
        run.validation.total_records,
        run.validation.passed,
        run.validation.unclosed_quotes,
    ) == (5, False, 0)


def test_file_metadata_joins_respect_broadcast_threshold(strained_spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text(f"{HEADER}\n{RECORD}")
    for reader in (
        load_table,
        read_records,
        lambda *args: validate_files(read_lines(*args)),
    ):
        df = reader(strained_spark, str(path))
        # Only hot-key salts (at most two per task) may still be broadcast.
        joins = [
            line
            for line in get_physical_plan(df).splitlines()
            if "Join" in line and "[_key#" not in line
        ]
        assert joins and all("SortMergeJoin" in join for join in joins)


def test_read_headers_reads_only_start_of_file(spark, tmp_path):
    compressed = gzip.compress(
        f"\n{HEADER}\n{random.Random(0).randbytes(2_000_000).hex()}".encode()
    )
    (tmp_path / "cut off é 100%.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    assert [
        row.header_text for row in read_headers(spark, [str(tmp_path)]).collect()
    ] == [HEADER]


def test_headers_are_read_from_files_with_spark_only_codecs(spark, tmp_path):
    (tmp_path / "a.csv.deflate").write_bytes(
        zlib.compress(b" \nloan_amount,loan_id\n5,A\n")
    )
    assert load_table(spark, str(tmp_path), file_format="csv").collect() == [(5.0, "A")]


def test_loans_round_trip_through_csv(spark, data_root, tmp_path):
    loans_df = read_table(spark, str(data_root / "sf0.01"), "loans")
    path = str(tmp_path / "loans.csv")
    assert not loans_df.filter(F.col("loan_purpose").contains("\n")).isEmpty()
    save_table(loans_df, path)
    loaded_df = load_table(spark, path)
    expected_df = loans_df.replace("", None).replace(
        [float("nan"), float("inf"), -float("inf")], None
    )
    assert (
        loaded_df.count() == loans_df.count()
        and loaded_df.exceptAll(expected_df).isEmpty()
    )


def test_has_unclosed_quote_flags_only_lines_ending_inside_quoted_field(spark):
    expected = dict.fromkeys(['a,"b', '"a,b","c""', '"', '"a"x,"b'], True)
    expected |= dict.fromkeys(['a,"b"', '5" disk,x', '"a,""b"'], False)
    df = create_small_dataframe(spark, [(line,) for line in expected], "line string")
    assert (
        dict(df.select("line", has_unclosed_quote(F.col("line"))).collect()) == expected
    )


def test_unclosed_quote_count_is_logged_and_reported(any_spark, tmp_path, caplog):
    path = tmp_path / "foreign.csv"
    path.write_text("\n".join([HEADER, MULTILINE_RECORD, RECORD, MULTILINE_RECORD]))
    assert (
        load_table(any_spark, str(path), csv=CsvOptions(multi_line=True)).count() == 3
    )
    assert "unclosed" not in caplog.text

    load_table(any_spark, str(path))
    assert (
        process_loans(
            any_spark, str(path), str(tmp_path / "out.parquet")
        ).validation.unclosed_quotes
        == 2
    )
    assert caplog.text.count("2 line(s) with an unclosed quote") == 2
    report_df = any_spark.read.json(
        str(tmp_path / "out.parquet.reports/validation.json")
    )
    assert report_df.filter("check_name = 'unclosed_quotes'").first().n_rows == 2


@pytest.mark.parametrize(("options", "n_records"), [([], 2), (["--multi-line"], 1)])
def test_inbox_parses_multiline_fields_if_enabled_and_warns_otherwise(
    spark, tmp_path, caplog, options, n_records
):
    inbox_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    inbox_dir.mkdir()
    (inbox_dir / "a.csv").write_text(f"{HEADER}\n{MULTILINE_RECORD}\n")
    assert (
        main(
            [
                "watch",
                str(inbox_dir),
                table_path,
                str(tmp_path / "checkpoint"),
                *options,
            ]
        )
        == SUCCESS
    )
    assert CsvInbox(spark, str(inbox_dir), table_path).read().count() == n_records
    assert ("1 line(s) with an unclosed quote" in caplog.text) == (not options)


def test_non_loan_table_has_same_outliers_in_csv_and_parquet(
    spark, data_root, tmp_path
):
    events_df = read_table(spark, str(data_root / "sf0.01"), "events")
    path = str(tmp_path / "events.csv")
    save_table(events_df, path)
    csv_report = validate(load_table(spark, path), EVENT_RULES)
    assert (
        csv_report == validate(events_df, EVENT_RULES)
        and csv_report.outliers["value"] > 0
    )


def test_rules_match_source_columns_case_insensitively(spark, tmp_path, capsys):
    path = tmp_path / "own.csv"
    rules_path = tmp_path / "rules.json"
    branch_values = [*"1" * 12, " 9e1 ", "n/a", ""]
    path.write_text(
        "\n".join(
            [f"{HEADER},BranchNo", *(f"{RECORD},{value}" for value in branch_values)]
        )
    )
    settings = {
        "required_fields": ["LOAN_ID", "BranchNo"],
        "numerical_fields": ["branchno"],
    }
    run = process_loans(
        spark, str(path), str(tmp_path / "out.parquet"), Rules(**settings)
    )
    assert (run.validation.null_counts, run.validation.outliers) == (
        {"LOAN_ID": 0, "BranchNo": 1},
        {"branchno": 1},
    )
    assert "BranchNo" in run.loans.columns

    rules_path.write_text(json.dumps(settings))
    main(["validate", str(path), "--rules", str(rules_path)])
    assert json.loads(capsys.readouterr().out)["outliers"] == {"branchno": 1}


def test_source_columns_are_validated_per_file(spark, tmp_path, caplog):
    files = {
        "full": [" BRANCH ,id", "1,a", " 3,b", "x,c"],
        "gap": ["id,branch", "a,", "b"],
        "bare": ["Branch"],
        "other": ["id", "a"],
    }
    lines_df = create_lines_df(spark, files)
    report_df = check_deliveries(
        lines_df, str(tmp_path / "checks.parquet"), Rules(["Branch"], ["branch"])
    )
    assert sorted(report_df.drop("rule_kind").collect()) == [
        ("bare", "Branch", "Branch", 0, 0, None, None, True),
        ("bare", "branch", "Branch", 0, 0, None, None, True),
        ("full", "Branch", "BRANCH", 3, 0, None, None, True),
        ("full", "branch", "BRANCH", 2, 0, 2.0, 2**0.5, True),
        ("gap", "Branch", "branch", 0, 2, None, None, False),
        ("gap", "branch", "branch", 0, 0, None, None, False),
        ("other", "Branch", None, None, None, None, None, False),
        ("other", "branch", None, None, None, None, None, False),
    ]
    assert "2 file(s) fail validation, among them gap, other" in caplog.text
    with pytest.raises(ValueError, match="no required or numerical"):
        validate_source_columns(lines_df, Rules((), ()))
