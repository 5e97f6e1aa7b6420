from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from lendscope import (
    Gate,
    ValidationError,
    load_table,
    process_loans,
    save_table,
    score,
    summarize,
)
from lendscope.cli import SUCCESS, VALIDATION_FAILED, main
from lendscope.operators.book_sums import PortfolioAggregates
from lendscope.operators.dashboard import (
    amount_heatmap,
    monthly_metrics,
    risk_distribution,
)
from lendscope.plans.publish import publish_dashboard
from lendscope.queries.processing import REDUCED_RULES
from lendscope.session import create_small_dataframe
from lendscope.streaming.inbox import CsvInbox
from tests.awkward_tables import awkward_tables
from tests.support import (
    LINES_SCHEMA,
    assert_same_records,
    change,
    create_changes_df,
    create_df,
    loan,
    collect_records,
    create_three_loan_df,
)


@pytest.fixture
def incomplete_csv(spark, tmp_path) -> str:
    path = str(tmp_path / "raw.csv")
    save_table(
        create_df(
            spark,
            [
                loan(1),
                loan(2, loan_amount=9_000.0),
                loan(3, end_date=None, customer_id=None),
            ],
        ),
        path,
    )
    return path


def read_json_output(output_dir) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_process_writes_loans_and_all_reports(spark, tmp_path):
    save_table(create_three_loan_df(spark), str(tmp_path / "raw.csv"))
    result = process_loans(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "out.parquet"), REDUCED_RULES
    )

    assert result.validation.passed
    assert sorted(
        pq.read_table(tmp_path / "out.parquet")["loan_duration_days"].to_pylist()
    ) == [365, 365, 366]
    [summary] = read_json_output(tmp_path / "out.parquet.reports/summary.json")
    assert summary["risk_distribution"] == {
        "Low Risk": 3,
        "Medium Risk": 0,
        "High Risk": 0,
    }
    assert (
        summary["total_loans"],
        summary["total_loan_value"],
        len(summary["timestamp"]),
    ) == (3, 45_000.0, 19)
    assert len(read_json_output(tmp_path / "out.parquet.reports/validation.json")) == 6
    row_counts = {name: df.count() for name, df in result.dashboard.items()}
    assert row_counts == {
        "risk_distribution": 1,
        "amount_heatmap": 0,
        "monthly_metrics": 3,
        "correlation": 36,
    }


def test_failed_validation_only_warns_and_rerun_clears_partial_output(
    spark, incomplete_csv, tmp_path, caplog
):
    output = tmp_path / "out.csv"
    for stale_file in (
        output / "part-00099.csv",
        output / "_temporary/0/task_1/part-00098.csv",
    ):
        stale_file.parent.mkdir(parents=True, exist_ok=True)
        stale_file.write_text("loan_id\nLEFT OVER\n")

    result = process_loans(spark, incomplete_csv, str(output))
    assert "end_date has 1 null(s)" in caplog.text
    assert (result.validation.passed, result.loans.count(), result.summary.count()) == (
        False,
        3,
        1,
    )
    assert not (output / "_temporary").exists()


def test_quarantine_gate_quarantines_incomplete_rows(spark, incomplete_csv, tmp_path):
    result = process_loans(
        spark, incomplete_csv, str(tmp_path / "out.parquet"), gate="quarantine"
    )
    assert sorted(row.risk_category for row in result.loans.collect()) == [
        "High Risk",
        "Low Risk",
    ]
    expected_quarantined = loan(
        3, end_date=None, customer_id=None, reasons="customer_id,end_date"
    )
    assert [row.asDict() for row in result.quarantine.collect()] == [
        expected_quarantined
    ]
    assert (result.validation.total_records, result.summary.first().total_loans) == (
        3,
        2,
    )


def test_fail_gate_raises_without_writing_output(spark, incomplete_csv, tmp_path):
    with pytest.raises(ValidationError, match="customer_id"):
        process_loans(
            spark, incomplete_csv, str(tmp_path / "out.parquet"), gate=Gate.FAIL
        )
    assert [path.name for path in tmp_path.iterdir()] == ["raw.csv"]


@pytest.mark.parametrize(
    "output", ["raw.csv", "raw.csv/", "raw.csv/out.parquet", "x/../raw.csv", "out.xlsx"]
)
def test_rejects_invalid_output_path_before_writing(
    spark, incomplete_csv, tmp_path, output
):
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(ValueError):
        process_loans(spark, incomplete_csv, f"file:{tmp_path}/{output}")
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_dashboard_tables_are_written_in_key_order(strained_spark, tmp_path):
    publish_dashboard(
        score(create_df(strained_spark, awkward_tables()["loans"])), str(tmp_path)
    )
    key_column_counts = {
        "risk_distribution": 1,
        "amount_heatmap": 2,
        "monthly_metrics": 1,
        "correlation": 2,
    }
    for name, n_key_columns in key_column_counts.items():
        part_files = sorted((tmp_path / f"{name}.parquet").glob("part-*"))
        keys = [
            list(row.values())[:n_key_columns]
            for part in part_files
            for row in pq.read_table(part).to_pylist()
        ]
        assert len(keys) > 2
        assert keys == sorted(keys)


def test_summary_and_dashboard_reports_share_single_scan(spark, tmp_path):
    scored_df = score(
        save_table(
            create_df(spark, awkward_tables()["loans"]), str(tmp_path / "book.parquet")
        )
    )
    aggregates = PortfolioAggregates.of(scored_df).condensed()
    for build_report in (summarize, risk_distribution, amount_heatmap, monthly_metrics):
        shared_df, direct_df = (
            build_report(source).drop("timestamp") for source in (aggregates, scored_df)
        )
        assert direct_df.inputFiles() and not shared_df.inputFiles()
        assert_same_records(collect_records(shared_df), collect_records(direct_df))


def test_cli_generates_and_processes_loans(spark, tmp_path, capsys):
    raw_path = str(tmp_path / "raw.csv")
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"risk_weights": {"interest_rate": 1}}')
    assert main(["generate", raw_path, "--loans", "50"]) == SUCCESS
    assert (
        main(
            [
                "process",
                raw_path,
                str(tmp_path / "out.parquet"),
                "--rules",
                str(rules_path),
                "--gate",
                "fail",
            ]
        )
        == SUCCESS
    )
    assert json.loads(capsys.readouterr().out)["risk_distribution"]["Low Risk"] == 50


def test_cli_reports_validation_failure_in_exit_code(incomplete_csv, tmp_path, capsys):
    assert main(["validate", incomplete_csv]) == VALIDATION_FAILED
    assert json.loads(capsys.readouterr().out)["null_counts"]["end_date"] == 1
    assert (
        main(["process", incomplete_csv, str(tmp_path / "out.csv"), "--gate", "fail"])
        == VALIDATION_FAILED
    )


def test_cli_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == SUCCESS
    assert "risk_distribution: Loans per risk category." in capsys.readouterr().out
    output = tmp_path / "result.parquet"
    assert (
        main(
            [
                "query",
                "risk_distribution",
                str(data_root / "sf0.001"),
                "--output",
                str(output),
            ]
        )
        == SUCCESS
    )
    assert pq.read_table(output).num_rows == 3


def test_cli_merges_changes_into_loan_store(spark, tmp_path):
    book_path, store_path, export_path = (
        str(tmp_path / name) for name in ("book.parquet", "store", "current.parquet")
    )
    save_table(create_df(spark, [loan(1), loan(2)]), book_path)
    for loan_number, operation in ((2, "delete"), (3, "insert")):
        batch_path = str(tmp_path / f"{operation}.parquet")
        save_table(
            create_changes_df(
                spark, [change(loan_number, operation, "2025-01-01", loan_number)]
            ),
            batch_path,
        )
        assert (
            main(
                [
                    "merge",
                    batch_path,
                    store_path,
                    "--book",
                    book_path,
                    "--compact",
                    "--export",
                    export_path,
                ]
            )
            == SUCCESS
        )
    assert sorted(pq.read_table(export_path)["loan_id"].to_pylist()) == [
        "LOAN00000001",
        "LOAN00000003",
    ]


def test_cli_watch_ingests_inbox_files_exactly_once(spark, incomplete_csv, tmp_path):
    table_path = str(tmp_path / "processed")
    for _ in range(2):
        assert (
            main(["watch", incomplete_csv, table_path, str(tmp_path / "checkpoint")])
            == SUCCESS
        )
    assert CsvInbox(spark, incomplete_csv, table_path).read().count() == 3


def test_cli_restores_archived_files(spark, tmp_path):
    archive_path = str(tmp_path / "archive.parquet")
    restored_path = str(tmp_path / "restored.csv")
    save_table(
        create_small_dataframe(
            spark, [("a.csv", 2, "250.5"), ("a.csv", 1, "loan_amount")], LINES_SCHEMA
        ),
        archive_path,
    )
    assert main(["restore", archive_path, restored_path]) == SUCCESS
    assert collect_records(load_table(spark, restored_path)) == [{"loan_amount": 250.5}]
