from __future__ import annotations

from lendscope.operators.mastering import Mastering
from lendscope.plans.master_book import publish_master_book
from tests.support import (
    change,
    create_changes_df,
    create_df,
    loan,
    create_three_loan_df,
)


def test_master_book_applies_source_priority_and_reconciles_row_counts(
    spark, tmp_path, caplog
):
    latest_update = change(2, "update", "2025-01-02", 1, loan_amount=9_000.0)
    changes = [
        latest_update,
        latest_update,
        change(3, "update", "2025-01-01", 1),
        change(4, "delete", "2025-01-01", 2),
    ]
    changes.append(change(5, "insert", "2025-01-01", loan_id=None))
    loans = [loan(loan_id=" loan1 "), loan(2), loan(loan_id="UNKNOWN")]
    loans += [loan(4, loan_amount=None), loan(4, loan_amount=5.0)]
    stale_part_file = tmp_path / "loans.parquet/part-00099.parquet"
    stale_part_file.parent.mkdir()
    stale_part_file.write_text("Made up for the test: what a stopped run left behind.")

    sources = {"book": create_df(spark, loans), "legacy": create_three_loan_df(spark)}
    master = publish_master_book(
        create_changes_df(spark, changes), sources, str(tmp_path)
    )

    columns = (
        "loan_id",
        "source_name",
        "n_rows",
        "loan_amount",
        "risk_category",
        "is_complete",
    )
    assert sorted(master.loans.select(*columns).collect()) == [
        ("LOAN00000001", "feed", 4, 9_000.0, "High Risk", True),
        ("LOAN00000003", "legacy", 1, 15_000.0, "High Risk", False),
        ("LOAN00000004", "book", 2, 5.0, "Low Risk", True),
    ]
    assert sorted(
        master.rejected.select("source_name", "loan_id", "update_id").collect()
    ) == [
        ("book", "UNKNOWN", None),
        ("feed", None, 5),
    ]
    assert sorted(master.accounts.collect()) == [
        ("book", 5, 1, 2, 1, 1),
        ("feed", 4, 1, 1, 1, 1),
        ("legacy", 3, 0, 1, 1, 1),
    ]
    assert (
        not master.validation.passed
        and "payment_frequency has 1 null(s)" in caplog.text
    )
    assert (
        master.reports.summary.first().total_loans,
        len(master.reports.dashboard),
    ) == (3, 4)


def test_deduplication_scales_parallelism_and_keeps_one_record_for_hot_key(
    spark, small_tasks
):
    loans_df = spark.range(20_000).selectExpr("concat('LOAN', id) AS loan_id")
    changes = [
        change(update_id, "update", "2025-01-01", loan_amount=float(update_id))
        for update_id in range(3_000)
    ]
    mastering = Mastering.of(
        create_changes_df(spark, changes + changes[:1] * 3_000), {"book": loans_df}
    )

    assert mastering.loans().count() == 20_000
    hot_key_df = (
        mastering.loans()
        .filter("n_rows > 1")
        .select("loan_id", "source_name", "loan_amount", "n_rows")
    )
    assert hot_key_df.collect() == [("LOAN00000001", "feed", 2_999.0, 3_001)]
    assert (
        max(
            n_rows
            for _, n_rows in mastering.winners.groupBy("_metadata.file_path")
            .count()
            .collect()
        )
        < 1_500
    )
