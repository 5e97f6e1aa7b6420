"""Tests for the loan store and its incrementally maintained aggregates."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from lendscope.operators.dashboard import monthly_metrics
from lendscope.plans.loan_store import LoanStore
from lendscope.plans.stored_totals import StoredTotals
from tests.support import (
    assert_same_records,
    change,
    create_changes_df,
    create_df,
    loan,
    collect_records,
)

MARCH, MAY = date(2023, 3, 1), date(2023, 5, 1)
LOAN_RECORDS = [
    loan(1),
    loan(1),
    loan(2),
    loan(3, start_date=MARCH),
    loan(loan_id=None),
]


@pytest.fixture
def store(spark, tmp_path) -> LoanStore:
    loan_store = LoanStore(spark, str(tmp_path / "store"))
    loan_store.create(create_df(spark, LOAN_RECORDS))
    return loan_store


def merge(store: LoanStore, *changes: dict) -> None:
    store.merge(create_changes_df(store.spark, changes))


def winners(
    store: LoanStore, version: int | None = None
) -> list[tuple[int, int | None]]:
    """Return sorted (loan number, applied update ID) pairs, one per row, using 0 for a missing loan ID."""
    return sorted(
        (int((row.loan_id or "LOAN0")[4:]), row.update_id)
        for row in store.read(version).collect()
    )


def test_merge_upserts_and_deletes_by_loan_id(store):
    merge(
        store,
        change(11, "update", "2025-01-02", 1, loan_amount=9_000.0),
        change(10, "update", "2025-01-02", 1),
        change(12, "delete", "2025-01-01", 2),
        change(13, "insert", "2025-01-01", 4),
        change(14, "delete", "2025-01-01", loan_id=None),
    )
    assert winners(store) == [(0, None), (1, 11), (3, None), (4, 13)]
    assert store.read().filter("update_id = 11").first().risk_category == "High Risk"
    assert winners(store, version=0) == [
        (0, None),
        (1, None),
        (1, None),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize("compacts", [False, True])
def test_late_arriving_change_does_not_override_newer_update_or_delete(store, compacts):
    merge(
        store,
        change(1, "update", "2025-01-05", 1),
        change(2, "delete", "2025-01-05", 2),
    )
    if compacts:
        store.compact()
    merge(
        store,
        *(
            change(10 + loan_number, "update", "2025-01-04", loan_number)
            for loan_number in (1, 2, 3)
        ),
    )
    assert winners(store) == [(0, None), (1, 1), (3, 13)]
    merge(
        store,
        change(20, "delete", "2025-01-06", 1),
        change(21, "insert", "2025-01-06", 2),
    )
    assert winners(store) == [(0, None), (2, 21), (3, 13)]


def test_job_replay_writes_no_new_files(spark, store, tmp_path):
    batch = [change(1, "update", "2025-01-05", 1), change(2, "delete", "2025-01-05", 2)]
    totals = StoredTotals.by_month(store, str(tmp_path / "months"))
    merge(store, *batch)
    totals.refresh()
    existing_files = sorted(tmp_path.rglob("*"))

    store.create(create_df(spark, LOAN_RECORDS))
    merge(store, *batch)
    totals.refresh()
    assert sorted(tmp_path.rglob("*")) == existing_files


def test_uncommitted_merge_is_invisible_and_can_be_retried(store, tmp_path):
    merge(store, change(1, "delete", "2025-01-05", 1))
    (tmp_path / "store/increment-1/_SUCCESS").unlink()
    assert len(winners(store)) == len(LOAN_RECORDS)
    merge(
        store,
        change(1, "delete", "2025-01-05", 1),
        change(2, "insert", "2025-01-05", 4),
    )
    assert winners(store) == [(0, None), (2, None), (3, None), (4, 2)]


def test_single_loan_update_prunes_other_buckets(spark, tmp_path):
    store = LoanStore(spark, str(tmp_path / "store"))
    store.create(create_df(spark, map(loan, reversed(range(200)))))
    totals = StoredTotals.by_month(store, str(tmp_path / "months"))
    totals.refresh()

    paths = tmp_path.glob("store/*/bucket=*/part-*")
    ids_by_file = {
        path: pq.ParquetFile(path).read()["loan_id"].to_pylist() for path in paths
    }
    assert len(ids_by_file) == 8 and all(
        ids == sorted(ids) for ids in ids_by_file.values()
    )
    for path, ids in ids_by_file.items():
        if loan(7)["loan_id"] not in ids:
            path.write_text(
                "Made unreadable for the test, so that opening it would fail the job."
            )
    for update_id, start_date in enumerate([MARCH, MAY]):
        merge(
            store, change(update_id, "update", "2025-01-05", 7, start_date=start_date)
        )
        totals.refresh()
    assert dict(totals.read().select("start_month", "n_loans").collect()) == {
        "2023-01": 199,
        "2023-05": 1,
    }


def test_reading_uninitialized_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LoanStore(spark, str(tmp_path)).read()


def test_refresh_writes_only_affected_months_and_drops_empty_months(store, tmp_path):
    totals = StoredTotals.by_month(store, str(tmp_path / "months"))
    totals.refresh()
    merge(store, change(1, "update", "2025-01-05", 3, start_date=MAY))
    totals.refresh()
    assert sorted(
        pq.read_table(tmp_path / "months/increment-1")["start_month"].to_pylist()
    ) == ["2023-03", "2023-05"]
    assert sorted(
        (row.start_month, row.n_loans) for row in totals.read().collect()
    ) == [("2023-01", 4), ("2023-05", 1)]


def test_refresh_after_multiple_merges_matches_full_recompute(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr("lendscope.plans.stored_totals._VERSIONS_PER_SNAPSHOT", 2)
    totals = StoredTotals.by_month(store, str(tmp_path / "months"))
    totals.refresh()
    merge(
        store,
        change(1, "update", "2025-01-01", 1, loan_amount=1e25),
        change(2, "insert", "2025-01-01", 4),
    )
    store.compact()
    null_start_date_update = change(4, "update", "2025-01-02", 2, start_date=None)
    merge(
        store,
        change(3, "update", "2025-01-02", 1, loan_amount=0.07),
        null_start_date_update,
    )
    merge(
        store,
        change(
            5,
            "update",
            "2025-01-03",
            4,
            start_date=MAY,
            loan_amount=None,
            end_date=None,
        ),
    )
    totals.refresh()
    assert_same_records(
        collect_records(totals.read().drop("n_loans")),
        collect_records(monthly_metrics(store.read())),
    )
