"""Tests for streaming jobs with multiple micro-batches, out-of-order input and restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendscope.plans.loan_store import LoanStore
from lendscope.plans.stored_totals import StoredTotals
from lendscope.queries.sql import expected_results_sql
from lendscope.schema import CHANGE_SCHEMA, LOAN_COLUMNS
from lendscope.sources.tables import read_table
from lendscope.sources.versions import publish_version, read_published
from lendscope.streaming import feed
from lendscope.streaming.inbox import CsvInbox
from lendscope.streaming.runtime import StreamSettings
from tests.awkward_tables import awkward_tables, format_csv_line, write_tables
from tests.support import assert_same_table, change, loan, run_sql, write_parquet


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda commit: int(commit.name)
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def keep_summary_live(stream, path, settings, book):
    store = LoanStore(stream.sparkSession, f"{path}_store", compact_every=2)
    store.create(book)
    return feed.keep_book_live(
        stream, path, settings, StoredTotals.by_category(store, f"{path}_totals")
    )


JOBS = {
    "stream_score_updates": lambda *args, book: feed.score_changes(*args),
    "stream_daily_validation": lambda *args, book: feed.validate_by_day(*args),
    "stream_rolling_originations": lambda *args, book: feed.track_originations(*args),
    "stream_outlier_alerts": feed.alert_on_outliers,
    "stream_live_summary": keep_summary_live,
}


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_processes_changes_exactly_once(spark, tmp_path, name):
    tables = awkward_tables(n_loans=300)
    data_dir = write_tables(tmp_path / "tables", tables)
    settings = StreamSettings(str(tmp_path / "checkpoint"), files_per_batch=1)

    def write_parts_and_run(*parts: int) -> None:
        for part in parts:
            write_parquet(
                tmp_path / f"feed/{part}.parquet",
                tables["loan_updates"][part::3],
                CHANGE_SCHEMA,
            )
        stream = feed.read_feed(spark, str(tmp_path / "feed"), settings)
        loans_df = read_table(spark, str(data_dir), "loans")
        JOBS[name](
            stream, str(tmp_path / "output"), settings, book=loans_df
        ).awaitTermination()

    write_parts_and_run(0, 1)
    delete_last_commit(tmp_path / "checkpoint")
    write_parts_and_run(2)

    expected = run_sql(expected_results_sql()[name], data_dir)
    output_path = str(tmp_path / "output")
    is_append_mode = name in ("stream_score_updates", "stream_outlier_alerts")
    actual_df = (
        spark.read.parquet(output_path)
        if is_append_mode
        else read_published(spark, output_path)
    )
    assert_same_table(actual_df.select(expected.column_names).toArrow(), expected)
    if name == "stream_live_summary":
        assert (tmp_path / "output_store/snapshot-2/_SUCCESS").exists()


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    path = str(tmp_path / "report")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish_version(spark.range(3), path, 0)
    with pytest.raises(Exception, match="stopped halfway"):
        publish_version(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "stopped halfway").isNull()
            ),
            path,
            1,
        )
    assert read_published(spark, path).count() == 3
    publish_version(spark.range(100), path, 1)
    assert read_published(spark, path).count() == 100


def test_running_stream_picks_up_new_files_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    (tmp_path / "feed").mkdir()
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    changes_df = feed.read_feed(spark, str(tmp_path / "feed"), settings)
    query = feed.validate_by_day(changes_df, str(tmp_path / "days"), settings)
    try:
        write_parquet(
            tmp_path / "new.parquet",
            [change(1, "insert", "2025-01-01")] * 2,
            CHANGE_SCHEMA,
        )
        (tmp_path / "new.parquet").rename(tmp_path / "feed/new.parquet")
        query.processAllAvailable()
        metrics = [
            operator.customMetrics
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
    finally:
        query.stop()
    [daily_stats] = read_published(spark, str(tmp_path / "days")).collect()
    assert (daily_stats.n_received, daily_stats.n_changes) == (2, 1)
    assert any(name.startswith("rocksdb") for name in metrics[0])
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_redelivered_changes_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    duplicates = [change(0, "insert", "2025-01-01")] * 5_000
    unique_changes = [change(i, "insert", "2025-01-01", i) for i in range(1, 100)]
    for part in range(2):
        write_parquet(
            tmp_path / f"feed/{part}.parquet",
            duplicates + unique_changes[part::2],
            CHANGE_SCHEMA,
        )
    settings = StreamSettings(str(tmp_path / "checkpoint"))
    query = feed.score_changes(
        feed.read_feed(spark, str(tmp_path / "feed"), settings),
        str(tmp_path / "out"),
        settings,
    )
    query.awaitTermination()

    assert sorted(
        row.update_id for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ) == list(range(100))
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_inbox_ingests_each_file_once_and_warns_on_incomplete_files(
    spark, tmp_path, caplog
):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    inbox = CsvInbox(spark, str(inbox_dir), str(tmp_path / "processed"))
    settings = StreamSettings(str(tmp_path / "checkpoint"), files_per_batch=2)

    def write_csv(name: str, columns: tuple[str, ...]) -> None:
        (inbox_dir / name).write_text(
            f"{format_csv_line(columns)}\n{format_csv_line([loan()[column] for column in columns])}\n"
        )

    write_csv("first.csv", LOAN_COLUMNS)
    write_csv("no id [1] 100%.csv", LOAN_COLUMNS[:0:-1])
    inbox.start(settings).awaitTermination()
    delete_last_commit(tmp_path / "checkpoint")
    write_csv("old copy.csv", LOAN_COLUMNS)
    os.utime(inbox_dir / "old copy.csv", (1e9, 1e9))
    inbox.start(settings).awaitTermination()

    assert sorted(
        (row.file_name, row.risk_score, row.is_complete)
        for row in inbox.read().collect()
    ) == [
        ("first.csv", -200.0, True),
        ("no id [1] 100%.csv", -200.0, False),
        ("old copy.csv", -200.0, True),
    ]
    assert {
        record.args[0] for record in caplog.records if record.levelname == "WARNING"
    } == {"no id [1] 100%.csv"}
