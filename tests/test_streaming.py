"""Tests for streaming queries that receive input in batches and restart from their checkpoint after each."""

from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, unix_seconds

from bookmill.schemas import (
    ARRIVALS,
    BOOK_FILES,
    JOB_RUNS,
    LAUNCH_LOG,
    OUTCOMES,
    STAGED_ENTRIES,
    TX_ENTRY,
)
from bookmill.streaming.bursts import get_current_bursts, start_launch_activity
from bookmill.streaming.entries import (
    DUPLICATE_ALERTS,
    start_duplicate_alerts,
    start_entry_upsert,
)
from bookmill.streaming.exchange import (
    EXCHANGE_TOTALS,
    find_overdue_files,
    start_exchange_totals,
    start_launch_alerts,
)
from bookmill.streaming.ingest import run_restart_drill
from bookmill.streaming.runner import StreamRun, replay_table, read_folder_stream
from tests.support import (
    START_TIME,
    make_arrow_table,
    timestamp_at,
    make_entry_row,
    make_exchange,
    get_executed_plan,
    make_launch_row,
    make_valid_book,
    collect_sorted_tuples,
    write_data_folder,
)


class StreamSourceFolders:
    """Input folders for streaming file sources, one per table."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.numbers = count()
        self.run = StreamRun(str(root / "checkpoint"))

    def deliver(self, table, *rows):
        folder = self.root / table.name
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, list(rows)),
            folder / f"{next(self.numbers)}.parquet",
        )
        return read_folder_stream(self.spark, str(folder), table)

    def lose_last_acknowledgement(self):
        """Delete the latest checkpoint commit to simulate a crash just after the last sink write."""
        last_commit = max(self.root.glob("checkpoint/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamSourceFolders(spark, tmp_path)


def minutes_since_start(column):
    return ((unix_seconds(column) - int(START_TIME.timestamp())) / 60).alias(column)


@pytest.mark.parametrize("stop_in_batch", [1, 2])
def test_ingest_recovers_from_interruption_in_any_batch(
    spark, store, tmp_path, caplog, stop_in_batch
):
    launch_rows = [
        make_launch_row(1, "a", "absent"),
        make_launch_row(2, "a", "book"),
        make_launch_row(3, "a", "book"),
        make_launch_row(4, "b", "book"),
    ]
    launches = replay_table(
        spark,
        write_data_folder(tmp_path / "data", arrivals=launch_rows * 2),
        ARRIVALS,
        "launch_id",
        batches=2,
    )
    with caplog.at_level("INFO", "bookmill"):
        run_restart_drill(
            launches,
            make_exchange(spark, {"book": make_valid_book(2)}),
            store,
            stop_in_batch,
        )
    assert f"stopped in batch {stop_in_batch}" in caplog.text
    statuses = collect_sorted_tuples(store.read(LAUNCH_LOG), "launch_id", "status")
    assert statuses == [(1, "FAILED"), (2, "ACCEPTED"), (3, "REFUSED"), (4, "ACCEPTED")]
    assert [store.read(table).count() for table in (TX_ENTRY, JOB_RUNS, OUTCOMES)] == [
        4,
        3,
        2,
    ]
    assert len(store.snapshot().folders(LAUNCH_LOG)) == 2


def test_micro_batches_use_adaptive_query_execution(feed):
    plans = []
    launches = feed.deliver(ARRIVALS, make_launch_row(1, "a", "book"))
    feed.run.start(
        launches, lambda batch_df: plans.append(get_executed_plan(batch_df.distinct()))
    ).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]


def test_late_upsert_does_not_overwrite_newer_entry(store, feed):
    for write_id in (5, 3):
        rows = (
            make_entry_row("a", 1, write_id=write_id),
            make_entry_row("a", write_id, write_id=write_id + 1),
        )
        staged_entries = feed.deliver(STAGED_ENTRIES, *rows)
        start_entry_upsert(staged_entries, store, feed.run).awaitTermination()
        feed.lose_last_acknowledgement()
    assert collect_sorted_tuples(store.read(TX_ENTRY), "sequence", "write_id") == [
        (1, 5),
        (3, 4),
        (5, 6),
    ]


def test_duplicate_alerts_handle_original_arriving_last(store, feed):
    for sequence in (7, 9, 2):
        entries = feed.deliver(
            TX_ENTRY,
            make_entry_row(
                "a", sequence, content_hash="same", amount=Decimal(sequence)
            ),
        )
        start_duplicate_alerts(entries, store, feed.run).awaitTermination()
        feed.lose_last_acknowledgement()
    assert collect_sorted_tuples(
        store.read(DUPLICATE_ALERTS), "copies", "first_sequence", "excess_amount"
    ) == [(3, 2, 16)]


def test_books_are_not_double_counted_after_restart(store, feed):
    for content in (make_valid_book(2), b"", make_valid_book(1)):
        files = feed.deliver(
            BOOK_FILES,
            {"client_dir": "ACME01", "landed_at": START_TIME, "content": content},
        )
        start_exchange_totals(files, store, feed.run).awaitTermination()
        feed.lose_last_acknowledgement()
    assert collect_sorted_tuples(
        store.read(EXCHANGE_TOTALS), "files", "empty_files", "details", "control_total"
    ) == [(3, 1, 3, 4)]


def test_late_arriving_launch_merges_two_bursts(store, feed):
    def run_and_collect_bursts(*minute_offsets):
        rows = (
            make_launch_row(
                n,
                "a",
                None,
                original_name="ACME01_x.txt",
                requested_at=timestamp_at(minutes=n),
            )
            for n in minute_offsets
        )
        start_launch_activity(
            feed.deliver(ARRIVALS, *rows), store, feed.run
        ).awaitTermination()
        bursts = get_current_bursts(store)
        return collect_sorted_tuples(
            bursts.select(
                minutes_since_start("first_at"),
                minutes_since_start("last_at"),
                "launches",
                "arrival_count",
            )
        )

    assert run_and_collect_bursts(0, 60, 91) == [
        (0, 0, 1, 1),
        (60, 60, 1, 1),
        (91, 91, 1, 1),
    ]
    assert run_and_collect_bursts(30, 60) == [(0, 60, 3, 1), (91, 91, 1, 1)]


def test_late_arriving_launch_closes_alert_if_requested_on_time(store, feed):
    def run_and_collect_open_alerts(file_names, launch_offsets):
        file_rows = (
            {"input_file": name, "client_dir": "ACME01", "landed_at": START_TIME}
            for name in file_names
        )
        files = feed.deliver(BOOK_FILES, *file_rows)
        launches = feed.deliver(
            ARRIVALS,
            *(
                make_launch_row(0, "a", name, requested_at=timestamp_at(minutes=n))
                for name, n in launch_offsets
            ),
        )
        start_launch_alerts(files, launches, store, feed.run).awaitTermination()
        return collect_sorted_tuples(
            find_overdue_files(store).select(
                "input_file", minutes_since_start("late_launch_at")
            )
        )

    assert run_and_collect_open_alerts([], [("launched first", 0), ("slow", -1)]) == []
    assert run_and_collect_open_alerts(["launched first", "slow", "mended"], []) == [
        ("mended", None),
        ("slow", None),
    ]
    assert [
        find_overdue_files(store, lit(timestamp_at(minutes=n))).count()
        for n in (15, 16)
    ] == [0, 2]
    feed.lose_last_acknowledgement()
    assert run_and_collect_open_alerts([], [("mended", 15), ("slow", 16)]) == [
        ("slow", 16)
    ]
