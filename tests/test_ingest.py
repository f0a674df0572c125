import time
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from bookmill.operators import wanted
from bookmill.operators.constraints import ConstraintViolation
from bookmill.plans.ingest.job import JOB_TABLES, ingest, ingest_one
from bookmill.plans.ingest.recovery import reprocess, resume
from bookmill.plans.ingest.staged import WRITE_QUARANTINE, apply_writes
from bookmill.plans.stored.ledger import accepted_entry_handoff
from bookmill.schemas import (
    ARRIVALS,
    JOB_RUNS,
    LAUNCH_LOG,
    OUTCOMES,
    STAGED_ENTRIES,
    TX_ENTRY,
    TX_HEADER,
)
from bookmill.session import map_concurrently
from bookmill.settings import Settings
from bookmill.sinks.store import Store
from bookmill.sources.books import BookTable
from tests.support import (
    timestamp_at,
    encode_records,
    make_detail_record,
    make_entry_row,
    make_exchange,
    make_df,
    make_header_record,
    make_launch_row,
    make_valid_book,
    make_header_row,
    collect_sorted_tuples,
)

AUDIT_COLUMNS = ("id", "version", "created_at", "updated_at")
QUEUED_LAUNCHES = (
    make_launch_row(1, "a", "absent", job_name="first"),
    make_launch_row(2, "a", "three", job_name="first", original_name="ACME01_x.txt"),
    make_launch_row(3, "a", "two", job_name="refused"),
    make_launch_row(4, "a", "two", attempt=2),
    make_launch_row(5, "b", "three", job_name="b"),
    make_launch_row(5, "b", "three", job_name="b"),
    make_launch_row(6, "c", "empty", job_name="first"),
    make_launch_row(7, "c", "three"),
    make_launch_row(8, "d", "accented", job_name="d"),
)


@pytest.fixture(scope="module")
def exchange(spark):
    books = {
        "three": make_valid_book(3, "T"),
        "two": make_valid_book(2, "U", date="20250304"),
        "accented": encode_records(
            make_header_record(1), make_detail_record(name="Caf\xe9")
        ),
        "empty": b"",
    }
    return make_exchange(spark, books)


def run(store, exchange, *launches):
    return ingest(store, make_df(store.spark, ARRIVALS, list(launches)), exchange)


def collect_tables(store, tables=JOB_TABLES):
    return {table.name: collect_sorted_tuples(store.read(table)) for table in tables}


@pytest.fixture(scope="module")
def loaded(spark, exchange, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("queue")))
    run(store, exchange, *QUEUED_LAUNCHES)
    return store


def test_refuses_relaunch_after_completion_but_not_after_failure(loaded):
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            loaded.read(LAUNCH_LOG), "launch_id", "status"
        )
    ]
    assert statuses == [
        "FAILED",
        "ACCEPTED",
        "REFUSED",
        "ACCEPTED",
        "ACCEPTED",
        "FILE_FATAL",
        "REFUSED",
        "ACCEPTED",
    ]


def test_shorter_resend_preserves_higher_sequences(loaded):
    entries_df = loaded.read(TX_ENTRY).filter("arrival_id = 'a'")
    assert collect_sorted_tuples(entries_df, "sequence", "e2e", "launch_id") == [
        (1, "U1", 4),
        (2, "U2", 4),
        (3, "T3", 2),
    ]


def test_latest_header_overwrites_previous_including_nulls(loaded):
    headers_df = loaded.read(TX_HEADER).filter("arrival_id = 'a'")
    assert collect_sorted_tuples(
        headers_df, "tx_count", "business_date", "client_token"
    ) == [(2, "20250304", None)]


def test_only_accepted_books_are_stored(loaded):
    assert Counter(collect_sorted_tuples(loaded.read(TX_ENTRY), "arrival_id")) == {
        ("a",): 3,
        ("b",): 3,
        ("d",): 1,
    }
    assert collect_sorted_tuples(loaded.read(TX_HEADER), "arrival_id") == [
        ("a",),
        ("b",),
        ("d",),
    ]


def test_non_ascii_byte_decodes_to_one_character(loaded):
    entries_df = loaded.read(TX_ENTRY).filter("arrival_id = 'd'")
    assert collect_sorted_tuples(entries_df, "debtor_name", "debtor_account") == [
        ("Café", "4001")
    ]


def test_runs_are_recorded_in_order_with_exit_messages(loaded):
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            loaded.read(JOB_RUNS), "run_id", "job_name", "status", "exit_message"
        )
    ] == [
        ("first", "FAILED", "missing_file"),
        ("first", "COMPLETED", None),
        ("local-4", "COMPLETED", None),
        ("b", "COMPLETED", None),
        ("first", "COMPLETED", "empty file"),
        ("d", "COMPLETED", None),
    ]


def test_outcome_is_written_once_per_job_name(loaded):
    assert collect_sorted_tuples(loaded.read(OUTCOMES), "job_name", "launch_id") == [
        ("b", 5),
        ("d", 8),
        ("first", 2),
        ("local-4", 4),
    ]


def test_queue_redelivery_is_idempotent(loaded, exchange):
    before = loaded.snapshot()
    run(loaded, exchange, *QUEUED_LAUNCHES)
    assert loaded.snapshot() == before


def test_reports_read_store_as_data_folder(spark, loaded):
    handoff_rows = collect_sorted_tuples(
        accepted_entry_handoff(spark, loaded.root), "arrival_id"
    )
    assert Counter(handoff_rows) == {("a",): 2, ("b",): 3, ("d",): 1}


@pytest.mark.parametrize("limit", ["LISTED_ROWS", "BROADCAST_BYTES"])
def test_batches_over_size_limits_produce_same_results(
    loaded, exchange, store, monkeypatch, limit
):
    monkeypatch.setattr(wanted, limit, 0)
    run(store, exchange, *QUEUED_LAUNCHES[:2])
    run(store, exchange, *QUEUED_LAUNCHES[2:])
    assert collect_tables(store, [LAUNCH_LOG]) == collect_tables(loaded, [LAUNCH_LOG])
    assert collect_sorted_tuples(
        store.read(TX_ENTRY), "id", "e2e"
    ) == collect_sorted_tuples(loaded.read(TX_ENTRY), "id", "e2e")


def test_launch_requires_only_launch_id_arrival_id_and_input_file(
    spark, store, exchange
):
    minimal_schema = "launch_id int, arrival_id string, input_file string"
    with pytest.raises(SparkRuntimeException, match="launch_id NOT_NULL"):
        ingest(
            store, spark.createDataFrame([(None, "a", "two")], minimal_schema), exchange
        )
    ingest(store, spark.createDataFrame([(1, "a", "two")], minimal_schema), exchange)
    assert collect_sorted_tuples(store.read(OUTCOMES), "job_name", "verdict") == [
        ("local-1", "BUSINESS_ACCEPTED")
    ]


def test_upsert_preserves_audit_columns(spark, store, exchange):
    store.load(
        {
            TX_HEADER: make_df(spark, TX_HEADER, [make_header_row("a", 1, version=4)]),
            TX_ENTRY: make_df(
                spark, TX_ENTRY, [make_entry_row("a", 1, version=7, mandate_ref="OLD")]
            ),
        }
    )
    before = store.snapshot()
    result = ingest_one(
        store, exchange, "a", "two", attempt=2, settings=Settings(amount_scale=1)
    )
    assert (result.status, result.entries_written) == ("ACCEPTED", 2)
    assert collect_sorted_tuples(
        store.read(TX_HEADER), *AUDIT_COLUMNS
    ) == collect_sorted_tuples(before.read(TX_HEADER), *AUDIT_COLUMNS)
    assert collect_sorted_tuples(
        store.read(TX_ENTRY).filter("sequence = 1"), *AUDIT_COLUMNS
    ) == collect_sorted_tuples(before.read(TX_ENTRY), *AUDIT_COLUMNS)
    assert collect_sorted_tuples(
        store.read(TX_ENTRY), "amount", "mandate_ref", "version"
    ) == [(10, None, 7), (20, None, 0)]


def test_concurrent_jobs_complete_shared_arrival_once(spark, store, exchange):
    batches = [
        [
            make_launch_row(n, "shared", "three"),
            make_launch_row(10 + n, f"own-{n}", "two", job_name="x"),
        ]
        for n in range(3)
    ]
    retry_counts = map_concurrently(
        spark, lambda batch: run(store, exchange, *batch), batches
    )
    assert sum(retry_counts) >= 2
    assert Counter(collect_sorted_tuples(store.read(LAUNCH_LOG), "status")) == {
        ("ACCEPTED",): 4,
        ("REFUSED",): 2,
    }
    assert store.read(TX_ENTRY).count() == 3 + 3 * 2
    runs = collect_sorted_tuples(store.read(JOB_RUNS), "run_id", "status")
    assert len(dict(runs)) == len(runs)
    assert [status for _, status in runs if status != "OVERTAKEN"] == ["COMPLETED"] * 4
    assert store.read(OUTCOMES).count() == 2
    assert accepted_entry_handoff(spark, store.root).count() == 3 + 3 * 2


def test_concurrent_jobs_with_disjoint_arrivals_and_names_do_not_retry(
    spark, store, exchange
):
    store.load(
        {
            TX_ENTRY: make_df(
                spark, TX_ENTRY, [make_entry_row(f"own-{n}", 1) for n in range(4)]
            ).coalesce(1)
        }
    )
    assert (
        map_concurrently(
            spark,
            lambda n: run(store, exchange, make_launch_row(n, f"own-{n}", "two")),
            range(4),
        )
        == [0] * 4
    )
    assert Counter(collect_sorted_tuples(store.read(TX_ENTRY), "e2e")) == {
        ("U1",): 4,
        ("U2",): 4,
    }
    assert (
        list(
            dict(
                collect_sorted_tuples(store.read(JOB_RUNS), "run_id", "status")
            ).values()
        )
        == ["COMPLETED"] * 4
    )


def test_out_of_order_launch_does_not_overwrite_newer_data(store, exchange):
    def collect_stored_rows():
        return collect_sorted_tuples(
            store.read(TX_HEADER), "tx_count", "launch_id"
        ), collect_sorted_tuples(store.read(TX_ENTRY), "sequence", "e2e")

    run(store, exchange, make_launch_row(9, "a", "two", attempt=2))
    run(store, exchange, make_launch_row(3, "a", "three"))
    assert collect_stored_rows() == ([(2, 9)], [(1, "U1"), (2, "U2"), (3, "T3")])
    ingest_one(store, exchange, "a", "three", attempt=3)
    assert collect_stored_rows() == ([(3, 9)], [(1, "T1"), (2, "T2"), (3, "T3")])


@pytest.mark.parametrize("limit", [None, "LISTED_ROWS", "BROADCAST_BYTES"])
def test_batch_skips_entry_files_of_unrelated_arrivals(
    spark, store, exchange, monkeypatch, limit
):
    monkeypatch.setattr("bookmill.sinks.store.FILE_ROWS", 4)
    if limit:
        monkeypatch.setattr(wanted, limit, 0)
    entries = [
        make_entry_row(f"old-{n}", sequence) for n in range(20) for sequence in (1, 3)
    ]
    store.load({TX_ENTRY: make_df(spark, TX_ENTRY, entries).coalesce(1)})
    files = Path(store.root).glob("tx_entry/*/*.parquet")
    unrelated_files = {
        file: file.read_bytes()
        for file in files
        if "old-7" not in pq.read_table(file)["arrival_id"].to_pylist()
    }
    assert len(unrelated_files) == 9

    for file in unrelated_files:
        file.write_bytes(b"corrupted on purpose, so that opening it fails")
    run(
        store,
        exchange,
        make_launch_row(1, "new", "two"),
        make_launch_row(2, "old-7", "two"),
    )
    for file, data in unrelated_files.items():
        file.write_bytes(data)
    assert Counter(collect_sorted_tuples(store.read(TX_ENTRY), "action")) == {
        (None,): 39,
        ("INSERTED",): 3,
        ("UPDATED",): 1,
    }


@pytest.mark.parametrize("restart", ["resume", "deliver again"])
def test_launch_interrupted_before_commit_is_recorded_and_recoverable(
    store, exchange, tmp_path, restart
):
    def raise_connection_error():
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run(store, BookTable(raise_connection_error), make_launch_row(1, "a", "two"))
    assert (
        collect_sorted_tuples(store.read(JOB_RUNS), "status", "launch_id")
        == [("STARTED", 1)]
        and store.read(TX_ENTRY).isEmpty()
    )

    settings = Settings(outcome_folder=str(tmp_path / "outcomes"))
    if restart == "resume":
        resume(store, exchange, time.time_ns() // 1000 + 61_000_000, settings)
    else:
        ingest(
            store,
            make_df(store.spark, ARRIVALS, [make_launch_row(1, "a", "two")]),
            exchange,
            settings,
        )
    assert list(
        dict(collect_sorted_tuples(store.read(JOB_RUNS), "run_id", "status")).values()
    ) == ["ABANDONED", "COMPLETED"]
    assert collect_sorted_tuples(
        store.read(LAUNCH_LOG), "launch_id", "entries_written"
    ) == [(1, 2)]
    assert {file.name: file.read_text() for file in tmp_path.glob("outcomes/*")} == {
        "local-1": "BUSINESS_ACCEPTED\n"
    }


def test_resume_abandons_stale_runs_and_skips_active_runs(spark, store, exchange):
    def make_started_run(run_id, arrival_id, offset_seconds):
        state = {
            "status": "STARTED",
            "last_updated": timestamp_at(seconds=offset_seconds),
            "job_name": arrival_id,
        }
        return {
            "run_id": run_id,
            "arrival_id": arrival_id,
            "input_file": "three",
            **state,
        }

    job_runs = [
        make_started_run(1, "dead", -61),
        make_started_run(2, "quiet", -60),
        make_started_run(3, "live", 0),
    ]
    store.load(
        {
            JOB_RUNS: make_df(spark, JOB_RUNS, job_runs),
            TX_ENTRY: make_df(spark, TX_ENTRY, [make_entry_row("dead", 2)]),
        }
    )
    assert collect_sorted_tuples(resume(store, exchange), "run_id", "status") == [
        (1, "ACCEPTED")
    ]
    statuses = collect_sorted_tuples(store.read(JOB_RUNS), "run_id", "status")
    assert statuses == [
        (1, "ABANDONED"),
        (2, "STARTED"),
        (3, "STARTED"),
        (4, "COMPLETED"),
    ]
    assert collect_sorted_tuples(store.read(TX_ENTRY), "e2e") == [
        ("T1",),
        ("T2",),
        ("T3",),
    ]
    assert collect_sorted_tuples(store.read(OUTCOMES), "job_name", "verdict") == [
        ("dead", "BUSINESS_ACCEPTED")
    ]

    after_first_resume = store.snapshot()
    assert resume(store, exchange).isEmpty()
    assert store.snapshot() == after_first_resume


def test_reprocess_is_idempotent(spark, store, exchange):
    store.load(
        {
            TX_HEADER: make_df(
                spark, TX_HEADER, [make_header_row("a", 9), make_header_row("other", 1)]
            ),
            TX_ENTRY: make_df(
                spark,
                TX_ENTRY,
                [
                    make_entry_row("a", 1),
                    make_entry_row("a", 9),
                    make_entry_row("other", 1),
                ],
            ),
        }
    )
    launches_df = make_df(
        spark,
        ARRIVALS,
        [
            make_launch_row(1, "a", "three"),
            make_launch_row(2, "a", "two"),
            make_launch_row(3, "unknown", "two"),
        ],
    )
    assert collect_sorted_tuples(reprocess(store, launches_df, exchange)) == [
        ("a", 2, True, 1, 1, 0, 1)
    ]
    after_first_reprocess = collect_tables(store)
    assert collect_sorted_tuples(reprocess(store, launches_df, exchange)) == [
        ("a", 2, False, 0, 0, 2, 1)
    ]
    assert collect_tables(store) == after_first_reprocess


class TestStagedWrites:
    WRITES = (
        make_entry_row("a", 1, write_id=1, amount=Decimal("1.00")),
        make_entry_row("a", 1, write_id=2, amount=Decimal("2.00")),
        make_entry_row("a", 1, write_id=3, amount=None, currency="RAND"),
    )

    def test_quarantines_invalid_rows_once_and_ignores_stale_writes(self, spark, store):
        apply_writes(store, make_df(spark, STAGED_ENTRIES, list(self.WRITES[1:])))
        after_first_batch = store.snapshot()
        apply_writes(store, make_df(spark, STAGED_ENTRIES, list(self.WRITES[::2])))
        assert store.snapshot() == after_first_batch
        assert collect_sorted_tuples(store.read(TX_ENTRY), "write_id", "amount") == [
            (2, 2)
        ]
        assert collect_sorted_tuples(store.read(WRITE_QUARANTINE), "violations") == [
            ("amount NOT_NULL, currency MAX_LENGTH",)
        ]

    def test_strict_mode_writes_nothing_on_any_violation(self, spark, store):
        with pytest.raises(
            ConstraintViolation, match="arrival_id,sequence UNIQUE: 1 writes"
        ):
            apply_writes(
                store,
                make_df(spark, STAGED_ENTRIES, list(self.WRITES[:2])),
                strict=True,
            )
        assert store.snapshot().version == 0
        apply_writes(
            store, make_df(spark, STAGED_ENTRIES, list(self.WRITES[:1])), strict=True
        )
        assert store.read(TX_ENTRY).count() == 1
