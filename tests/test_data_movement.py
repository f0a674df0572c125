"""Test shuffles, sorts, file rewrites and memory usage when tables exceed the auto-broadcast threshold."""

import re
import tracemalloc
from threading import Barrier
from typing import NamedTuple

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrameWriter

from bookmill.catalog import REPORTS
from bookmill.operators import wanted
from bookmill.plans import create_working_store
from bookmill.plans.ingest import job
from bookmill.schemas import ARRIVALS, TX_ENTRY, TX_HEADER
from bookmill.session import configured, map_concurrently
from bookmill.settings import Settings
from bookmill.sinks import books as book_sink
from bookmill.sources import files
from bookmill.sources.books import BookTable
from bookmill.sources.folder import BookFolder
from tests.support import (
    NO_BROADCAST_CONF,
    START_TIME,
    make_entry_row,
    make_exchange,
    make_df,
    make_launch_row,
    make_valid_book,
    make_header_row,
    collect_sorted_tuples,
    write_data_folder,
)


class PlanNode(NamedTuple):
    path: str
    operator: str
    columns: str


@pytest.fixture
def steps(spark, monkeypatch):
    """Capture the physical plan nodes of every entry write during the test."""
    plan_nodes = []
    original_parquet = DataFrameWriter.parquet

    def collect_nodes(path, node):
        plan_nodes.append(PlanNode(path, node.nodeName(), node.schema().toDDL()))
        children = node.children()
        for n in range(children.size()):
            collect_nodes(path, children.apply(n))

    def parquet_spy(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan()
        if re.search("/(tx_entry/|handed_on)", path):
            collect_nodes(
                path,
                plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan,
            )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with configured(spark, NO_BROADCAST_CONF):
        yield plan_nodes


def find_nodes_with_column(plan_nodes, column, *operators):
    assert plan_nodes
    return [
        node
        for node in plan_nodes
        if node.operator in operators and re.search(rf"\b{column}\b", node.columns)
    ]


def write_queue_folder(folder, arrival_ids):
    book_row = {
        "input_file": "two",
        "client_dir": "ACME01",
        "route": "payments",
        "landed_at": START_TIME,
    }
    launch_rows = [
        make_launch_row(n, arrival_id, "two")
        for n, arrival_id in enumerate(arrival_ids)
    ]
    return write_data_folder(
        folder,
        arrivals=launch_rows,
        book_files=[book_row | {"content": make_valid_book(2)}],
    )


@pytest.mark.parametrize("masks_at_a_time", [None, 2])
def test_upsert_copies_unchanged_rows_without_shuffle(
    spark, store, steps, monkeypatch, masks_at_a_time
):
    monkeypatch.setattr("bookmill.sinks.store.FILE_ROWS", 130)
    if masks_at_a_time:
        monkeypatch.setattr("bookmill.sinks.store.BROADCAST_MASKS", masks_at_a_time)
    keys = [
        (arrival_id, sequence) for arrival_id in "abc" for sequence in range(1, 131)
    ]
    updated_keys = {("a", 1), ("a", 64), ("a", 65), ("a", 130), ("b", 128)}
    store.load(
        {
            TX_ENTRY: make_df(
                spark, TX_ENTRY, [make_entry_row(*key, e2e="old") for key in keys]
            ).coalesce(1)
        }
    )
    store.write(
        {
            TX_ENTRY: make_df(
                spark,
                TX_ENTRY,
                [
                    make_entry_row(*key, e2e="new")
                    for key in [*updated_keys, ("c", 131)]
                ],
            )
        }
    )
    expected = [(*key, "new" if key in updated_keys else "old") for key in keys] + [
        ("c", 131, "new")
    ]
    assert collect_sorted_tuples(store.read(TX_ENTRY), *TX_ENTRY.key, "e2e") == expected
    assert not find_nodes_with_column(steps, "content_hash", "Exchange")
    assert len(store.unused_paths(TX_ENTRY)) == 2


def test_entries_are_written_downstream_without_shuffle_or_sort(spark, steps, tmp_path):
    report_df = REPORTS["exchange_cycle"](spark, write_queue_folder(tmp_path, "a"))
    assert collect_sorted_tuples(report_df, "arrival_id", "ready", "entries") == [
        ("a", True, 2)
    ]
    assert not find_nodes_with_column(
        [node for node in steps if node.path.endswith("handed_on")],
        "content_hash",
        "Exchange",
        "Sort",
    )


def test_concurrent_jobs_rewrite_shared_file_once_each(spark, store, steps):
    def upsert_entry(arrival_id):
        def plan_changes(_):
            planning_barrier.wait()
            return {
                TX_ENTRY: make_df(
                    spark, TX_ENTRY, [make_entry_row(arrival_id, 1, e2e="new")]
                )
            }

        store.transact(plan_changes, is_unaffected=lambda _: True)

    planning_barrier = Barrier(3)
    store.load(
        {
            TX_ENTRY: make_df(
                spark, TX_ENTRY, [make_entry_row(name, 1, e2e="old") for name in "abcd"]
            ).coalesce(1)
        }
    )
    steps.clear()
    map_concurrently(spark, upsert_entry, "abc")
    assert collect_sorted_tuples(store.read(TX_ENTRY), "arrival_id", "e2e") == [
        ("a", "new"),
        ("b", "new"),
        ("c", "new"),
        ("d", "old"),
    ]
    assert len({node.path for node in steps}) == 2 * 3


def test_upsert_joins_only_resent_arrivals_to_stored_rows(
    spark, store, steps, monkeypatch
):
    join_inputs, original_upsert = [], job.upsert

    def upsert_spy(stored_df, incoming_df, table, *args, **kwargs):
        if table is TX_ENTRY and not stored_df.isEmpty():
            join_inputs.append(
                (
                    collect_sorted_tuples(stored_df, "arrival_id"),
                    collect_sorted_tuples(incoming_df, "arrival_id"),
                )
            )
        return original_upsert(stored_df, incoming_df, table, *args, **kwargs)

    monkeypatch.setattr(job, "upsert", upsert_spy)
    store.load(
        {
            TX_ENTRY: make_df(
                spark,
                TX_ENTRY,
                [make_entry_row("resent", 1), make_entry_row("other", 1)],
            ).coalesce(1)
        }
    )
    launches_df = make_df(
        spark,
        ARRIVALS,
        [make_launch_row(1, "new", "two"), make_launch_row(2, "resent", "two")],
    )
    job.ingest(store, launches_df, make_exchange(spark, {"two": make_valid_book(2)}))
    assert store.read(TX_ENTRY).count() == 5
    assert join_inputs == [([("resent",)], [("resent",)] * 2)]
    assert not find_nodes_with_column(steps, "content", "Exchange", "Sort")


def test_replayed_batch_writes_missing_outcome_files_without_reading_books(
    spark, store, tmp_path
):
    launches_df = make_df(spark, ARRIVALS, [make_launch_row(1, "a", "two")])
    job.ingest(store, launches_df, make_exchange(spark, {"two": make_valid_book(2)}))
    first_snapshot = store.snapshot()
    settings = Settings(outcome_folder=str(tmp_path / "outcomes"))
    job.ingest(
        store,
        launches_df,
        BookTable(lambda: pytest.fail("the books were opened")),
        settings,
    )
    assert store.snapshot() == first_snapshot
    assert (tmp_path / "outcomes" / "local-1").read_text() == "BUSINESS_ACCEPTED\n"


def test_batch_too_large_to_broadcast_still_filters_books_and_entries(
    spark, store, monkeypatch
):
    monkeypatch.setattr(wanted, "BROADCAST_BYTES", 0)
    names = [f"{n:03d}" for n in range(400)]
    key_filter = job.build_key_filter(
        make_df(
            spark,
            ARRIVALS,
            [make_launch_row(n, name, name) for n, name in enumerate(names[::2])],
        )
    )
    store.load(
        {
            TX_ENTRY: make_df(
                spark, TX_ENTRY, [make_entry_row(name, 1) for name in names]
            )
        }
    )
    books = make_exchange(spark, dict.fromkeys(names, b"")).open(key_filter)
    entries_df = store.snapshot().read_for(TX_ENTRY, key_filter, "arrival_id")
    assert (
        collect_sorted_tuples(books.names())
        == collect_sorted_tuples(entries_df, "arrival_id")
        == [(name,) for name in names[::2]]
    )


def test_entries_with_enough_partitions_are_copied_without_shuffle_or_sort(
    spark, steps, tmp_path
):
    entries_df = make_df(
        spark, TX_ENTRY, [make_entry_row(str(n), 1) for n in range(40)]
    )
    entries_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "tx_entry.parquet")
    )
    assert collect_sorted_tuples(
        create_working_store(spark, str(tmp_path), TX_ENTRY).read(TX_ENTRY)
    ) == collect_sorted_tuples(entries_df)
    assert not find_nodes_with_column(steps, "content_hash", "Exchange", "Sort")


def test_book_export_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 3 * 1024 * 1024:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    original_write = book_sink._write_to_mount
    monkeypatch.setattr(
        book_sink,
        "_write_to_mount",
        lambda df, destination: original_write(
            df.mapInArrow(check_batch_sizes, df.schema), destination
        ),
    )
    headers_df = make_df(
        spark, TX_HEADER, [make_header_row(str(n), 1000) for n in range(30)]
    )
    entries_df = make_df(
        spark, TX_ENTRY, [make_entry_row(str(n), 1) for n in range(30)]
    )
    entries_df = entries_df.selectExpr(
        "* EXCEPT (sequence)", "explode(sequence(1, 1000)) AS sequence"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        written_df = book_sink.write_books(
            headers_df, entries_df, BookFolder(spark, str(tmp_path / "out"))
        )
    assert collect_sorted_tuples(written_df, "records") == [(1001,)] * 30


def test_mounted_folder_listing_uses_constant_memory(tmp_path):
    for n in range(5000):
        (tmp_path / str(n)).touch()
    tracemalloc.start()
    try:
        file_count = sum(
            row["size"] == 0
            for row in files._list_folder(LocalFileSystem(), str(tmp_path), "")
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert file_count == 5000 and peak_bytes < 100_000
