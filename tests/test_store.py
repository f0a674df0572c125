from contextlib import suppress
from dataclasses import replace
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import SparkRuntimeException

from bookmill.operators.constraints import ConstraintViolation
from bookmill.schemas import TX_ENTRY, Table
from bookmill.scratch import materialize, get_scratch_root, temporary_folder
from bookmill.session import configured, map_concurrently
from bookmill.sinks.store import WriteConflict
from tests.support import (
    NO_BROADCAST_CONF,
    make_entry_row,
    get_executed_plan,
    make_df,
    collect_sorted_tuples,
)

BALANCES = Table(
    "balances",
    {"name": "string", "cents": "bigint"},
    key=("name",),
    required=("name",),
    widths={"name": 3},
)
NOTES = Table("notes", {"name": "string"})


def make_balances_df(spark, *rows):
    return make_df(
        spark, BALANCES, [{"name": name, "cents": cents} for name, cents in rows]
    )


def test_write_upserts_by_key_and_preserves_old_snapshots(spark, store):
    store.write({BALANCES: make_balances_df(spark, ("a", 1), ("b", 1), ("c", 1))})
    first_snapshot = store.snapshot()
    store.write({BALANCES: make_balances_df(spark, ("a", 2), ("b", 2))})
    store.write({BALANCES: make_balances_df(spark, ("a", None), ("d", 3))})
    assert collect_sorted_tuples(store.read(BALANCES)) == [
        ("a", None),
        ("b", 2),
        ("c", 1),
        ("d", 3),
    ]
    assert collect_sorted_tuples(first_snapshot.read(BALANCES)) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]


def collect_file_names(df):
    return {name for (name,) in collect_sorted_tuples(df.select("_metadata.file_name"))}


def test_compaction_merges_folders_and_preserves_rows(spark, store):
    for n in range(3):
        df = make_balances_df(spark, ("all", n), (str(n), n))
        store.write({BALANCES: df, NOTES: df})
    before = store.snapshot()
    assert collect_sorted_tuples(before.read(BALANCES)) == [
        ("0", 0),
        ("1", 1),
        ("2", 2),
        ("all", 2),
    ]
    assert before.read(NOTES).count() == 6
    for table in (BALANCES, NOTES):
        assert store.compact(table)
        assert len(store.snapshot().folders(table)) == 1
        assert collect_sorted_tuples(store.read(table)) == collect_sorted_tuples(
            before.read(table)
        )
        unused = {Path(path).name for path in store.unused_paths(table)}
        assert unused >= set(before.folders(table)) and unused.isdisjoint(
            store.snapshot().folders(table)
        )


@pytest.mark.parametrize("indexed", [False, True])
def test_upsert_rewrites_only_files_with_matching_keys(
    spark, store, monkeypatch, indexed
):
    monkeypatch.setattr("bookmill.sinks.store.FILE_ROWS", 5)
    table = replace(BALANCES, indexed=indexed)
    store.load({table: make_balances_df(spark, *((str(n), 0) for n in range(100)))})
    initial_files = collect_file_names(store.read(table))
    for n in range(1, 3):
        store.write({table: make_balances_df(spark, ("0", n), (f"+{n}", 0))})
    assert (
        len(initial_files) >= 20
        and len(initial_files - collect_file_names(store.read(table))) == 1
    )
    assert collect_sorted_tuples(store.read(table).filter("cents > 0")) == [("0", 2)]
    with configured(spark, NO_BROADCAST_CONF):
        assert store.read(table).count() == 102 and "Exchange" not in get_executed_plan(
            store.read(table)
        )


def test_reserved_ids_never_overlap(spark, store):
    start_ids = map_concurrently(
        spark, lambda _: store.reserve_ids(10, greatest_in_use=lambda _: 99), range(21)
    )
    assert (
        sorted(start_ids) == list(range(100, 310, 10))
        and store.snapshot().version == 21
    )


@pytest.mark.parametrize(
    ("rows", "error", "message"),
    [
        ([(None, 1)], SparkRuntimeException, "name NOT_NULL"),
        ([("long", 1)], SparkRuntimeException, "name MAX_LENGTH"),
        ([("a", 1), ("a", 2)], ConstraintViolation, "several rows"),
    ],
)
def test_constraint_violation_aborts_write_to_all_tables(
    spark, store, rows, error, message
):
    with pytest.raises(error, match=message):
        store.write(
            {
                NOTES: make_balances_df(spark, ("ok", 1)),
                BALANCES: make_balances_df(spark, *rows),
            }
        )
    assert store.read(NOTES).isEmpty() and store.read(BALANCES).isEmpty()


def test_rejects_duplicate_entry_keys_in_one_commit(spark, store):
    with pytest.raises(ConstraintViolation, match="3 rows for 2 keys"):
        store.write(
            {
                TX_ENTRY: make_df(
                    spark,
                    TX_ENTRY,
                    [
                        make_entry_row("a", 1),
                        make_entry_row("a", 65),
                        make_entry_row("a", 1),
                    ],
                )
            }
        )


def test_concurrent_transactions_do_not_lose_updates(spark, store):
    store.write({BALANCES: make_balances_df(spark, ("a", 0))})

    def increment_balances(snapshot):
        return {
            BALANCES: snapshot.read(BALANCES).selectExpr("name", "cents + 1 AS cents")
        }

    map_concurrently(spark, lambda _: store.transact(increment_balances), range(4))
    assert collect_sorted_tuples(store.read(BALANCES)) == [("a", 4)]


def test_exactly_one_concurrent_initial_load_commits(spark, store):
    def try_initial_load(root, table):
        with suppress(WriteConflict):
            replace(store, root=root).load(
                {table: lambda: make_df_after_barrier(table)}
            )
            return table.name

    def make_df_after_barrier(table):
        barrier.wait()
        return make_df(spark, table, [])

    tables = [replace(NOTES, name=f"notes_{n}") for n in range(6)]
    barrier = Barrier(len(tables))
    for root in (f"{store.root}/{trial}" for trial in range(5)):
        committed_tables = [
            name
            for name in map_concurrently(spark, partial(try_initial_load, root), tables)
            if name
        ]
        assert committed_tables == list(replace(store, root=root).snapshot().tables)


def test_unaffected_rows_are_not_recomputed_after_concurrent_file_rewrite(spark, store):
    store.load(
        {BALANCES: make_balances_df(spark, ("a", 0), ("b", 0), ("c", 0)).coalesce(1)}
    )
    compute_calls, observed_changes = [], []

    def compute_with_concurrent_write():
        compute_calls.append(True)
        store.write({BALANCES: make_balances_df(spark, ("b", 2))})
        return make_balances_df(spark, ("a", 1))

    def is_unaffected(concurrent_changes):
        observed_changes.append(
            collect_sorted_tuples(concurrent_changes.read(BALANCES))
        )
        return True

    assert (
        store.transact(
            lambda _: {BALANCES: compute_with_concurrent_write}, is_unaffected
        )
        == 0
    )
    assert len(compute_calls) == 1 and observed_changes == [[("b", 2)]]
    assert collect_sorted_tuples(store.read(BALANCES)) == [("a", 1), ("b", 2), ("c", 0)]


def test_transaction_raises_write_conflict_when_retries_are_exhausted(spark, store):
    def plan_with_concurrent_write(_):
        store.write({NOTES: make_balances_df(spark, ("x", 0))})
        return {BALANCES: make_balances_df(spark, ("a", 1))}

    with pytest.raises(WriteConflict):
        replace(store, max_plans=2).transact(plan_with_concurrent_write)
    assert store.read(BALANCES).isEmpty()


def test_load_requires_new_store(spark, store):
    store.load({BALANCES: make_balances_df(spark, ("a", 1))})
    with pytest.raises(WriteConflict):
        store.load({BALANCES: make_balances_df(spark, ("b", 1))})
    assert collect_sorted_tuples(store.read(BALANCES)) == [("a", 1)]


def test_scratch_tables_use_shared_storage_and_are_cleaned_up(spark):
    with temporary_folder(spark) as folder:
        files = materialize(spark.range(3), folder).inputFiles()
        assert folder.startswith(get_scratch_root(spark))
        assert files and all(Path(folder).name in file for file in files)
    assert not Path(folder.removeprefix("file:")).exists()
