"""Recovery and reprocessing of arrivals, after an interrupted run or from a resent book."""

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number

from bookmill.functions.clock import MICROS_PER_SECOND, fixed_timestamp
from bookmill.functions.identity import launch_identity, outcome_name
from bookmill.operators.joins import skew_join
from bookmill.operators.upsert import latest_per_key
from bookmill.operators.validation import IS_ACCEPTED
from bookmill.plans import create_working_store
from bookmill.plans.ingest.job import (
    JudgedBatch,
    ingest,
    build_key_filter,
    queued,
    run_launches,
)
from bookmill.plans.ingest.loads import STORED_TABLES, with_entry_totals
from bookmill.plans.ingest.runs import mark_abandoned, start_runs
from bookmill.schemas import ARRIVALS, JOB_RUNS, TX_ENTRY, TX_HEADER
from bookmill.scratch import materialize, temporary_folder
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sinks.store import Snapshot, Store
from bookmill.sources.books import Exchange
from bookmill.sources.tables import read_exchange, read_table

STALE_AFTER_SECONDS = 60
_LAUNCH_COLUMNS = ("launch_id", "input_file", "original_name", "job_name")


def _is_stale(now_micros: int) -> Column:
    cutoff_micros = now_micros - STALE_AFTER_SECONDS * MICROS_PER_SECOND
    return expr(
        f"status = 'STARTED' AND (last_updated IS NULL OR unix_micros(last_updated) < {cutoff_micros})"
    )


def find_interrupted_runs(ledger: DataFrame, now_micros: int) -> DataFrame:
    """Return the latest run of each never-completed launch identity, if that run is failed, abandoned or stale."""
    return (
        ledger.groupBy("arrival_id", "attempt")
        .agg(
            expr(
                f"max(struct(run_id, status, last_updated, {', '.join(_LAUNCH_COLUMNS)})) AS last"
            ),
            expr("count_if(status = 'COMPLETED') AS completed"),
        )
        .filter("completed = 0")
        .select("arrival_id", "attempt", "last.*")
        .filter(expr("status IN ('FAILED', 'ABANDONED')") | _is_stale(now_micros))
    )


def resume(
    store: Store,
    exchange: Exchange,
    now_micros: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    only: str = "true",
) -> DataFrame:
    """Mark stale runs ABANDONED, retry every interrupted run, and return each with its new status.

    A retry keeps the original run's job name and its queue position, if it has one.

    Args:
        now_micros: the current time in epoch microseconds. Defaults to the ledger's latest `last_updated`.
        only: a SQL predicate that selects the runs to retry.
    """
    if now_micros is None:
        now_micros = (
            store.read(JOB_RUNS)
            .selectExpr("ifnull(unix_micros(max(last_updated)), 0)")
            .collect()[0][0]
        )
    is_stale = _is_stale(now_micros)
    now = fixed_timestamp(now_micros)
    store.transact(
        lambda snapshot: {
            JOB_RUNS: mark_abandoned(snapshot.read(JOB_RUNS).filter(is_stale), now)
        }
    )
    with temporary_folder(store.spark) as work_dir:
        interrupted = find_interrupted_runs(
            store.read(JOB_RUNS), now_micros
        ).withColumn("job_name", outcome_name("run_id"))
        retries = materialize(
            interrupted.filter(only).selectExpr(
                "arrival_id", "attempt", *_LAUNCH_COLUMNS, "run_id AS turn"
            ),
            work_dir,
        )
        results, _ = run_launches(
            store,
            retries,
            build_key_filter(retries),
            exchange,
            settings,
            work_dir,
            now_micros=now_micros,
        )
        return materialize(
            results.selectExpr(
                "turn AS run_id", "arrival_id", "status", "fault", "reason"
            )
        )


def reprocess(
    store: Store,
    launches: DataFrame,
    exchange: Exchange,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the latest accepted book of each stored arrival, regardless of prior runs, and return change counts."""
    before = store.snapshot()
    resent = queued(
        skew_join(launches, before.read(TX_HEADER), "arrival_id", "left_semi")
    )
    with temporary_folder(store.spark) as work_dir:
        batch = JudgedBatch.of(
            resent, build_key_filter(resent), exchange, settings, work_dir
        )
        latest_accepted = materialize(
            latest_per_key(
                batch.verdicts.filter(IS_ACCEPTED), ("arrival_id",), "launch_id"
            )
        )
        tables = (TX_ENTRY, TX_HEADER)
        store.transact(
            lambda snapshot: batch.changes(
                snapshot, latest_accepted, tables, fixed_timestamp(), in_order=False
            )
        )
    after = store.snapshot()
    return _count_upsert_actions(
        latest_accepted,
        store.written_between(before, after),
        batch.stored(after, TX_ENTRY),
    )


def _count_upsert_actions(
    launches: DataFrame, written: Snapshot, entries: DataFrame
) -> DataFrame:
    """Count each arrival's written rows by upsert action, along with its currently stored entries."""
    action_counts = (
        written.read(TX_ENTRY)
        .select("arrival_id", "action")
        .union(written.read(TX_HEADER).selectExpr("arrival_id", "'HEADER_' || action"))
        .union(entries.selectExpr("arrival_id", "'STORED'"))
        .groupBy("arrival_id")
        .agg(
            expr("bool_or(action = 'HEADER_UPDATED') AS header_changed"),
            expr("count_if(action = 'INSERTED') AS inserted"),
            expr("count_if(action = 'UPDATED') AS changed"),
            expr("count_if(action = 'STORED') AS stored"),
        )
    )
    return (
        launches.join(action_counts, "arrival_id", "left")
        .fillna({"header_changed": False, "inserted": 0, "changed": 0, "stored": 0})
        .selectExpr(
            "arrival_id",
            "launch_id",
            "header_changed",
            "inserted",
            "changed",
            "details - inserted - changed AS unchanged",
            "stored - details AS left_behind",
        )
    )


def resume_interrupted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry interrupted runs and finish loading their partially written arrivals without duplicating entries."""
    store = create_working_store(spark, data_dir, *STORED_TABLES)
    entries_before = store.read(TX_ENTRY)
    resumed = resume(store, read_exchange(spark, data_dir))
    totals_before = with_entry_totals(
        resumed, entries_before, "entries_before", "amount_before"
    )
    return with_entry_totals(
        totals_before, store.read(TX_ENTRY), "entries_after", "amount_after"
    ).select(
        "run_id",
        "arrival_id",
        "status",
        "entries_before",
        "entries_after",
        "amount_after",
    )


def reprocess_stored_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload stored arrivals from resent books, and count the inserted, updated and unchanged entries."""
    store = create_working_store(spark, data_dir, TX_ENTRY, TX_HEADER)
    return reprocess(
        store, read_table(spark, data_dir, ARRIVALS), read_exchange(spark, data_dir)
    )


def crashed_run_recovery(
    spark: SparkSession, data_dir: str, downtime_seconds: int = STALE_AFTER_SECONDS + 1
) -> DataFrame:
    """Simulate a crash just after each arrival's first run starts, recover from the ledger, and list the new runs.

    The restart time is `downtime_seconds` after the crash. Only runs created by the simulation are retried.
    """
    store = create_working_store(spark, data_dir, *STORED_TABLES)
    exchange = read_exchange(spark, data_dir)
    launches = read_table(spark, data_dir, ARRIVALS)
    ledger = store.read(JOB_RUNS)
    is_new = f"run_id > {ledger.selectExpr('ifnull(max(run_id), 0)').collect()[0][0]}"

    completed = (
        ledger.filter("status = 'COMPLETED'").select(launch_identity()).distinct()
    )
    pending = skew_join(
        queued(launches).select("*", launch_identity()),
        completed,
        "identity",
        "left_anti",
    )
    first_launches = materialize(
        latest_per_key(pending.drop("identity"), ("arrival_id",), "~launch_id")
    )
    restart_micros = time.time_ns() // 1000
    start_runs(
        store,
        first_launches,
        build_key_filter(first_launches),
        fixed_timestamp(restart_micros - downtime_seconds * MICROS_PER_SECOND),
        None,
    )

    resume(store, exchange, restart_micros, only=is_new)
    ingest(store, launches, exchange)
    run_no = row_number().over(Window.partitionBy("launch_id").orderBy("run_id"))
    runs = store.read(JOB_RUNS).filter(is_new).withColumn("run_no", run_no)
    return with_entry_totals(
        runs, store.read(TX_ENTRY), "entries_stored", "amount_stored"
    ).selectExpr(
        "launch_id",
        "run_no",
        "run_id",
        "arrival_id",
        "attempt",
        "input_file",
        "original_name",
        "status AS run_status",
        "if(status = 'COMPLETED', exit_message, NULL) AS reason",
        "entries_stored",
    )
