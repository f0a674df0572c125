"""The ingest job: mark runs as started, validate each book in full, then write all changes in a single commit.

Launches are applied in `turn` order within a batch and in `launch_id` order across batches. `launch_id` represents
only a launch's position in the queue. A launch from outside the queue has no `launch_id` and is always applied.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from bookmill.functions.clock import fixed_timestamp
from bookmill.functions.identity import outcome_name
from bookmill.operators.constraints import enforce_row_checks
from bookmill.operators.joins import skew_join
from bookmill.operators.parsing import parse_entries
from bookmill.operators.upsert import upsert
from bookmill.operators.validation import IS_ACCEPTED, validate_launches
from bookmill.operators.wanted import KeyFilter
from bookmill.plans.ingest import steps
from bookmill.plans.ingest.runs import build_ended_runs, start_runs
from bookmill.schemas import (
    ARRIVALS,
    ENTRY_VALUE_COLUMNS,
    HEADER_VALUE_COLUMNS,
    JOB_RUNS,
    LAUNCH_LOG,
    OUTCOMES,
    TX_ENTRY,
    TX_HEADER,
    Table,
)
from bookmill.scratch import materialize, temporary_folder
from bookmill.session import run_concurrently
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sinks.outcomes import write_outcome_files
from bookmill.sinks.store import Changes, Snapshot, Store
from bookmill.sources.books import Books, Exchange

JOB_TABLES = (TX_ENTRY, TX_HEADER, JOB_RUNS, OUTCOMES, LAUNCH_LOG)


def queued(launches: DataFrame) -> DataFrame:
    """Enforce row constraints on queued launches and set their `job_name` and `turn` columns."""
    checked_launches = enforce_row_checks(
        ARRIVALS.complete(launches).drop("requested_at"), ARRIVALS
    )
    return checked_launches.withColumns(
        {"job_name": outcome_name("launch_id"), "turn": col("launch_id")}
    )


def build_key_filter(launches: DataFrame) -> KeyFilter:
    return KeyFilter(launches.select("arrival_id", "input_file", "job_name"))


@dataclass(frozen=True)
class JudgedBatch:
    """Launches whose books have been read and validated once, ready to be applied to any store snapshot."""

    verdicts: DataFrame
    books: Books
    keys: KeyFilter
    settings: Settings

    @classmethod
    def of(
        cls,
        launches: DataFrame,
        keys: KeyFilter,
        exchange: Exchange,
        settings: Settings,
        work_folder: str | None,
    ) -> "JudgedBatch":
        books = exchange.open(keys, work_folder)
        return cls(
            materialize(
                validate_launches(launches, books.profiles(), settings), work_folder
            ),
            books,
            keys,
            settings,
        )

    def standing_verdicts(self) -> DataFrame:
        """Return the validation results, marking books modified since as FAILED: the sender may still be writing."""
        return (
            steps.fail_changed(self.verdicts, self.books.changed())
            if self.books.changed
            else self.verdicts
        )

    def stored(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Read the rows of `table` that match this batch's keys. The result may include other rows."""
        return snapshot.read_for(
            table, self.keys, "job_name" if table is OUTCOMES else "arrival_id"
        )

    def changes(
        self,
        snapshot: Snapshot,
        launches: DataFrame,
        tables: Collection[Table],
        now: Column,
        in_order: bool = True,
    ) -> Changes:
        """Plan the inserts and updates to `tables` for a subset of the validated launches, given their final status."""
        read_existing = partial(self.stored, snapshot)
        upsert_fn = partial(upsert, now=now, order="launch_id", in_order=in_order)
        plans = {
            TX_ENTRY: lambda: self._entries(snapshot, launches, upsert_fn),
            TX_HEADER: lambda: upsert_fn(
                read_existing(TX_HEADER),
                steps.get_latest_accepted_headers(launches),
                TX_HEADER,
                HEADER_VALUE_COLUMNS,
            ),
            JOB_RUNS: lambda: build_ended_runs(launches, read_existing(JOB_RUNS), now),
            OUTCOMES: lambda: steps.build_new_outcomes(
                launches, read_existing(OUTCOMES), now
            ),
            LAUNCH_LOG: lambda: steps.build_new_log_rows(
                launches, read_existing(LAUNCH_LOG)
            ),
        }
        return {table: plans[table] for table in tables}

    def _entries(
        self,
        snapshot: Snapshot,
        launches: DataFrame,
        upsert_fn: Callable[..., DataFrame],
    ) -> DataFrame:
        """Build entry upserts, joining records to existing rows before parsing, while they are half the size.

        Nearly all records belong to new arrivals, which have no existing rows and skip that join.
        """

        def upsert_entries(
            launch_subset: DataFrame, keys: KeyFilter, target_entries: DataFrame
        ) -> DataFrame:
            details = steps.get_latest_accepted_details(launch_subset, self.books, keys)
            parse_fn = partial(parse_entries, settings=self.settings)
            return upsert_fn(
                target_entries, details, TX_ENTRY, ENTRY_VALUE_COLUMNS, derive=parse_fn
            )

        accepted_launches = launches.filter(IS_ACCEPTED)
        empty_entries = TX_ENTRY.empty(snapshot.spark)
        existing_arrivals = snapshot.scan(
            TX_ENTRY.index, snapshot.folders(TX_ENTRY)
        ).select("arrival_id")
        new_launches, resent_launches = (
            skew_join(accepted_launches, existing_arrivals, "arrival_id", how)
            for how in ("left_anti", "left_semi")
        )
        resent_keys = build_key_filter(resent_launches)
        if not resent_keys.count:
            return upsert_entries(accepted_launches, self.keys, empty_entries)
        existing_entries = snapshot.read_for(TX_ENTRY, resent_keys, "arrival_id")
        return upsert_entries(new_launches, self.keys, empty_entries).unionByName(
            upsert_entries(resent_launches, resent_keys, existing_entries)
        )

    def is_unaffected_by(self, concurrent_writes: Snapshot) -> bool:
        """Return True if no row written by other jobs shares an arrival ID or job name with this batch."""
        conflicts = (
            self.keys.select(
                concurrent_writes.read(table),
                "job_name" if table is OUTCOMES else "arrival_id",
            ).select(lit(1))
            for table in JOB_TABLES
        )
        return reduce(DataFrame.union, conflicts).isEmpty()


def run_launches(
    store: Store,
    launches: DataFrame,
    keys: KeyFilter,
    exchange: Exchange,
    settings: Settings,
    work_folder: str,
    tables: Collection[Table] = JOB_TABLES,
    now_micros: int | None = None,
) -> tuple[DataFrame, int]:
    """Run a batch of launches, each of which must have a `job_name` and a unique `turn`.

    Returns:
        The launches with their final status, materialized in `work_folder`, and the number of replans.
    """
    runs, batch = run_concurrently(
        store.spark,
        lambda: start_runs(
            store, launches, keys, fixed_timestamp(now_micros), work_folder
        ),
        lambda: JudgedBatch.of(launches, keys, exchange, settings, work_folder),
    )
    plan_results = []

    def plan_changes(snapshot: Snapshot) -> Changes:
        resolved_launches = steps.refuse_completed(
            batch.standing_verdicts(), batch.stored(snapshot, JOB_RUNS), order="turn"
        )
        plan_results.append(
            materialize(resolved_launches.join(runs, "turn", "left"), work_folder)
        )
        return batch.changes(
            snapshot,
            plan_results[-1],
            {*tables, JOB_RUNS, LAUNCH_LOG},
            fixed_timestamp(now_micros),
        )

    replan_count = store.transact(plan_changes, batch.is_unaffected_by)
    _publish_outcomes(store, keys, settings)
    return plan_results[-1], replan_count


def _publish_outcomes(store: Store, keys: KeyFilter, settings: Settings) -> None:
    if settings.outcome_folder:
        write_outcome_files(
            keys.select(store.read(OUTCOMES), "job_name"), settings.outcome_folder
        )


def ingest(
    store: Store,
    launches: DataFrame,
    exchange: Exchange,
    settings: Settings = DEFAULT_SETTINGS,
    tables: Collection[Table] = JOB_TABLES,
) -> int:
    """Run a batch of launches against a store, and return the number of replans caused by concurrent jobs.

    Each launch is recorded in the launch log as ACCEPTED, FILE_FATAL, FAILED or REFUSED. Launches already
    in the log are skipped, so redelivering a batch is idempotent.

    Args:
        launches: rows of launch_id, arrival_id and input_file, and optionally attempt, original_name and job_name.
        tables: the tables to maintain besides the job runs and launch log, for a store that needs only a subset.
    """
    launches = queued(launches)
    keys = build_key_filter(launches)
    logged_launches = store.snapshot().read_for(LAUNCH_LOG, keys, "arrival_id")
    pending_launches = launches.join(logged_launches, "launch_id", "left_anti")
    if keys.count and pending_launches.isEmpty():
        # The first delivery may have stopped after committing but before writing its outcome files.
        _publish_outcomes(store, keys, settings)
        return 0
    with temporary_folder(store.spark) as work_folder:
        return run_launches(
            store,
            pending_launches.distinct(),
            keys,
            exchange,
            settings,
            work_folder,
            tables,
        )[1]


def ingest_one(
    store: Store,
    exchange: Exchange,
    arrival_id: str,
    input_file: str,
    *,
    original_name: str | None = None,
    attempt: int | None = None,
    job_name: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Row:
    """Ingest one book immediately, bypassing the queue, and return its status, fault, reason and entries_written."""
    launch_values = {
        "launch_id": None,
        "arrival_id": arrival_id,
        "attempt": attempt,
        "input_file": input_file,
        "original_name": original_name,
        "job_name": f"local-{uuid.uuid4()}" if job_name is None else job_name,
    }
    raw_launch = store.spark.range(1).withColumns(
        {name: lit(value) for name, value in launch_values.items()}
    )
    launch = ARRIVALS.complete(raw_launch).withColumn("turn", lit(0))
    with temporary_folder(store.spark) as work_folder:
        launch_result, _ = run_launches(
            store, launch, build_key_filter(launch), exchange, settings, work_folder
        )
        return LAUNCH_LOG.conform(steps.with_entries_written(launch_result)).first()
