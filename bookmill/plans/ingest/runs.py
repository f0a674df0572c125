"""Run tracking for the ingest job: a run's ledger row is inserted when it starts and replaced when it ends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from bookmill.operators.validation import IS_COMPLETED
from bookmill.operators.wanted import KeyFilter
from bookmill.plans.ingest.steps import refuse_completed
from bookmill.schemas import JOB_RUNS
from bookmill.scratch import materialize
from bookmill.sinks.store import Snapshot, Store

# Terminal status of a started run whose identity a concurrent job completed first. It has no effect and is ignored.
OVERTAKEN = "OVERTAKEN"


def start_runs(
    store: Store,
    launches: DataFrame,
    key_filter: KeyFilter,
    now: Column,
    work_dir: str | None,
) -> DataFrame:
    """Assign each launch a `run_id` in `turn` order, and record those guaranteed to run as STARTED.

    The first launch of each uncompleted identity is guaranteed to run and is flagged `is_started`. A later one
    runs only if all earlier ones fail, and is committed together with its writes. Run IDs may have gaps.
    """
    assumed_accepted = launches.selectExpr(
        "*", "'ACCEPTED' AS status", "string(NULL) AS fault", "string(NULL) AS reason"
    )
    ledger = store.snapshot().read_for(JOB_RUNS, key_filter, "arrival_id")
    runs = materialize(
        refuse_completed(assumed_accepted, ledger, order="turn")
        .filter("completed_run IS NULL")
        .orderBy("turn")
        .selectExpr(
            *launches.columns,
            "status != 'REFUSED' AS is_started",
            "monotonically_increasing_id() AS run_id",
        ),
        work_dir,
    )
    max_offset = runs.agg(F.max("run_id")).collect()[0][0]
    if max_offset is not None:
        runs = runs.withColumn(
            "run_id", col("run_id") + store.reserve_ids(max_offset + 1, _get_max_run_id)
        )
        started = runs.filter("is_started").withColumns(
            {"status": lit("STARTED"), "start_time": now}
        )
        store.append(
            JOB_RUNS, JOB_RUNS.complete(started.withColumn("last_updated", now))
        )
    return runs.select("turn", "run_id", "is_started", now.alias("start_time"))


def build_ended_runs(launches: DataFrame, ledger: DataFrame, now: Column) -> DataFrame:
    """Build the final ledger rows of processed launches, and abandon their earlier runs that are still STARTED."""
    status_sql = f"CASE WHEN {IS_COMPLETED} THEN 'COMPLETED' WHEN status = 'REFUSED' THEN '{OVERTAKEN}' ELSE 'FAILED' END"
    ended = launches.filter("is_started OR status != 'REFUSED'").withColumns(
        {
            "status": expr(status_sql),
            "end_time": now,
            "last_updated": now,
            "exit_message": coalesce("reason", "fault"),
        }
    )
    current_runs = launches.selectExpr("launch_id", "run_id AS repeated_by")
    superseded = (
        ledger.filter("status = 'STARTED'")
        .join(current_runs, "launch_id")
        .filter("run_id < repeated_by")
    )
    return JOB_RUNS.conform(ended).union(
        JOB_RUNS.conform(mark_abandoned(superseded, now))
    )


def mark_abandoned(runs: DataFrame, now: Column) -> DataFrame:
    return runs.withColumns({"status": lit("ABANDONED"), "end_time": now})


def _get_max_run_id(snapshot: Snapshot) -> int:
    return snapshot.read(JOB_RUNS).selectExpr("ifnull(max(run_id), 0)").collect()[0][0]
