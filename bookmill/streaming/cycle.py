"""An end-to-end processing cycle of the exchange on a single store."""

from pyspark.sql import DataFrame, SparkSession

from bookmill.operators.joins import skew_join
from bookmill.operators.wanted import KeyFilter
from bookmill.plans import create_working_store
from bookmill.plans.ingest.job import ingest
from bookmill.plans.ingest.loads import STORED_TABLES, with_entry_totals
from bookmill.plans.ingest.recovery import resume
from bookmill.plans.stored.ledger import (
    get_ready_entries,
    get_latest_runs,
    get_ready_arrivals,
)
from bookmill.schemas import ARRIVALS, JOB_RUNS, OUTCOMES, TX_ENTRY, TX_HEADER
from bookmill.scratch import ZSTD_OPTIONS, materialize, new_scratch_path, write_and_read
from bookmill.settings import Settings
from bookmill.sinks.outcomes import read_outcome_files, write_outcome_files
from bookmill.sinks.store import Store
from bookmill.sources.tables import read_exchange, read_table
from bookmill.streaming.ingest import start_ingest
from bookmill.streaming.runner import available_now_config, replay_rows


def publish_accepted_entries(
    store: Store, outcome_folder: str, output_path: str
) -> DataFrame:
    """Write entries that the outcome files confirm as accepted to `output_path`, and return each arrival's status."""
    snapshot = store.snapshot()
    entries_df = snapshot.read(TX_ENTRY)
    runs_df = materialize(get_latest_runs(snapshot.read(JOB_RUNS)))
    verdicts_df = materialize(read_outcome_files(runs_df, outcome_folder))
    ready_df = materialize(
        get_ready_arrivals(runs_df, verdicts_df, snapshot.read(TX_HEADER), entries_df)
    )
    published_df = write_and_read(
        get_ready_entries(KeyFilter(ready_df).as_lookup_side(ready_df), entries_df),
        output_path,
        **ZSTD_OPTIONS,
    )
    status_df = (
        skew_join(runs_df, verdicts_df, "job_name")
        .join(ready_df.selectExpr("arrival_id", "true AS ready"), "arrival_id", "left")
        .selectExpr(
            "arrival_id",
            "job_name",
            "status <=> 'COMPLETED' AS completed",
            "verdict",
            "ready",
        )
        .fillna({"ready": False})
    )
    return with_entry_totals(status_df, published_df, "entries", "amount")


def exchange_cycle(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Resume stopped runs, ingest the queue, write outcome files, and publish the entries they confirm as accepted.

    The first half of the queue runs as a batch and the rest as a stream. Output is written to the `outcomes` and
    `handed_on` subfolders of `folder`.
    """
    folder = folder or new_scratch_path(spark, "cycle")
    store = create_working_store(spark, data_dir, *STORED_TABLES)
    exchange = read_exchange(spark, data_dir)
    launches_df = read_table(spark, data_dir, ARRIVALS)
    settings = Settings(outcome_folder=f"{folder}/outcomes")
    median_launch_id = launches_df.selectExpr(
        "ifnull(approx_percentile(launch_id, 0.5), 0)"
    ).collect()[0][0]

    write_outcome_files(store.read(OUTCOMES), settings.outcome_folder)
    resume(store, exchange, settings=settings)
    ingest(
        store,
        launches_df.filter(f"launch_id <= {median_launch_id}"),
        exchange,
        settings,
    )
    stream_df = replay_rows(
        launches_df.filter(f"launch_id > {median_launch_id}"),
        ARRIVALS,
        order_by="launch_id",
        batches=2,
    )
    start_ingest(
        stream_df, exchange, store, available_now_config(store), settings
    ).awaitTermination()
    return publish_accepted_entries(
        store, settings.outcome_folder, f"{folder}/handed_on"
    )
