"""The ingest job, fed by a stream of launches. Books are read whole inside each batch."""

import logging
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bookmill.plans import create_working_store
from bookmill.plans.ingest.job import ingest
from bookmill.plans.ingest.loads import (
    STORED_TABLES,
    get_launch_results,
    with_entry_totals,
)
from bookmill.schemas import ARRIVALS, TX_ENTRY, TX_HEADER
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sinks.store import Store
from bookmill.sources.books import Exchange
from bookmill.sources.tables import read_exchange
from bookmill.streaming.runner import StreamRun, available_now_config, replay_table

logger = logging.getLogger(__name__)


class DrillStop(Exception):
    """Raised on purpose by the restart drill."""


def start_ingest(
    launches: DataFrame,
    exchange: Exchange,
    store: Store,
    run: StreamRun,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Ingest each batch of launches. The store's ledger and launch log carry the state from batch to batch."""
    return run.start(launches, lambda batch: ingest(store, batch, exchange, settings))


def run_restart_drill(
    launches: DataFrame, exchange: Exchange, store: Store, stop_in_batch: int
) -> None:
    """Ingest a stream, but stop it between one batch's commit and its acknowledgement, and then start it again."""
    run = available_now_config(store)
    batch_numbers = count(1)

    def ingest_then_stop(batch: DataFrame) -> None:
        ingest(store, batch, exchange)
        if next(batch_numbers) == stop_in_batch:
            raise DrillStop

    try:
        run.start(launches, ingest_then_stop).awaitTermination()
    except StreamingQueryException as error:
        if DrillStop.__name__ not in str(error):
            raise
        logger.info(
            "stopped in batch %d, which the restart will deliver again", stop_in_batch
        )
    start_ingest(launches, exchange, store, run).awaitTermination()


def stream_ingest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue as a stream, and give each stored arrival's final header, entry count and control total."""
    store = create_working_store(spark, data_dir, *STORED_TABLES)
    launches = replay_table(spark, data_dir, ARRIVALS, order_by="launch_id")
    start_ingest(
        launches, read_exchange(spark, data_dir), store, available_now_config(store)
    ).awaitTermination()
    headers = store.read(TX_HEADER).select(
        "arrival_id", "msg_id", "initg_pty", "business_date", "tx_count"
    )
    return with_entry_totals(headers, store.read(TX_ENTRY), "entries", "control_total")


def stream_ingest_restart(
    spark: SparkSession, data_dir: str, stop_in_batch: int = 2
) -> DataFrame:
    """Stop the ingest stream in the middle of a batch, restart it, and show that every launch was handled once."""
    store = create_working_store(spark, data_dir, *STORED_TABLES)
    launches = replay_table(spark, data_dir, ARRIVALS, order_by="launch_id")
    run_restart_drill(launches, read_exchange(spark, data_dir), store, stop_in_batch)
    return get_launch_results(store).select(
        "launch_id", "arrival_id", "status", "reason", "entries_stored", "amount_stored"
    )
