"""Streaming jobs for entries: upsert incoming writes and alert on duplicates as they are stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from bookmill.functions.clock import fixed_timestamp
from bookmill.functions.identity import row_id
from bookmill.plans import create_working_store
from bookmill.plans.ingest.staged import apply_writes
from bookmill.schemas import STAGED_ENTRIES, TOTAL_TYPE, TX_ENTRY, Table
from bookmill.sinks.store import Store
from bookmill.streaming.runner import StreamRun, available_now_config, replay_table

DUPLICATE_ALERTS = Table(
    "duplicate_alerts",
    {
        "arrival_id": "string",
        "content_hash": "string",
        "copies": "bigint",
        "first_sequence": "int",
        "last_sequence": "int",
        "excess_amount": TOTAL_TYPE,
        "last_seen_at": "timestamp",
    },
    key=("arrival_id", "content_hash"),
)


def start_entry_upsert(
    writes: DataFrame, store: Store, run_config: StreamRun
) -> StreamingQuery:
    """Upsert each micro-batch. Rows store their write_id, so a late, older write cannot overwrite a newer one."""
    return run_config.start(writes, lambda batch_df: apply_writes(store, batch_df))


def start_duplicate_alerts(
    entries: DataFrame, store: Store, run_config: StreamRun
) -> StreamingQuery:
    """Maintain one alert per duplicated transaction. The lowest sequence is the original, even if it arrives late."""
    alerts = (
        entries.filter("content_hash IS NOT NULL")
        .groupBy(*DUPLICATE_ALERTS.key)
        .agg(
            expr("count(*) AS copies"),
            expr("min(sequence) AS first_sequence"),
            expr("max(sequence) AS last_sequence"),
            expr("sum(amount) - min_by(amount, sequence) AS excess_amount"),
            expr("max(created_at) AS last_seen_at"),
        )
        .filter("copies > 1")
    )
    return run_config.maintain(alerts, store, DUPLICATE_ALERTS)


def stream_entry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows as an unordered stream and return each entry with its latest applied write."""
    store = create_working_store(spark, data_dir, TX_ENTRY)
    started_at = fixed_timestamp()
    start_entry_upsert(
        replay_table(spark, data_dir, STAGED_ENTRIES),
        store,
        available_now_config(store),
    ).awaitTermination()
    value_columns = (
        "write_id",
        "e2e",
        "creditor_account",
        "amount",
        "mandate_ref",
        "content_hash",
    )
    # created_at and id are set only on insert; updates in later batches preserve them.
    is_new = (col("created_at") >= started_at) & (
        col("id") == row_id(TX_ENTRY.name, *TX_ENTRY.key)
    )
    return store.read(TX_ENTRY).select(
        *TX_ENTRY.key, *value_columns, is_new.alias("is_new")
    )


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicates within each file from a stream of entries and return the final alerts."""
    store = create_working_store(spark, data_dir)
    entries = replay_table(
        spark,
        data_dir,
        TX_ENTRY.only(*TX_ENTRY.key, "content_hash", "amount", "created_at"),
    )
    start_duplicate_alerts(
        entries, store, available_now_config(store)
    ).awaitTermination()
    return store.read(DUPLICATE_ALERTS)
