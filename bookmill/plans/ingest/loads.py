"""Run the ingest job on a data folder's entire queue and return the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from bookmill.functions.money import total_or_zero
from bookmill.operators.joins import skew_join
from bookmill.plans import create_working_store
from bookmill.plans.ingest.job import ingest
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
from bookmill.session import map_concurrently
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sinks.store import Store
from bookmill.sources.books import Exchange
from bookmill.sources.tables import read_exchange, read_table

STORED_TABLES = (TX_ENTRY, TX_HEADER, JOB_RUNS, OUTCOMES)


def with_entry_totals(
    df: DataFrame, entries: DataFrame, count_column: str, total_column: str
) -> DataFrame:
    """Add each arrival's entry count and total amount as `count_column` and `total_column`, defaulting to 0."""
    totals = entries.groupBy("arrival_id").agg(
        count("*").alias(count_column), F.sum("amount").alias(total_column)
    )
    return skew_join(df, totals, "arrival_id").withColumns(
        {
            count_column: coalesce(count_column, lit(0)),
            total_column: total_or_zero(total_column),
        }
    )


def get_launch_results(store: Store) -> DataFrame:
    """Return the launch log with the current entry count and total amount for each launch's arrival."""
    snapshot = store.snapshot()
    return with_entry_totals(
        snapshot.read(LAUNCH_LOG),
        snapshot.read(TX_ENTRY),
        "entries_stored",
        "amount_stored",
    )


def ingest_concurrently(
    store: Store,
    launches: DataFrame,
    exchange: Exchange,
    num_jobs: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[int]:
    """Distribute launches across concurrent jobs, and return each job's replan count.

    Launches are hash-partitioned by `arrival_id`, so those of one arrival go to the same job and keep their order.
    """
    shards = (
        launches.filter(f"pmod(xxhash64(arrival_id), {num_jobs}) = {job_index}")
        for job_index in range(num_jobs)
    )
    return map_concurrently(
        store.spark, lambda shard: ingest(store, shard, exchange, settings), shards
    )


def _ingest_queue(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    store = create_working_store(spark, data_dir, *tables)
    ingest(
        store,
        read_table(spark, data_dir, ARRIVALS),
        read_exchange(spark, data_dir),
        tables=tables,
    )
    return store


def _build_launch_report(store: Store) -> DataFrame:
    return get_launch_results(store).select(
        "launch_id",
        "arrival_id",
        "attempt",
        "status",
        "reason",
        "entries_written",
        "entries_stored",
    )


def ingest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingest job on the queue, and report each launch's final status and entry counts."""
    return _build_launch_report(_ingest_queue(spark, data_dir, *STORED_TABLES))


def ingest_concurrent_launches(
    spark: SparkSession, data_dir: str, num_jobs: int = 3
) -> DataFrame:
    """Ingest the queue with concurrent jobs writing to one store. The results match those of `ingest_books`."""
    store = create_working_store(spark, data_dir, *STORED_TABLES)
    ingest_concurrently(
        store,
        read_table(spark, data_dir, ARRIVALS),
        read_exchange(spark, data_dir),
        num_jobs,
    )
    return _build_launch_report(store)


def ingest_header_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue and return the header table: one row per arrival, from its latest accepted book."""
    headers = _ingest_queue(spark, data_dir, TX_HEADER, JOB_RUNS).read(TX_HEADER)
    return headers.selectExpr(
        "arrival_id",
        "id",
        *HEADER_VALUE_COLUMNS,
        "version",
        "action <=> 'INSERTED' AS is_new",
    )


def ingest_entry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue and return the entry table, with the ID of the launch that last wrote each row."""
    entries = _ingest_queue(spark, data_dir, TX_ENTRY, JOB_RUNS).read(TX_ENTRY)
    return entries.select(
        "arrival_id", "sequence", "id", *ENTRY_VALUE_COLUMNS, "version", "launch_id"
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue and return the write-once outcomes. Failed and refused launches produce no outcome."""
    outcomes = _ingest_queue(spark, data_dir, OUTCOMES, JOB_RUNS).read(OUTCOMES)
    return outcomes.select("job_name", "verdict", "launch_id", "reason")


def ingest_legacy_enabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue into empty tables with the V1 layout enabled, and return the entries of all three layouts."""
    store = create_working_store(spark, data_dir)
    ingest(
        store,
        read_table(spark, data_dir, ARRIVALS),
        read_exchange(spark, data_dir),
        Settings(v1_enabled=True),
    )
    snapshot = store.snapshot()
    layout_versions = snapshot.read(LAUNCH_LOG).select("launch_id", "layout_version")
    return skew_join(snapshot.read(TX_ENTRY), layout_versions, "launch_id").select(
        "arrival_id",
        "sequence",
        "launch_id",
        "layout_version",
        "e2e",
        "debtor_account",
        "amount",
        "acc_type_seq",
        "mandate_ref",
        "content_hash",
    )
