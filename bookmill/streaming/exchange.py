"""Streaming monitors for the exchange: hourly totals of landed files and alerts for files not launched on time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    octet_length,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from bookmill.functions.clock import HOUR, MICROS_PER_SECOND, MINUTE, period_start
from bookmill.functions.money import parse_amount, total_or_zero
from bookmill.functions.records import extract_field, is_known_length, split_lines
from bookmill.layouts import DETAIL_FIELDS
from bookmill.operators.wanted import KeyFilter
from bookmill.plans import create_working_store
from bookmill.schemas import ARRIVALS, BOOK_FILES, TOTAL_TYPE, Table
from bookmill.scratch import materialize, temporary_folder
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sinks.store import Changes, Snapshot, Store
from bookmill.streaming.runner import StreamRun, available_now_config, replay_table

LAUNCH_WITHIN_SECONDS = 15 * MINUTE

EXCHANGE_TOTALS = Table(
    "exchange_totals",
    {
        "hour_start": "timestamp",
        "client_dir": "string",
        "files": "bigint",
        "empty_files": "bigint",
        "size_bytes": "bigint",
        "details": "bigint",
        "readable_details": "bigint",
        "control_total": TOTAL_TYPE,
    },
    key=("hour_start", "client_dir"),
)

_LANDING_TABLE = BOOK_FILES.only("input_file", "client_dir", "landed_at")
_LAUNCH_TABLE = ARRIVALS.only("input_file", "requested_at")
# One row per landed file. A file is pending until `due_at`, then overdue unless it was launched on time.
LAUNCH_ALERTS = Table(
    "launch_alerts",
    {
        **_LANDING_TABLE.columns,
        "due_at": "timestamp",
        "late_launch_at": "timestamp",
        "launched_in_time": "boolean",
    },
    key=("input_file",),
    indexed=True,
)


def start_exchange_totals(
    files: DataFrame,
    store: Store,
    run_config: StreamRun,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain hourly totals per client. Each file is counted once, on its header row or, if empty, its only row."""
    records = files.select(
        period_start("landed_at", HOUR).alias("hour_start"),
        "client_dir",
        octet_length("content").alias("size"),
        split_lines("content").alias("lines"),
    ).selectExpr(
        "hour_start",
        "client_dir",
        "size",
        "posexplode_outer(lines) AS (position, record)",
    )
    amount = when(
        expr("position > 0") & is_known_length(length("record")),
        parse_amount(
            extract_field("record", DETAIL_FIELDS["amount"]), settings.amount_scale
        ),
    )
    totals = (
        records.withColumn("amount", amount)
        .groupBy(*EXCHANGE_TOTALS.key)
        .agg(
            expr("count_if(ifnull(position, 0) = 0) AS files"),
            expr("count_if(size = 0) AS empty_files"),
            expr("sum(if(position = 0, size, 0)) AS size_bytes"),
            expr("count_if(position > 0) AS details"),
            expr("count(amount) AS readable_details"),
            total_or_zero(F.sum("amount")).alias("control_total"),
        )
    )
    return run_config.maintain(totals, store, EXCHANGE_TOTALS)


def start_launch_alerts(
    files: DataFrame, launches: DataFrame, store: Store, run_config: StreamRun
) -> StreamingQuery:
    """Maintain an alert row for each landed file, regardless of the order of landing and launch events.

    The stream-stream join keys its state by file, so each micro-batch contains only new matches. Each landing is
    also added as a launch with a null timestamp, so every file gets a row. An outer join would need a watermark to
    do this, and could not retract an alert once emitted.
    """

    def upsert_alerts(batch_df: DataFrame) -> None:
        with temporary_folder(store.spark) as temp_dir:
            updates = materialize(_merge_alerts(batch_df), temp_dir)
            key_filter = KeyFilter(updates.select("input_file"))

            def build_changes(snapshot: Snapshot) -> Changes:
                existing = key_filter.select(
                    snapshot.read_for(LAUNCH_ALERTS, key_filter, "input_file"),
                    "input_file",
                )
                return {LAUNCH_ALERTS: _merge_alerts(updates.unionByName(existing))}

            store.transact(build_changes)

    landings = _LANDING_TABLE.conform(files)
    requests = _LAUNCH_TABLE.conform(launches).unionByName(
        landings.select("input_file"), allowMissingColumns=True
    )
    due_at = timestamp_micros(
        unix_micros("landed_at") + LAUNCH_WITHIN_SECONDS * MICROS_PER_SECOND
    )
    joined = requests.join(
        landings.withColumn("due_at", due_at), "input_file"
    ).selectExpr(
        "*",
        "if(requested_at > due_at, requested_at, NULL) AS late_launch_at",
        "ifnull(requested_at BETWEEN landed_at AND due_at, false) AS launched_in_time",
    )
    return run_config.start(joined, upsert_alerts, mode="append")


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_LANDING_TABLE.columns, "due_at").agg(
        expr("min(late_launch_at) AS late_launch_at"),
        expr("bool_or(launched_in_time) AS launched_in_time"),
    )


def find_overdue_files(store: Store, now: Column | None = None) -> DataFrame:
    """Return files with no on-time launch. If `now` is given, include only those whose deadline has passed."""
    unlaunched = store.read(LAUNCH_ALERTS).filter("NOT launched_in_time")
    overdue = unlaunched if now is None else unlaunched.filter(col("due_at") < now)
    return overdue.select(*_LANDING_TABLE.columns, "late_launch_at")


def stream_exchange_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the book files and return the final hourly file, detail record and amount totals per client."""
    store = create_working_store(spark, data_dir)
    start_exchange_totals(
        replay_table(spark, data_dir, BOOK_FILES), store, available_now_config(store)
    ).awaitTermination()
    return store.read(EXCHANGE_TOTALS)


def stream_unlaunched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the landing and launch streams and return the files not launched within 15 minutes."""
    store = create_working_store(spark, data_dir)
    files = replay_table(spark, data_dir, _LANDING_TABLE)
    launches = replay_table(spark, data_dir, _LAUNCH_TABLE)
    start_launch_alerts(
        files, launches, store, available_now_config(store)
    ).awaitTermination()
    return find_overdue_files(store)
