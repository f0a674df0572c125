"""Sessionize each client's launches into bursts to detect relaunch storms.

A session window would shuffle all of a client's launches to one task. Instead, the stream aggregates them into time
slots as long as the session gap. Launches in the same slot always belong to the same burst, so bursts can be derived
from the slots alone, and a late launch that merges two bursts simply fills a slot between them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count_if, expr, lag, unix_micros
from pyspark.sql.streaming import StreamingQuery

from bookmill.functions.clock import MICROS_PER_SECOND, MINUTE, period_number
from bookmill.functions.text import client_token
from bookmill.operators.joins import skew_join
from bookmill.plans import create_working_store
from bookmill.schemas import ARRIVALS, Table
from bookmill.sinks.store import Store
from bookmill.streaming.runner import StreamRun, available_now_config, replay_table

BURST_GAP_SECONDS = 30 * MINUTE

LAUNCH_ACTIVITY = Table(
    "launch_activity",
    {
        "client": "string",
        "slot": "bigint",
        "arrival_id": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "launches": "bigint",
    },
    key=("client", "slot", "arrival_id"),
)


def start_launch_activity(
    launches_df: DataFrame, store: Store, run_config: StreamRun
) -> StreamingQuery:
    """Maintain launch counts per client, slot and arrival, deduplicating on `launch_id` across micro-batches."""
    activity_df = (
        launches_df.select(
            "launch_id",
            "arrival_id",
            "requested_at",
            client_token("original_name").alias("client"),
        )
        .filter("client IS NOT NULL")
        .dropDuplicates(["launch_id"])
        .groupBy(
            "client",
            period_number("requested_at", BURST_GAP_SECONDS).alias("slot"),
            "arrival_id",
        )
        .agg(
            expr("min(requested_at) AS first_at"),
            expr("max(requested_at) AS last_at"),
            expr("count(*) AS launches"),
        )
    )
    return run_config.maintain(activity_df, store, LAUNCH_ACTIVITY)


def get_current_bursts(store: Store) -> DataFrame:
    """Return all bursts so far, including open ones. Safe to call while the stream is running."""
    activity_df = store.read(LAUNCH_ACTIVITY)
    time_range_aggs = (
        expr("min(first_at) AS first_at"),
        expr("max(last_at) AS last_at"),
    )
    # Each window partition has at most 48 rows per day of a client's history.
    client_window = Window.partitionBy("client").orderBy("slot")
    gap_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(client_window)
    )
    slots_df = (
        activity_df.groupBy("client", "slot")
        .agg(*time_range_aggs)
        .withColumn("starts_burst", gap_micros > BURST_GAP_SECONDS * MICROS_PER_SECOND)
        .select(
            "client",
            "slot",
            count_if("starts_burst").over(client_window).alias("burst"),
        )
    )
    return (
        skew_join(activity_df, slots_df, ["client", "slot"])
        .groupBy("client", "burst")
        .agg(
            *time_range_aggs,
            expr("sum(launches) AS launches"),
            expr("count(DISTINCT arrival_id) AS arrival_count")
        )
        .drop("burst")
    )


def stream_launch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's streamed launches into bursts. A burst ends after more than 30 minutes of inactivity."""
    store = create_working_store(spark, data_dir)
    start_launch_activity(
        replay_table(spark, data_dir, ARRIVALS), store, available_now_config(store)
    ).awaitTermination()
    return get_current_bursts(store)
