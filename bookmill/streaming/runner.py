"""Helpers for reading tables as streams and writing streams to a store."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bookmill import filesystem
from bookmill.schemas import Table
from bookmill.scratch import new_session_path
from bookmill.session import configured, get_shuffle_partitions
from bookmill.sinks.store import Store
from bookmill.sources.tables import read_table, table_path

REPLAY_BATCHES = 3

# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    Attributes:
        interval: the trigger interval, such as "1 minute". If unset, the query processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        on_batch: Callable[[DataFrame], object],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start a query that passes `on_batch` each micro-batch's new rows, or updated groups for an aggregation."""
        spark = stream.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        state_conf = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if state_conf == _STATE_STORE_DEFAULTS:
            # RocksDB can keep all of a join's state in one state store per task instead of four.
            state_conf["spark.sql.streaming.join.stateFormatVersion"] = 3
        with configured(
            spark,
            {
                **state_conf,
                "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
            },
        ):
            return (
                writer.foreachBatch(lambda batch_df, _: on_batch(batch_df))
                .trigger(**trigger)
                .start()
            )

    def maintain(
        self, aggregate: DataFrame, store: Store, table: Table
    ) -> StreamingQuery:
        """Upsert the results of a streaming aggregation into a keyed table."""
        return self.start(aggregate, lambda batch_df: store.write({table: batch_df}))


def available_now_config(store: Store) -> StreamRun:
    """Return a config that uses the availableNow trigger and checkpoints under the store's root."""
    return StreamRun(f"{store.root}/_checkpoint")


def read_folder_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, oldest first, using the table's schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.ddl).options(**options).parquet(folder)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    order_by: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a table from the data folder as a stream, splitting its files across several micro-batches.

    A table with enough files is streamed in place. If it has too few files, needs ordering or is managed by a
    store, it is first rewritten to scratch files.
    """
    folder = table_path(data_dir, table)
    files = filesystem.glob_paths(spark, f"{folder}/*.parquet")
    if (
        order_by
        or len(files) < batches
        or Store(spark, data_dir).snapshot().holds(table)
    ):
        return replay_rows(read_table(spark, data_dir, table), table, order_by, batches)
    return read_folder_stream(spark, folder, table, math.ceil(len(files) / batches))


def replay_rows(
    df: DataFrame, table: Table, order_by: str | None, batches: int
) -> DataFrame:
    """Write a DataFrame to Parquet files and stream them in several micro-batches."""
    spark = df.sparkSession
    folder = new_session_path(spark)
    num_partitions = max(
        filesystem.count_listed_files(df),
        spark.sparkContext.defaultParallelism,
        batches,
    )
    (
        df.repartitionByRange(num_partitions, order_by)
        if order_by
        else df.repartition(num_partitions)
    ).write.parquet(folder)
    files = filesystem.glob_paths(spark, f"{folder}/*.parquet")
    if order_by:
        _set_increasing_mtimes(spark, files)
    return read_folder_stream(spark, folder, table, math.ceil(len(files) / batches))


def _set_increasing_mtimes(spark: SparkSession, files: list[str]) -> None:
    """Set increasing mtimes and rename each file, as object stores ignore explicit mtimes but update them on rename."""
    start_seconds = int(time.time()) - len(files)
    for index, path in enumerate(files):
        filesystem.set_modification_time(spark, path, (start_seconds + index) * 1000)
        filesystem.rename(spark, path, f"{path.rpartition('/')[0]}/{index:09d}.parquet")
