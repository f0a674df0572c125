"""Scratch folders on shared storage, and lineage truncation that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from bookmill.filesystem import ManagedFolder

# Writer options for tables that are never polled and so need no _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Writer options for tables of mostly IDs, hashes and digits, which the default codec compresses poorly.
ZSTD_OPTIONS = {"compression": "zstd"}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bookmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage."""
    return f"{get_scratch_root(spark)}/bookmill/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder on shared storage and remove it when the context exits."""
    folder = ManagedFolder(spark, new_scratch_path(spark, "work"))
    try:
        yield folder.path
    finally:
        folder.remove()


@cache
def _get_session_folder(sc: SparkContext, root: str) -> str:
    folder = ManagedFolder(sc, f"{root}/bookmill/session-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder.path


def new_session_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_session_folder(spark.sparkContext, get_scratch_root(spark))}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage so that it is computed only once.

    Downstream stages benefit from column pruning, and Spark plans their joins using the table's actual size.
    If `folder` is omitted, the table is kept until the application exits.
    """
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_session_path(df.sparkSession)
    )
    return write_and_read(df, path, **NO_SUCCESS_MARKER_OPTIONS)
