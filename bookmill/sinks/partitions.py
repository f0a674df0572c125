"""Dynamic partition overwrite for plain Parquet tables, applied one partition at a time."""

import time

from pyspark.sql import DataFrame

from bookmill import filesystem
from bookmill.filesystem import ManagedFolder

_PUBLISH_MARKER = "_published_by_bookmill"


def publish_partitions(df: DataFrame, folder: str, partition_col: str) -> None:
    """Replace the partitions present in `df`, leaving all others untouched.

    All new partitions are staged before any is swapped in, and large ones are written by multiple tasks. Replaced
    partitions are archived for the table's owner under `_superseded/<time>/`, which Parquet readers ignore because
    of the leading underscore.

    Raises:
        FileExistsError: if the folder is not empty and was not published by this function.
    """
    spark = df.sparkSession
    timestamp_ns = time.time_ns()
    if not filesystem.is_file(spark, f"{folder}/{_PUBLISH_MARKER}"):
        if filesystem.glob_paths(spark, f"{filesystem.escape_glob(folder)}/*"):
            raise FileExistsError(f"{folder} is neither empty nor a published table")
        filesystem.write_json(
            spark, f"{folder}/{_PUBLISH_MARKER}", {"partitioned_by": partition_col}
        )

    staging_folder = ManagedFolder(spark, f"{folder}/_draft-{timestamp_ns}")
    try:
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            f"{staging_folder.path}/rows"
        )
        for staged_path in filesystem.glob_paths(
            spark,
            f"{filesystem.escape_glob(staging_folder.path)}/rows/{partition_col}=*",
        ):
            partition = staged_path.rpartition("/")[2]
            moves = [(staged_path, f"{folder}/{partition}")]
            if filesystem.is_folder(spark, f"{folder}/{partition}"):
                moves.insert(
                    0,
                    (
                        f"{folder}/{partition}",
                        f"{folder}/_superseded/{timestamp_ns}/{partition}",
                    ),
                )
            if not all(filesystem.rename(spark, *move) for move in moves):
                raise OSError(f"could not put {partition} in its place in {folder}")
    finally:
        staging_folder.remove()
