"""File utilities for any Hadoop-compatible file system available to Spark."""

import json

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return "".join(f"\\{char}" if char in "\\[]{}*?" else char for char in path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Check whether the path is on a local or network-mounted file system rather than HDFS or an object store."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def create_folder(
    spark: SparkSession | SparkContext, path: str, exist_ok: bool = False
) -> None:
    """Create a folder. Raise FileExistsError if the path exists, unless `exist_ok` is set."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not exist_ok and fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def resolve_uri_and_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the file system URI and path in the form Arrow expects, resolving mount tables."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = (
        fs.resolvePath(hadoop_path)
        if fs.exists(hadoop_path)
        else fs.makeQualified(hadoop_path)
    ).toUri()
    scheme = uri.getScheme().replace("s3a", "s3")
    authority = uri.getAuthority() or ""
    # In an object store the bucket is part of the path.
    bucket = "" if scheme in ("file", "hdfs", "viewfs") else authority.partition("@")[0]
    return f"{scheme}://{authority}/", bucket + uri.getPath().rstrip("/")


def count_listed_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    write_text(spark, path, json.dumps(content, indent=2))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, target_path = _get_fs_and_path(spark, target)
    # If the target's parent is missing, rename fails on HDFS and falls back to a non-atomic copy on a mount.
    fs.mkdirs(target_path.getParent())
    return fs.rename(_get_fs_and_path(spark, source)[1], target_path)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


class ManagedFolder:
    """A folder created and owned by this object. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        create_folder(spark, path)
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
