"""List, stat and read files in Spark tasks.

Spark's built-in readers skip some file names, reject others, decompress by extension and fail the whole job on one
bad file. These functions use Arrow file systems instead. They treat names literally, read raw bytes, and report
failures in the affected file's row. A file is identified by `input_file`, its path relative to the root. Its `size`
and `modified` metadata are null if it is not a regular file or the stat call fails.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookmill import filesystem
from bookmill.scratch import materialize

# Longer records would not fit in task memory, so only their length and a prefix covering all fields are kept.
MAX_RECORD_BYTES = 256 * 1024 * 1024
HEAD_BYTES = 1024
_BATCH_BYTES = 8 * 1024 * 1024
_ROW_BYTES = 1024
_READ_AHEAD_BYTES = 64 * 1024
_FILE_METADATA_SCHEMA = "input_file string, size bigint, modified bigint"


def flat_map_files(
    df: DataFrame, root: str, func: Callable[..., Iterable[dict]], output_schema: str
) -> DataFrame:
    """Flat-map `func(system, root, **row)` over `df`, emitting rows of `output_schema` in small Arrow batches."""
    uri, root_path = filesystem.resolve_uri_and_path(df.sparkSession, root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = FileSystem.from_uri(uri)
        buffer, buffer_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for output_row in func(system, root_path, **row):
                buffer.append(output_row)
                buffer_bytes += _ROW_BYTES + len(output_row.get("content", b""))
                if buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def repartition_for_file_io(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores. Rows are tiny but their file I/O is slow, so tasks must not be sized by bytes."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def find_files(names_df: DataFrame, root: str) -> DataFrame:
    """Return metadata for each distinct `input_file` that exists. Only normalized paths inside `root` match."""
    return flat_map_files(
        repartition_for_file_io(names_df.dropna(), "input_file").distinct(),
        root,
        _stat_file,
        _FILE_METADATA_SCHEMA,
    )


def list_files(spark: SparkSession, root: str, scratch_dir: str | None) -> DataFrame:
    """Recursively list the files under `root`. Each level of subfolders is listed in parallel."""
    if not filesystem.is_folder(spark, root):
        raise NotADirectoryError(root)
    level_dfs = []
    folders_df = spark.sql("SELECT '' AS prefix")
    while True:
        level_dfs.append(
            materialize(
                flat_map_files(
                    folders_df,
                    root,
                    _list_folder,
                    f"{_FILE_METADATA_SCHEMA}, is_folder boolean",
                ),
                scratch_dir,
            )
        )
        folders_df = (
            level_dfs[-1].where("is_folder").selectExpr("input_file || '/' AS prefix")
        )
        if folders_df.isEmpty():
            return (
                reduce(DataFrame.union, level_dfs)
                .where("is_folder IS NOT TRUE")
                .drop("is_folder")
            )
        folders_df = repartition_for_file_io(folders_df, "prefix")


def read_ranges(
    ranges_df: DataFrame, root: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the complete records that start in each byte range, given as file metadata plus `start` and `end`.

    Each output row has the `content`, its `first_offset`, and the number of `records`. A range in which no record
    starts is skipped, unless it is the file's first. Content is null if the file is unreadable or its metadata changed.

    A record that extends at least `max_record_bytes` past its range is truncated and gets its own row. The content is
    its first `HEAD_BYTES` plus any trailing newline, and `omitted` counts the bytes dropped in between.
    """
    output_schema = "input_file string, size bigint, first_offset bigint, records bigint, content binary, omitted bigint"
    return flat_map_files(
        ranges_df,
        root,
        partial(_read_range, max_record_bytes=max(max_record_bytes, HEAD_BYTES)),
        output_schema,
    )


def _build_file_metadata(input_file: str, info: FileInfo) -> dict:
    return {"input_file": input_file} | (
        {"size": info.size, "modified": info.mtime_ns} if info.is_file else {}
    )


def _stat_file(system: FileSystem, root: str, input_file: str) -> Iterator[dict]:
    parts = input_file.split("/")
    if "\0" in input_file or {"", ".", ".."}.intersection(parts):
        return
    try:
        info = system.get_file_info(f"{root}/{input_file}")
    except (OSError, ValueError):
        yield {"input_file": input_file}
        return
    if info.type not in (FileType.NotFound, FileType.Directory):
        yield _build_file_metadata(input_file, info)


def _iter_children(system: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's entries. Arrow lists eagerly, so local file systems are scanned lazily with `os.scandir`."""
    if not isinstance(system, LocalFileSystem):
        yield from system.get_file_info(FileSelector(folder))
        return
    with os.scandir(folder.encode()) as entries:
        for entry in entries:
            info = system.get_file_info([entry.path])[0]
            if info.type != FileType.NotFound:
                yield info


def _list_folder(system: FileSystem, root: str, prefix: str) -> Iterator[dict]:
    try:
        for info in _iter_children(system, f"{root}/{prefix}"):
            try:
                yield _build_file_metadata(prefix + info.base_name, info) | {
                    "is_folder": info.type == FileType.Directory
                }
            except UnicodeDecodeError as error:
                yield {
                    "input_file": prefix
                    + error.object.decode(errors="backslashreplace")
                }
    except (OSError, ValueError):
        yield {"input_file": prefix}


def _read_range(
    system: FileSystem,
    root: str,
    input_file: str,
    size: int | None,
    modified: int | None,
    start: int,
    end: int,
    max_record_bytes: int,
) -> Iterator[dict]:
    path = f"{root}/{input_file}"
    base_row = {"input_file": input_file, "size": size}
    try:
        if size is None:
            raise OSError(f"{path} is not a regular file")
        with system.open_input_file(path) as file:
            aligned_start = _find_record_start(file, start, end) if start else 0
            if start and aligned_start == end:
                return
            aligned_end = _find_record_start(file, end, size) if end < size else size
            if aligned_end - end < max_record_bytes:
                chunks = [(file.read_at(aligned_end - aligned_start, aligned_start), 0)]
            else:
                chunks = _split_at_long_record(file, aligned_start, end, aligned_end)
        current_info = system.get_file_info(path)
        covered_bytes = sum(len(content) + omitted for content, omitted in chunks)
        if (current_info.size, current_info.mtime_ns, covered_bytes) != (
            size,
            modified,
            aligned_end - aligned_start,
        ):
            raise OSError(f"{path} changed while it was read")
    except (OSError, ValueError):
        yield base_row
        return
    for content, omitted in chunks:
        record_count = content.count(b"\n") + (content[-1:] not in b"\n")
        yield base_row | {
            "first_offset": aligned_start,
            "records": record_count,
            "content": content,
            "omitted": omitted,
        }
        aligned_start += len(content) + omitted


def _split_at_long_record(
    file: pa.NativeFile, aligned_start: int, end: int, aligned_end: int
) -> list[tuple[bytes, int]]:
    """Return (content, omitted bytes) pairs for a range's complete records, if any, and its oversized last record."""
    range_content = file.read_at(end - aligned_start, aligned_start)
    complete_records = range_content[: range_content.rfind(b"\n") + 1]
    record_start = aligned_start + len(complete_records)
    head = file.read_at(HEAD_BYTES, record_start) + (
        b"\n" if file.read_at(1, aligned_end - 1) == b"\n" else b""
    )
    return [
        *([(complete_records, 0)] if complete_records else []),
        (head, aligned_end - record_start - len(head)),
    ]


def _find_record_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first position at or after `offset` that follows a newline, or `limit`. Requires `offset` > 0."""
    for position in range(offset - 1, limit, _READ_AHEAD_BYTES):
        newline_index = file.read_at(
            min(_READ_AHEAD_BYTES, limit - position), position
        ).find(b"\n")
        if newline_index >= 0:
            return position + newline_index + 1
    return limit
