"""Keyed upserts on plain Parquet, committed atomically across multiple tables.

A table is a set of Parquet files with no duplicate keys, so reading it is a plain scan. Writes are copy-on-write: new
rows go to a new folder, and only the files containing replaced rows are rewritten, without those rows. A versioned
commit then records the active files. A job that fails before committing changes nothing, and if two jobs race for
the same version, one must retry. That last guarantee requires a file system with atomic folder renames.
"""

import uuid
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count, groupby
from posixpath import basename, dirname
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from bookmill import filesystem
from bookmill.operators.constraints import count_unique, enforce_row_checks
from bookmill.operators.wanted import KeyFilter, in_list_sql
from bookmill.schemas import Table
from bookmill.scratch import ZSTD_OPTIONS, NO_SUCCESS_MARKER_OPTIONS
from bookmill.session import run_concurrently, map_concurrently

# A callable is evaluated in the writer thread, so its DataFrame is planned there.
Changes = Mapping[Table, DataFrame | Callable[[], DataFrame]]
# Maps each of a table's folders to the names of its retired (logically deleted) files.
Folders = dict[str, list[str]]

# Maximum rows per file, which bounds the cost of replacing a single row.
FILE_ROWS = 250_000
# Limits the deletion masks broadcast per rewrite batch. A mask flags the replaced rows in a 64-row block of a file.
BROADCAST_MASKS = 200_000
_RELATIVE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2)"
_FILE_EXPR = f"{_RELATIVE_PATH_EXPR} AS file"
_ROW_POSITION_EXPRS = (
    f"{_RELATIVE_PATH_EXPR} AS _file",
    "_metadata.row_index >> 6 AS _block",
    "1L << int(_metadata.row_index & 63) AS _bit",
)


class WriteConflict(RuntimeError):
    """Raised when every attempt at a transaction conflicts with a concurrent write."""


@dataclass(frozen=True)
class Snapshot:
    """A view of all tables in a store as of one commit, isolated from later commits."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, Folders] = field(default_factory=dict)
    last_id: int | None = None

    def holds(self, table: Table) -> bool:
        return table.name in self.tables

    def folders(self, table: Table) -> Folders:
        return self.tables.get(table.name, {})

    def read(self, table: Table) -> DataFrame:
        retired_files = [
            name for names in self.folders(table).values() for name in names
        ]
        df = self.scan(table, self.folders(table))
        return (
            df.filter(f"NOT {in_list_sql('_metadata.file_name', retired_files)}")
            if retired_files
            else df
        )

    def read_for(self, table: Table, key_filter: KeyFilter, key: str) -> DataFrame:
        """Read a superset of the rows matching `key_filter`, pruning files by index if the table has one."""
        if not table.indexed:
            return key_filter.narrow(self.read(table), key)
        return key_filter.narrow(
            self.scan(
                table,
                self.files_with(
                    table, lambda index_df: key_filter.select(index_df, key)
                ),
            ),
            key,
        )

    def files_with(
        self, table: Table, filter_index: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the active files that `filter_index` selects from the table's index."""
        folders = self.folders(table)
        if not folders:
            return []
        matches = (
            filter_index(self.scan(table.index, folders))
            .select("file")
            .distinct()
            .collect()
        )
        return [row.file for row in matches if self.is_current(table, row.file)]

    def replaced_by(self, table: Table, staged: Folders) -> DataFrame:
        """Build a deletion `_mask` per `_file` and `_block` for rows whose keys are in `staged`. Reads only keys."""
        existing_df = self.read(table).selectExpr(*table.key, *_ROW_POSITION_EXPRS)
        staged_keys_df = self.scan(table, staged).select(*table.key)
        if table.indexed:
            index_key = table.key[0]
            staged_index_df = (
                self.scan(table.index, staged).select(index_key).distinct()
            )
            key_filter = KeyFilter(
                staged_index_df.join(
                    self.scan(table.index, self.folders(table)), index_key, "semi"
                )
            )
            files = (
                self.files_with(
                    table, lambda index_df: key_filter.select(index_df, index_key)
                )
                if key_filter.count
                else []
            )
            existing_df = (
                self.scan(table, files).selectExpr(*table.key, *_ROW_POSITION_EXPRS)
                if files
                else existing_df.limit(0)
            )
            existing_df = key_filter.narrow(existing_df, index_key)
            staged_keys_df = key_filter.narrow(staged_keys_df, index_key)
        replaced_df = existing_df.join(staged_keys_df, list(table.key), "semi")
        return replaced_df.groupBy("_file", "_block").agg(expr("bit_or(_bit) AS _mask"))

    def without(self, table: Table, files: list[str], masks_df: DataFrame) -> DataFrame:
        """Read `files` and drop the rows flagged by the deletion masks, without shuffling the data."""
        file_masks_df = broadcast(masks_df.filter(in_list_sql("_file", files)))
        joined_df = (
            self.scan(table, files)
            .selectExpr("*", *_ROW_POSITION_EXPRS)
            .join(file_masks_df, ["_file", "_block"], "left")
        )
        return joined_df.filter("(ifnull(_mask, 0) & _bit) = 0").select(*table.columns)

    def is_current(self, table: Table, file: str) -> bool:
        return (
            dirname(file) in self.folders(table)
            and basename(file) not in self.folders(table)[dirname(file)]
        )

    def scan(self, table: Table, relative_paths: Iterable[str]) -> DataFrame:
        paths = [
            filesystem.escape_glob(f"{self.root}/{table.name}/{path}")
            for path in relative_paths
        ]
        return (
            self.spark.read.schema(table.ddl).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )


@dataclass(frozen=True)
class _TableChange:
    """The file-level changes to one table in a commit.

    Attributes:
        written: folders containing the new rows.
        kept: folders containing the unchanged rows copied from the retired files.
        retired: existing files that contain a key being upserted.
    """

    written: Folders = field(default_factory=dict)
    kept: Folders = field(default_factory=dict)
    retired: Iterable[str] = ()

    def applied_to(self, snapshot: Snapshot, table: Table) -> Folders:
        """Return the table's folders after this change, dropping any whose files are all retired."""
        folders = dict(snapshot.folders(table))
        for folder, files in groupby(sorted(self.retired), dirname):
            folders[folder] = [*folders[folder], *map(basename, files)]
            if len(folders[folder]) == filesystem.count_listed_files(
                snapshot.scan(table, [folder])
            ):
                del folders[folder]
        return folders | self.kept | self.written


@dataclass(frozen=True)
class Store:
    """Transactional tables under one root folder. If the folder does not exist yet, all tables are empty.

    Attributes:
        max_plans: maximum number of times a transaction is planned before `WriteConflict` is raised.
    """

    spark: SparkSession
    root: str
    max_plans: int = 20
    _rewriting: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    def snapshot(self) -> Snapshot:
        def is_uncommitted(version: int) -> bool:
            return not filesystem.is_folder(self.spark, self._commit_path(version))

        upper_bound = next(filter(is_uncommitted, (2**power for power in count())))
        version = bisect(range(1, upper_bound), False, key=is_uncommitted)
        commit = (
            self._read_commit(version) if version else {"tables": {}, "last_id": None}
        )
        return Snapshot(
            self.spark, self.root, version, commit["tables"], commit["last_id"]
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def load(self, tables: Changes) -> None:
        """Initialize a new store by copying existing tables as is."""
        copies = self._each(
            tables, lambda table, df: _TableChange(self._copy(table, df))
        )
        if not self._commit(Snapshot(self.spark, self.root), copies):
            raise WriteConflict(f"the store at {self.root} is not new")

    def write(self, changes: Changes) -> None:
        """Upsert rows that do not depend on the stored data."""
        self.transact(
            lambda _: changes,
            is_unaffected=lambda concurrent_writes: not any(
                map(concurrent_writes.holds, changes)
            ),
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows whose keys are known to be new. Never conflicts with concurrent writes."""
        self.transact(
            lambda _: {replace(table, key=()): df}, is_unaffected=lambda _: True
        )

    def transact(
        self,
        plan: Callable[[Snapshot], Changes],
        is_unaffected: Callable[[Snapshot], bool] = lambda _: False,
    ) -> int:
        """Commit the changes that `plan` derives from the latest snapshot, and return the number of replans.

        If other jobs commit in the meantime, `is_unaffected` is called with the rows they wrote. If it returns True,
        the staged rows are reused. Otherwise `plan` is retried on the new snapshot.

        Jobs sharing this instance plan and stage concurrently, but file rewrites are serialized, because only one of
        several concurrent rewrites of a file could be committed.
        """
        for replans in range(self.max_plans):
            snapshot = self.snapshot()
            staged = self._each(plan(snapshot), partial(self._stage, snapshot))
            with (
                self._rewriting if any(table.key for table in staged) else nullcontext()
            ):
                if self._publish(snapshot, staged, is_unaffected):
                    return replans
        raise WriteConflict(
            f"gave up on {self.root} after {self.max_plans} conflicting plans"
        )

    def written_between(self, start: Snapshot, end: Snapshot) -> Snapshot:
        """Return a snapshot of only the rows written between `start` (exclusive) and `end` (inclusive)."""
        tables = {}
        for version in range(start.version + 1, end.version + 1):
            for name, folders in self._read_commit(version)["written"].items():
                tables[name] = tables.get(name, {}) | folders
        return replace(end, tables=tables)

    def reserve_ids(
        self, num_ids: int, greatest_in_use: Callable[[Snapshot], int]
    ) -> int:
        """Reserve `num_ids` unique IDs and return the first. `greatest_in_use` is only called to seed the sequence."""
        while True:
            snapshot = self.snapshot()
            last_id = (
                greatest_in_use(snapshot)
                if snapshot.last_id is None
                else snapshot.last_id
            )
            if self._commit(snapshot, {}, last_id=last_id + num_ids):
                return last_id + 1

    def compact(self, table: Table) -> bool:
        """Compact a table into one folder of well-sized files. Return False on a write conflict."""
        base = self.snapshot()
        df = base.read(table).hint("rebalance", *table.key[:1])
        compacted = self._copy(
            table, df.sortWithinPartitions(*table.key) if table.indexed else df
        )
        latest = self.snapshot()
        truncated = replace(latest, tables={**latest.tables, table.name: {}})
        return latest.folders(table) == base.folders(table) and self._commit(
            truncated, {table: _TableChange(kept=compacted)}
        )

    def unused_paths(self, table: Table) -> list[str]:
        """List retired or uncommitted files and folders. Old ones can be deleted once no running job uses them."""
        active_folders = self.snapshot().folders(table)
        table_dir = f"{self.root}/{table.name}"
        existing_folders = (
            path.rpartition("/")[2]
            for path in filesystem.glob_paths(self.spark, f"{table_dir}/*")
        )
        retired_files = (
            f"{folder}/{name}"
            for folder, names in active_folders.items()
            for name in names
        )
        return [
            f"{table_dir}/{path}"
            for path in (*existing_folders, *retired_files)
            if path not in active_folders
        ]

    def _each(
        self, changes: Changes, action: Callable[[Table, DataFrame], object]
    ) -> dict:
        def apply_action(table: Table) -> object:
            return action(
                table,
                table.conform(
                    changes[table]() if callable(changes[table]) else changes[table]
                ),
            )

        return dict(zip(changes, map_concurrently(self.spark, apply_action, changes)))

    def _copy(self, table: Table, df: DataFrame) -> Folders:
        return self._index(table, self._write(table, df))

    def _write(self, table: Table, df: DataFrame) -> Folders:
        """Write `df` to a new, uncommitted folder. Unindexed tables are sorted by key within each file."""
        folder = uuid.uuid4().hex
        output_df = (
            df.sortWithinPartitions(*table.key)
            if table.key and not table.indexed
            else df
        )
        writer = output_df.write.options(
            maxRecordsPerFile=FILE_ROWS, **ZSTD_OPTIONS, **NO_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(f"{self.root}/{table.name}/{folder}")
        return {folder: []}

    def _index(self, table: Table, folders: Folders) -> Folders:
        for folder in folders if table.indexed else ():
            index_df = (
                Snapshot(self.spark, self.root)
                .scan(table, [folder])
                .selectExpr(table.key[0], _FILE_EXPR)
                .distinct()
            )
            writer = index_df.sortWithinPartitions(table.key[0]).write.options(
                **NO_SUCCESS_MARKER_OPTIONS
            )
            writer.parquet(f"{self.root}/{table.index.name}/{folder}")
        return folders

    def _stage(self, snapshot: Snapshot, table: Table, df: DataFrame) -> Folders:
        staged = self._write(
            table, enforce_row_checks(df, table) if table.required else df
        )
        df = snapshot.scan(table, staged)
        has_rows, _ = run_concurrently(
            self.spark,
            lambda: (
                count_unique(df, table) > 0
                if table.required and table.key
                else not df.isEmpty()
            ),
            lambda: self._index(table, staged),
        )
        return staged if has_rows else {}

    def _publish(
        self,
        snapshot: Snapshot,
        staged: Mapping[Table, Folders],
        is_unaffected: Callable[[Snapshot], bool],
    ) -> bool:
        """Rewrite affected files and commit the staged rows. Return False if a write since `snapshot` conflicts."""
        changes = {}

        def get_or_build_change(table: Table) -> _TableChange:
            if table in changes and all(
                snapshot.is_current(table, file) for file in changes[table].retired
            ):
                return changes[table]
            return self._make_room(snapshot, table, staged[table])

        if not any(staged.values()) and all(map(snapshot.holds, staged)):
            return True
        while True:
            previous, snapshot = snapshot, self.snapshot()
            concurrent_writes = self.written_between(previous, snapshot)
            if concurrent_writes.tables and not is_unaffected(concurrent_writes):
                return False
            changes = dict(
                zip(staged, map_concurrently(self.spark, get_or_build_change, staged))
            )
            if self._commit(snapshot, changes):
                return True

    def _make_room(
        self, snapshot: Snapshot, table: Table, staged: Folders
    ) -> _TableChange:
        if not (table.key and staged and snapshot.folders(table)):
            return _TableChange(staged)
        masks_df = snapshot.replaced_by(table, staged)
        rewritten = {}
        mask_counts = dict(masks_df.groupBy("_file").count().collect())
        batches = list(_batch_by_size(mask_counts, BROADCAST_MASKS))
        if len(batches) > 1:
            masks_df.persist()
        try:
            for files in batches:
                rewritten |= self._copy(table, snapshot.without(table, files, masks_df))
        finally:
            if masks_df.is_cached:
                masks_df.unpersist()
        return _TableChange(staged, rewritten, list(mask_counts))

    def _commit(
        self,
        base: Snapshot,
        changes: Mapping[Table, _TableChange],
        last_id: int | None = None,
    ) -> bool:
        """Try to commit the next version after `base`. Return False if another writer committed it first."""
        tables = {
            **base.tables,
            **{
                table.name: change.applied_to(base, table)
                for table, change in changes.items()
            },
        }
        if tables == base.tables and last_id is None:
            return True
        commit = {
            "writer": uuid.uuid4().hex,
            "tables": tables,
            "written": {
                table.name: change.written
                for table, change in changes.items()
                if change.written
            },
            "last_id": base.last_id if last_id is None else last_id,
        }
        draft_path = f"{self.root}/_drafts/{commit['writer']}"
        filesystem.write_json(self.spark, f"{draft_path}/commit.json", commit)
        # Renaming onto an existing folder either fails or moves the draft inside it, so the first writer wins.
        filesystem.rename(self.spark, draft_path, self._commit_path(base.version + 1))
        return self._read_commit(base.version + 1) == commit

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}"

    def _read_commit(self, version: int) -> dict:
        return filesystem.read_json(
            self.spark, f"{self._commit_path(version)}/commit.json"
        )


def _batch_by_size(sizes: Mapping[str, int], limit: int) -> Iterator[list[str]]:
    """Yield batches of names with a total size of at most `limit`. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for name, size in sorted(sizes.items()):
        if batch and batch_size + size > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(name)
        batch_size += size
    if batch:
        yield batch
