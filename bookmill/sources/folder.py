"""A folder-backed source with one book per file."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookmill.operators.joins import skew_join
from bookmill.operators.ordered import OrderedGroups, running_sum
from bookmill.operators.wanted import KeyFilter
from bookmill.scratch import materialize
from bookmill.sources.books import Books, has_few_tasks
from bookmill.sources.files import MAX_RECORD_BYTES, find_files, list_files, read_ranges

_TASK_BYTES = 128 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 64 * 1024


@dataclass(frozen=True)
class BookFolder:
    """Books stored as files of any name and size, at any depth under `root`, identified by relative path.

    A batch opens only its own files, regardless of their number. Each file is read once, as raw bytes, into an
    intermediate table, so the data stored is the data that was validated. An unreadable file does not affect others.

    Attributes:
        range_bytes: number of bytes a task reads from a file at a time. Does not affect results.
        max_record_bytes: a record that extends this far past its range is validated from its length and prefix. Does
            not affect verdicts, counts or lengths, but reports that quote such a record show only the prefix.
    """

    spark: SparkSession
    root: str
    range_bytes: int = 4 * 1024 * 1024
    max_record_bytes: int = MAX_RECORD_BYTES

    def open(
        self, key_filter: KeyFilter | None = None, scratch_dir: str | None = None
    ) -> Books:
        if key_filter:
            files_df = materialize(
                find_files(key_filter.rows.select("input_file"), self.root), scratch_dir
            )
        else:
            files_df = list_files(self.spark, self.root, scratch_dir)
        ranges_df = files_df.selectExpr(
            "*",
            f"explode(sequence(0L, greatest(size - 1, 0L), {self.range_bytes}L)) AS start",
        ).selectExpr("*", f"least(start + {self.range_bytes}, size) AS end")
        range_count, cost_bytes, has_split_files = ranges_df.selectExpr(
            "count(*)",
            f"ifnull(sum(end - start + {_FILE_OPEN_COST_BYTES}), 0)",
            "bool_or(start > 0)",
        ).first()
        num_partitions = max(
            math.ceil(cost_bytes / _TASK_BYTES),
            min(range_count, self.spark.sparkContext.defaultParallelism),
            1,
        )
        repartitioned_df = ranges_df.repartition(num_partitions, "input_file", "start")
        content_df = materialize(
            read_ranges(repartitioned_df, self.root, self.max_record_bytes), scratch_dir
        )

        unreadable_df = (
            content_df.filter("records IS NULL").select("input_file").distinct()
        )
        return Books(
            files=content_df.filter(
                f"size <= {self.range_bytes} AND records IS NOT NULL"
            ).select("input_file", "content"),
            split=(
                self._numbered(content_df, unreadable_df, scratch_dir)
                if has_split_files
                else None
            ),
            concentrated=has_few_tasks(content_df),
            unreadable=unreadable_df,
            changed=partial(self._changed, files_df),
        )

    def _numbered(
        self, content_df: DataFrame, unreadable_df: DataFrame, scratch_dir: str | None
    ) -> DataFrame:
        """Return the ranges of large files, each with its first record's index. Sorts only counts, not content."""
        range_key = ["input_file", "first_offset"]
        large_files_df = content_df.filter(f"size > {self.range_bytes}")
        counts_df = skew_join(
            large_files_df.select(*range_key, "records"),
            unreadable_df,
            "input_file",
            "left_anti",
        )
        running_counts_df = OrderedGroups(["input_file"], ["first_offset"]).annotate(
            counts_df, end=running_sum("records")
        )
        first_indexes_df = materialize(
            running_counts_df.selectExpr(*range_key, "end - records AS first_index"),
            scratch_dir,
        )
        omitted_cols = (
            []
            if large_files_df.filter("omitted > 0").select("omitted").isEmpty()
            else ["omitted"]
        )
        return large_files_df.join(first_indexes_df, range_key).select(
            "input_file", "first_index", "first_offset", "content", *omitted_cols
        )

    def _changed(self, files_df: DataFrame) -> DataFrame:
        return files_df.subtract(
            find_files(files_df.select("input_file"), self.root)
        ).select("input_file")
