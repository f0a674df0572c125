"""Book collections, and a table-backed source with one book per row."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bookmill import filesystem
from bookmill.operators.joins import skew_join
from bookmill.operators.pieces import (
    BOOK_PROFILE_AGGREGATES,
    ranges_to_pieces,
    split_pieces,
    merge_profiles,
    omitted_column,
    profile_pieces,
    share_profiles,
    files_to_ranges,
)
from bookmill.operators.wanted import KeyFilter, in_list_sql

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Books:
    """A collection of books, keyed by `input_file`.

    Attributes:
        files: books that fit in a single row, with their `content`.
        split: larger books, as record-aligned ranges with `first_index`, `first_offset` and `content`, plus
            `omitted` if an oversized record was truncated.
        concentrated: whether the scan has so few partitions that one large book would cause a straggler task.
        unreadable: names of the books that exist but could not be read.
        changed: rechecks the source and returns the names of the books that changed since they were read.
    """

    files: DataFrame
    split: DataFrame | None = None
    concentrated: bool = False
    unreadable: DataFrame | None = None
    changed: Callable[[], DataFrame] | None = None

    def names(self) -> DataFrame:
        return self.beginnings().select("input_file")

    def beginnings(self) -> DataFrame:
        """Return one row per readable book, with at least its first record in `content`, less any `omitted` bytes."""
        ranges_df = self.ranges()
        return ranges_df.filter("first_index = 0").select(
            "input_file", "content", *omitted_column(ranges_df)
        )

    def ranges(self) -> DataFrame:
        """Return all books as ranges, with the same columns as `split`."""
        return self.each_way(lambda df: df)

    def each_way(
        self, transform: Transform, split_transform: Transform | None = None
    ) -> DataFrame:
        """Apply `transform` to single-range and split books, then union. `split_transform` overrides it for the latter."""
        ranges_df = files_to_ranges(self.files.select("input_file", "content"))
        if self.split is not None and omitted_column(self.split):
            ranges_df = ranges_df.selectExpr("*", "0L AS omitted")
        result_df = transform(ranges_df)
        return (
            result_df
            if self.split is None
            else result_df.unionByName((split_transform or transform)(self.split))
        )

    def with_profiler(
        self, job: Callable[[DataFrame, Transform], DataFrame]
    ) -> DataFrame:
        """Run `job` on unsplit pieces, passing it a transform that adds the book-level profile to each piece."""
        return self.each_way(
            lambda df: job(ranges_to_pieces(df), profile_pieces),
            lambda df: job(ranges_to_pieces(df), share_profiles),
        )

    def profiles(self) -> DataFrame:
        """Return one profile row per book for validation, including empty and unreadable books."""
        readable_df = self.each_way(
            lambda df: profile_pieces(ranges_to_pieces(df)).select(
                "input_file", *BOOK_PROFILE_AGGREGATES
            ),
            lambda df: merge_profiles(profile_pieces(ranges_to_pieces(df))),
        )
        return self.with_unreadable(readable_df)

    def with_unreadable(self, profiles_df: DataFrame) -> DataFrame:
        """Add a row per unreadable book, with all columns null except `input_file` and `unreadable`."""
        if self.unreadable is None:
            return profiles_df
        return profiles_df.unionByName(
            self.unreadable.withColumn("unreadable", lit(True)),
            allowMissingColumns=True,
        )

    def pieces(self) -> DataFrame:
        """Return all records in pieces of bounded size."""
        return self.spread(split_pieces(ranges_to_pieces(self.ranges())), "input_file")

    def pieces_for(self, requests_df: DataFrame) -> DataFrame:
        """Join each row of `requests_df` to its book's pieces on `input_file`. Unmatched books are not decoded."""
        matched_df = skew_join(self.ranges(), requests_df, "input_file", "inner")
        return self.spread(
            split_pieces(ranges_to_pieces(matched_df)), *requests_df.columns
        )

    def spread(self, pieces_df: DataFrame, *key_cols: str) -> DataFrame:
        """Repartition pieces across all cores if the scan has few partitions. Otherwise skip the shuffle."""
        num_partitions = pieces_df.sparkSession.sparkContext.defaultParallelism
        return (
            pieces_df.repartition(num_partitions, *key_cols, "first_index")
            if self.concentrated
            else pieces_df
        )


def has_few_tasks(df: DataFrame) -> bool:
    return (
        df.rdd.getNumPartitions() <= 2 * df.sparkSession.sparkContext.defaultParallelism
    )


class Exchange(Protocol):
    """The landing zone where clients deliver their books."""

    def open(
        self, key_filter: KeyFilter | None = None, scratch_dir: str | None = None
    ) -> Books:
        """Return all current books or, given `key_filter`, at least those whose `input_file` matches.

        Any intermediate tables are written to `scratch_dir`.
        """


@dataclass(frozen=True)
class BookTable:
    """Books stored as rows of `input_file` and `content`. `read` is called for each batch to pick up new rows."""

    read: Callable[[], DataFrame]

    def open(
        self, key_filter: KeyFilter | None = None, scratch_dir: str | None = None
    ) -> Books:
        files_df = (
            _prune_book_files(self.read(), key_filter) if key_filter else self.read()
        )
        if key_filter and key_filter.are_few:
            return Books(key_filter.narrow(files_df, "input_file"), concentrated=True)
        return Books(
            key_filter.narrow(files_df, "input_file") if key_filter else files_df,
            concentrated=has_few_tasks(files_df),
        )


def _prune_book_files(books_df: DataFrame, key_filter: KeyFilter) -> DataFrame:
    """Prune the scan to files containing a matching book. The lookup uses only names, to avoid reading content."""
    if filesystem.count_listed_files(books_df) < 2:
        return books_df
    try:
        locations_df = books_df.select("input_file", "_metadata.file_path")
    except AnalysisException:
        return books_df
    matching_files = (
        key_filter.select(locations_df, "input_file")
        .select("file_path")
        .distinct()
        .collect()
    )
    return books_df.filter(
        in_list_sql("_metadata.file_path", (row.file_path for row in matching_files))
    )
