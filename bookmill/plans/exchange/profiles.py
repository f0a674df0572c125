"""Data profiling for books: record lengths, layout usage and field value statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, when

from bookmill.functions.records import detail_layout, ends_with_newline, has_header
from bookmill.functions.text import blank_to_null, strip
from bookmill.layouts import DETAIL_LENGTHS, HEADER_LENGTH
from bookmill.operators.joins import skew_join
from bookmill.operators.parsing import parse_headers
from bookmill.operators.pieces import (
    BOOK_PROFILE_AGGREGATES,
    ranges_to_pieces,
    original_length_sql,
    merge_profiles,
    profile_pieces,
    explode_records,
    files_to_pieces,
)
from bookmill.schemas import BOOK_FILES, RECORD_LAYOUTS
from bookmill.sources.books import Books
from bookmill.sources.tables import read_books, read_table

_ANY_HEADER = -1
_LAYOUT_COLUMN_LENGTHS = {
    f"{layout.lower()}_details": length for layout, length in DETAIL_LENGTHS.items()
}
# Metrics computed in addition to the base profile, and the aggregates that merge them across a book's ranges.
_PROFILE_AGGREGATES = {
    **{
        name: f"sum({name})"
        for name in ("size_bytes", *_LAYOUT_COLUMN_LENGTHS, "unknown_details")
    },
    "first_uneven_sequence": "min(first_uneven_sequence)",
    "ends_with_newline": "max_by(ends_with_newline, first_index)",
}


def compute_book_metrics(books: Books) -> DataFrame:
    """Return each readable book's profile, size and detail counts by layout. Only split books require a shuffle."""

    def compute_range_metrics(ranges: DataFrame) -> DataFrame:
        ranges_with_size = ranges.select(
            "*",
            expr(
                f"bigint({original_length_sql(ranges, 'octet_length(content)')}) AS size_bytes"
            ),
            ends_with_newline("content").alias("ends_with_newline"),
        )
        layout_count_exprs = (
            f"details - size(array_remove(lengths, {length})) AS {name}"
            for name, length in _LAYOUT_COLUMN_LENGTHS.items()
        )
        first_mismatch_sql = "array_position(lengths, get(array_distinct(lengths), 1))"
        return (
            profile_pieces(ranges_to_pieces(ranges_with_size))
            .selectExpr(
                "*",
                *layout_count_exprs,
                f"int(greatest(first_index - 1, 0) + {first_mismatch_sql}) AS first_uneven_sequence",
            )
            .selectExpr(
                "*",
                f"details - {' - '.join(_LAYOUT_COLUMN_LENGTHS)} AS unknown_details",
            )
        )

    def merge_range_metrics(ranges: DataFrame) -> DataFrame:
        """Aggregate range metrics per book. The first length mismatch may be inside a range or at the start of one."""
        previous_length = lag("first_length").over(
            Window.partitionBy("input_file").orderBy("first_index")
        )
        boundary_mismatch_index = when(
            col("first_length") != previous_length, expr("int(first_index)")
        )
        range_metrics = compute_range_metrics(ranges).withColumn(
            "first_uneven_sequence",
            coalesce(boundary_mismatch_index, "first_uneven_sequence"),
        )
        return merge_profiles(range_metrics, **_PROFILE_AGGREGATES)

    return books.each_way(
        lambda ranges: compute_range_metrics(ranges).select(
            "input_file", *BOOK_PROFILE_AGGREGATES, *_PROFILE_AGGREGATES
        ),
        merge_range_metrics,
    )


def length_profile(books: Books) -> DataFrame:
    """Return the record counts and record length statistics of every book."""
    return compute_book_metrics(books).select(
        "input_file",
        "size_bytes",
        "header_length",
        "details",
        *_LAYOUT_COLUMN_LENGTHS,
        "unknown_details",
        "min_length",
        "max_length",
        "first_uneven_sequence",
        "ends_with_newline",
    )


def count_books_by_layout(files: DataFrame) -> DataFrame:
    """Count books by client, declared version and actual detail layout."""
    actual_layout = (
        when(expr("details = 0"), "NONE")
        .when(expr("first_unknown_length IS NOT NULL"), "UNKNOWN")
        .when(expr("min_length != max_length"), "MIXED")
        .otherwise(detail_layout("min_length"))
    )
    layout_usage = (
        parse_headers(
            profile_pieces(files_to_pieces(files.filter(has_header("content"))))
        )
        .groupBy(
            "client_dir",
            col("layout_version").alias("declared_version"),
            actual_layout.alias("detail_layout"),
        )
        .agg(
            expr("count(*) AS books"),
            expr("sum(details) AS details"),
            expr(f"count_if(header_length > {HEADER_LENGTH}) AS padded_headers"),
            expr("min(landed_at) AS first_landed_at"),
            expr("max(landed_at) AS last_landed_at"),
            expr("max(struct(landed_at, input_file)) AS last_book"),
        )
    )
    # The version field is two characters wide, so each window partition has at most a few hundred rows.
    latest_book = F.max("last_book").over(Window.partitionBy("client_dir"))
    return layout_usage.withColumn("is_latest", col("last_book") == latest_book).drop(
        "last_book"
    )


def profile_fields(registry: DataFrame, books: Books) -> DataFrame:
    """Slice all records using only the offsets in `registry`, and summarise each field's stripped values."""
    fields = registry.filter("layout = 'HEADER' OR record_length >= 0").selectExpr(
        "layout",
        "field_name",
        f"if(layout = 'HEADER', {_ANY_HEADER}, record_length) AS applies_to",
        "record_length AS least_length",
        "greatest(start_pos, 0) AS start_pos",
        "greatest(end_pos, 0) AS end_pos",
    )
    records = explode_records(books.pieces()).selectExpr(
        f"if(record_index = 0, {_ANY_HEADER}, record_length) AS applies_to",
        "record_length",
        "record_text",
    )
    field_value = expr(
        "if(start_pos < end_pos, substring(record_text, start_pos + 1, end_pos - start_pos), '')"
    )
    field_stats = (
        skew_join(records, fields, "applies_to", "inner")
        .filter("record_length >= least_length")
        .groupBy("layout", "field_name", strip(field_value).alias("value"))
        .count()
        .withColumn("value", blank_to_null("value"))
        .groupBy("layout", "field_name")
        .agg(
            expr("sum(count) AS records"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS blank_values"),
            expr("count(value) AS distinct_values"),
            expr("max(length(value)) AS max_length"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )
    return (
        registry.select("layout", "field_name")
        .join(field_stats, ["layout", "field_name"], "left")
        .fillna(0, ["records", "blank_values", "distinct_values"])
    )


def book_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each book's record count and lengths to detect ragged, mixed-layout, empty and truncated files."""
    return length_profile(read_books(spark, data_dir))


def layout_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which layouts each client declares and actually sends, and since when, to help plan deprecations."""
    return count_books_by_layout(read_table(spark, data_dir, BOOK_FILES))


def registry_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in the layout registry table, to test a new or corrected layout against real files."""
    return profile_fields(
        read_table(spark, data_dir, RECORD_LAYOUTS), read_books(spark, data_dir)
    )
