"""Scan the records, headers and details in the exchange, and reconcile its files with the launch queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from bookmill.functions.records import (
    detail_layout,
    first_line_length,
    has_header,
    header_bytes,
)
from bookmill.functions.text import client_token, valid_date
from bookmill.layouts import HEADER_LENGTH
from bookmill.operators.joins import skew_join
from bookmill.operators.parsing import entries_of, parse_headers
from bookmill.operators.pieces import original_length_sql, explode_records_with_offsets
from bookmill.schemas import ARRIVALS, BOOK_FILES, ENTRY_VALUE_COLUMNS
from bookmill.sources.books import Books
from bookmill.sources.folder import BookFolder
from bookmill.sources.tables import read_books, read_tables


def scan_records(books: Books) -> DataFrame:
    """Every record with its position and layout. Only its index tells a padded header from a detail."""
    header_layout = when(col("record_length") >= HEADER_LENGTH, "HEADER")
    layout = when(col("record_index") == 0, header_layout).otherwise(
        detail_layout("record_length")
    )
    return explode_records_with_offsets(books.pieces()).select(
        "input_file",
        "record_index",
        "byte_offset",
        "record_length",
        coalesce(layout, lit("UNKNOWN")).alias("layout"),
        "record_text",
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run `scan_records` on a folder of book files, identifying each file by its relative path."""
    return scan_records(BookFolder(spark, folder).open())


def book_headers(books: Books) -> DataFrame:
    """Return the header columns of each book whose first record is long enough to be a header."""
    raw_headers = (
        books.beginnings()
        .filter(has_header("content"))
        .withColumn("header", header_bytes("content"))
    )
    parsed_headers = parse_headers(raw_headers).withColumn(
        "held", first_line_length("content")
    )
    return parsed_headers.select(
        "input_file",
        expr(original_length_sql(parsed_headers, "held")).alias("header_length"),
        "msg_id_raw",
        "msg_id",
        "created_ts",
        "layout_version",
        "tx_count",
        "initg_pty",
        "business_date",
        valid_date("business_date").alias("business_day"),
    )


def book_details(books: Books) -> DataFrame:
    """Return the layout and entry columns of every parseable detail record."""
    return entries_of(books.pieces()).select(
        "input_file",
        "sequence",
        detail_layout("record_length").alias("layout"),
        *ENTRY_VALUE_COLUMNS
    )


def reconcile_queue(launches: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile launches with exchange files, returning one row per path found on either side."""
    file_launches = launches.filter("input_file IS NOT NULL").select(
        "input_file",
        "launch_id",
        "arrival_id",
        "requested_at",
        client_token("original_name").alias("token"),
    )
    count_columns = [
        "launches",
        "arrival_count",
        "unnamed_launches",
        "foreign_launches",
    ]
    launch_stats = (
        skew_join(
            file_launches.distinct(),
            files.select("input_file", "client_dir"),
            "input_file",
        )
        .groupBy("input_file")
        .agg(
            expr("count(*) AS launches"),
            expr("count(DISTINCT arrival_id) AS arrival_count"),
            expr("min(requested_at) AS first_requested_at"),
            expr("count_if(token IS NULL) AS unnamed_launches"),
            expr("count_if(token != client_dir) AS foreign_launches"),
        )
    )
    state_sql = """CASE
        WHEN size_bytes IS NULL THEN 'MISSING'
        WHEN launches = 0 THEN 'NEVER_LAUNCHED'
        WHEN arrival_count > 1 THEN 'SHARED'
        ELSE 'SINGLE'
    END AS state"""
    return (
        files.selectExpr(
            "input_file", "client_dir", "bigint(octet_length(content)) AS size_bytes"
        )
        .join(launch_stats, "input_file", "full")
        .fillna(0, count_columns)
        .selectExpr(
            "input_file",
            state_sql,
            "client_dir",
            "size_bytes",
            "launches",
            "arrival_count",
            "first_requested_at",
            "unnamed_launches",
            "foreign_launches",
        )
    )


def book_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every book byte for byte into indexed records, inferring each layout from position and length."""
    return scan_records(read_books(spark, data_dir))


def header_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every book's header, even if the book is otherwise invalid. Unparseable numbers and dates are null."""
    return book_headers(read_books(spark, data_dir))


def detail_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every parseable detail record into typed columns, with exact amounts and a content hash."""
    return book_details(read_books(spark, data_dir))


def arrival_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are missing, never launched, shared by multiple arrivals or named for a different client."""
    return reconcile_queue(*read_tables(spark, data_dir, ARRIVALS, BOOK_FILES))
