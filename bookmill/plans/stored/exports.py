"""Export stored tables for downstream consumers. Each report is computed from the exported files."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, when

from bookmill import filesystem
from bookmill.functions.identity import entry_line
from bookmill.functions.text import folder_name, valid_date
from bookmill.operators.parsing import entries_of
from bookmill.operators.texts import digest_lines
from bookmill.operators.validation import IS_ACCEPTED, apply_rules
from bookmill.plans.stored.entries import with_header_columns
from bookmill.schemas import ENTRY_VALUE_COLUMNS, TX_ENTRY, TX_HEADER
from bookmill.scratch import materialize, new_scratch_path, write_and_read
from bookmill.session import batched_listing
from bookmill.sinks.books import extract_book_name, write_books
from bookmill.sinks.partitions import publish_partitions
from bookmill.sources.books import Books
from bookmill.sources.folder import BookFolder
from bookmill.sources.tables import read_table, read_tables

_EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _get_book_names(headers_df: DataFrame) -> DataFrame:
    return headers_df.select("arrival_id", folder_name("arrival_id").alias("book"))


def export_books(
    headers_df: DataFrame, entries_df: DataFrame, target: BookFolder
) -> DataFrame:
    """Write one book per header to a new folder and return each file's record count, size and checksum."""
    files_df = write_books(headers_df, entries_df, target).join(
        _get_book_names(headers_df), "book"
    )
    return files_df.selectExpr(
        "arrival_id", "records", "size_bytes", "sha256 AS file_sha256"
    )


def validate_round_trip(
    headers_df: DataFrame, entries_df: DataFrame, books: Books
) -> DataFrame:
    """Validate and parse exported books as the ingest job would, and count the entries that match the stored ones."""
    profiles_df = books.profiles().select(
        "*", extract_book_name("input_file"), expr("string(NULL) AS original_name")
    )
    validated_df = apply_rules(profiles_df).join(_get_book_names(headers_df), "book")
    verdicts_df = materialize(
        validated_df.select("input_file", "arrival_id", "status", "fault", "details")
    )
    reloaded_df = entries_of(
        books.pieces_for(
            verdicts_df.filter(IS_ACCEPTED).select("input_file", "arrival_id")
        )
    )
    columns = (*TX_ENTRY.key, struct(*ENTRY_VALUE_COLUMNS).alias("entry"))
    match_counts_df = (
        reloaded_df.select(*columns)
        .join(entries_df.select(*columns), [*TX_ENTRY.key, "entry"])
        .groupBy("arrival_id")
        .count()
    )
    return verdicts_df.join(match_counts_df, "arrival_id", "left").selectExpr(
        "arrival_id",
        "status",
        "fault",
        "details AS exported",
        "ifnull(count, 0) AS intact",
    )


def export_listings(entries_df: DataFrame, folder: str) -> DataFrame:
    """Write all entry lines sorted by arrival and sequence, and summarize each arrival's listing.

    The output is range-partitioned on the sort key, so a large arrival can span several files.
    """
    lines_df = entries_df.select(*TX_ENTRY.key, entry_line().alias("line")).filter(
        "line IS NOT NULL"
    )
    exported_df = write_and_read(lines_df.orderBy(*TX_ENTRY.key), folder)
    summary_df = exported_df.groupBy("arrival_id").agg(
        expr("count(*) AS exported"),
        expr("min_by(line, sequence) AS first_line"),
        expr("max_by(line, sequence) AS last_line"),
    )
    checksums_df = digest_lines(
        exported_df.withColumnRenamed("sequence", "position"), "arrival_id"
    )
    return (
        entries_df.groupBy("arrival_id")
        .count()
        .join(summary_df, "arrival_id", "left")
        .join(checksums_df, "arrival_id", "left")
        .fillna({"exported": 0, "sha256": _EMPTY_SHA256})
        .selectExpr(
            "arrival_id",
            "exported",
            "count - exported AS null_lines",
            "first_line",
            "last_line",
            "sha256 AS listing_sha256",
        )
    )


def publish_entries(
    headers_df: DataFrame, entries_df: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the affected `date_key` partitions with entries and their header columns, and return the full table."""
    date_key = (
        when(isnull("business_date"), "NO_HEADER")
        .when(valid_date("business_date").isNull(), "INVALID")
        .otherwise(col("business_date"))
    )
    joined_df = with_header_columns(
        entries_df,
        headers_df,
        "msg_id",
        "initg_pty",
        "layout_version",
        "business_date",
        how="left",
    )
    output_df = joined_df.withColumn("date_key", date_key)
    publish_partitions(output_df, folder, "date_key")
    with batched_listing(output_df.sparkSession):
        return output_df.sparkSession.read.schema(output_df.schema).parquet(
            filesystem.escape_glob(folder)
        )


def book_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each stored arrival as a fixed-width book file and report its checksum."""
    target = BookFolder(spark, folder or new_scratch_path(spark, "books"))
    return export_books(*read_tables(spark, data_dir, TX_HEADER, TX_ENTRY), target)


def export_reload_check(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the stored arrivals and reload the files to check which arrivals can be restored from the export."""
    headers_df, entries_df = read_tables(spark, data_dir, TX_HEADER, TX_ENTRY)
    target = BookFolder(spark, folder or new_scratch_path(spark, "books"))
    write_books(headers_df, entries_df, target)
    return validate_round_trip(headers_df, entries_df, target.open())


def ordered_entry_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each arrival's ordered sequences, references and hashes, with a checksum for comparing two loads."""
    return export_listings(
        read_table(spark, data_dir, TX_ENTRY),
        folder or new_scratch_path(spark, "listings"),
    )


def publish_by_business_date(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the stored entries partitioned by business date, and return control totals per date and currency."""
    tables = read_tables(spark, data_dir, TX_HEADER, TX_ENTRY)
    return (
        publish_entries(*tables, folder or new_scratch_path(spark, "published"))
        .groupBy("date_key", "currency")
        .agg(
            expr("count(*) AS entries"),
            expr("count(DISTINCT arrival_id) AS arrival_count"),
            expr("count(DISTINCT initg_pty) AS client_count"),
            expr("sum(amount) AS total_amount"),
        )
    )
