"""Duplicate detection for books in the exchange, before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from bookmill.functions.records import drop_header, split_lines
from bookmill.operators.joins import skew_join
from bookmill.operators.ordered import OrderedGroups, first, row_position
from bookmill.operators.parsing import entries_of
from bookmill.operators.validation import IS_ACCEPTED, validate_launches
from bookmill.schemas import ARRIVALS, BOOK_FILES, TOTAL_TYPE, TX_ENTRY
from bookmill.scratch import materialize
from bookmill.settings import DEFAULT_SETTINGS, Settings
from bookmill.sources.books import Books
from bookmill.sources.tables import read_books, read_table


def find_duplicates_in_accepted_books(
    launches: DataFrame, books: Books, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate payments within each accepted launch's book. Each book is parsed once for all its launches."""
    validated = validate_launches(launches, books.profiles(), settings)
    accepted = materialize(
        validated.filter(IS_ACCEPTED).select("launch_id", "arrival_id", "input_file")
    )
    # Currency and amount are part of the hash, so grouping by them does not change the groups.
    duplicates = (
        entries_of(books.pieces_for(accepted.select("input_file").distinct()), settings)
        .groupBy("input_file", "content_hash", "currency", "amount")
        .agg(
            expr("count(*) AS copies"),
            expr("min(sequence) AS first_sequence"),
            expr("max(sequence) AS last_sequence"),
            expr("count(DISTINCT e2e) AS distinct_refs"),
        )
        .filter("copies > 1")
    )
    return skew_join(duplicates, accepted, "input_file", "inner").selectExpr(
        "launch_id",
        "content_hash",
        "arrival_id",
        "copies",
        "first_sequence",
        "last_sequence",
        "distinct_refs",
        "currency",
        f"cast(amount * int(copies - 1) AS {TOTAL_TYPE}) AS excess_amount",
    )


def count_stored_details(books: Books, entries: DataFrame) -> DataFrame:
    """Count each book's detail records that match stored entries on content hash, and on both hash and e2e."""
    stored_payments = (
        entries.filter("content_hash != ''")
        .groupBy("content_hash", "e2e")
        .agg(expr("min(created_at) AS payment_stored_at"))
    )
    stored_hashes = stored_payments.groupBy("content_hash").agg(
        expr("min(payment_stored_at) AS content_stored_at")
    )
    details = entries_of(books.pieces()).select("input_file", "content_hash", "e2e")
    # Most details are new. Blank their keys so they aggregate to one row per book before the second join.
    masked_keys = (
        expr(f"nvl2(content_stored_at, {name}, '') AS {name}")
        for name in ("content_hash", "e2e")
    )
    by_content = skew_join(details, stored_hashes, "content_hash").groupBy(
        "input_file", "content_stored_at", *masked_keys
    )
    match_counts = (
        skew_join(by_content.count(), stored_payments, ["content_hash", "e2e"])
        .groupBy("input_file")
        .agg(
            expr("sum(count) AS details"),
            expr(
                "sum(count) FILTER (WHERE content_stored_at IS NOT NULL) AS known_content"
            ),
            expr(
                "sum(count) FILTER (WHERE payment_stored_at IS NOT NULL) AS known_payments"
            ),
            expr("min(content_stored_at) AS first_stored_at"),
        )
    )
    return (
        books.names()
        .join(match_counts, "input_file", "left")
        .fillna(0, ["details", "known_content", "known_payments"])
        .selectExpr("*", "details > 0 AND details = known_payments AS full_replay")
    )


def find_duplicate_bodies(files: DataFrame) -> DataFrame:
    """Find books whose detail records are byte-identical to an earlier book's. Only digests are shuffled."""
    digests = materialize(
        files.withColumn("body", drop_header(split_lines("content"))).selectExpr(
            "input_file",
            "landed_at",
            "bigint(size(body)) AS details",
            r"sha2(array_join(body, '\n'), 256) AS body_digest",
            "sha2(content, 256) AS file_digest",
        )
    ).filter("details > 0")
    return (
        OrderedGroups.sized_for(digests, ["body_digest"], ["landed_at", "input_file"])
        .annotate(
            digests,
            original=first(struct("input_file", "file_digest")),
            copy_no=row_position(),
        )
        .filter("copy_no > 1")
        .selectExpr(
            "input_file",
            "original.input_file AS first_file",
            "int(copy_no) AS copy_no",
            "details",
            "file_digest = original.file_digest AS same_bytes",
        )
    )


def accepted_book_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, parse and hash each launched book, then total the amount at risk from its duplicate payments."""
    return find_duplicates_in_accepted_books(
        read_table(spark, data_dir, ARRIVALS), read_books(spark, data_dir)
    )


def incoming_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each book in the exchange is already stored, to detect replays of earlier books."""
    return count_stored_details(
        read_books(spark, data_dir), read_table(spark, data_dir, TX_ENTRY)
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with the same detail records as an earlier file, even if the header or file name changed."""
    return find_duplicate_bodies(read_table(spark, data_dir, BOOK_FILES))
