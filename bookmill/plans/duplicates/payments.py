"""Duplicate payment detection for stored entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bookmill.operators.joins import skew_join
from bookmill.operators.ordered import OrderedGroups, first, row_position
from bookmill.plans.stored.entries import with_header_columns
from bookmill.schemas import TX_ENTRY, TX_HEADER
from bookmill.sources.tables import read_table, read_tables


def find_duplicates_within_arrivals(entries: DataFrame) -> DataFrame:
    """Return entries with the same content hash as an earlier entry in their arrival, with their copy number."""
    hashed = entries.filter("content_hash IS NOT NULL").select(
        *TX_ENTRY.key, "content_hash"
    )
    # Size from the unfiltered table, which can be counted without reading any columns.
    return (
        OrderedGroups.sized_for(entries, ["arrival_id", "content_hash"], ["sequence"])
        .annotate(hashed, first_sequence=first("sequence"), copy_no=row_position())
        .filter("copy_no > 1")
        .withColumn("copy_no", expr("int(copy_no)"))
    )


def find_duplicates_across_arrivals(
    entries: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return entries that duplicate a payment in an earlier book for the same client and business date."""
    payment_key = ["initg_pty", "business_date", "content_hash"]
    payments = with_header_columns(
        entries.filter("content_hash IS NOT NULL"),
        headers,
        "initg_pty",
        "business_date",
        "created_at AS sent_at",
    )
    originals = (
        payments.groupBy(*payment_key)
        .agg(
            expr("min(struct(sent_at, arrival_id, sequence, e2e)) AS original"),
            expr("min(arrival_id) != max(arrival_id) AS resent"),
        )
        .filter("resent")
    )
    return (
        skew_join(payments, originals, payment_key, "inner")
        .filter("arrival_id != original.arrival_id")
        .selectExpr(
            *TX_ENTRY.key,
            "original.arrival_id AS first_arrival",
            "original.sequence AS first_sequence",
            "e2e = original.e2e AS same_reference",
            "currency",
            "amount",
        )
    )


def find_reused_references(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Find e2e references reused by a client, classified as REPEAT (same payment) or CLASH (different payments)."""
    return (
        with_header_columns(
            entries.filter("e2e != ''"), headers, "initg_pty", "created_at AS sent_at"
        )
        .groupBy("initg_pty", "e2e")
        .agg(
            expr("count(*) AS uses"),
            expr("count(DISTINCT arrival_id) AS arrival_count"),
            expr("count(DISTINCT content_hash) AS distinct_hashes"),
            expr("min(struct(sent_at, arrival_id, sequence)) AS first_use"),
        )
        .filter("uses > 1")
        .selectExpr(
            "* EXCEPT (first_use)",
            "if(distinct_hashes > 1, 'CLASH', 'REPEAT') AS kind",
            "first_use.arrival_id AS first_arrival",
            "first_use.sequence AS first_sequence",
        )
    )


def in_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag entries that duplicate an earlier payment in the same arrival, even under a new reference."""
    return find_duplicates_within_arrivals(read_table(spark, data_dir, TX_ENTRY))


def cross_book_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that a client resubmitted in another book for the same business date."""
    return find_duplicates_across_arrivals(
        *read_tables(spark, data_dir, TX_ENTRY, TX_HEADER)
    )


def reused_payment_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment references that a client used more than once, distinguishing duplicates from collisions."""
    return find_reused_references(*read_tables(spark, data_dir, TX_ENTRY, TX_HEADER))
