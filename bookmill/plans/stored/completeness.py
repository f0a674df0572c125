"""Completeness checks on stored entries: header count reconciliation, sequence gaps and mandate coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bookmill.operators.distinct import count_in_blocks
from bookmill.operators.ordered import OrderedGroups, lag_value
from bookmill.plans.stored.entries import IS_DECLARED, with_header_columns
from bookmill.schemas import TX_ENTRY, TX_HEADER
from bookmill.sources.tables import read_tables

_VERSION_WITH_MANDATES = 3


def reconcile_counts(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per arrival in either table, with its counts of missing sequences and surplus entries."""
    flagged = with_header_columns(entries, headers, "tx_count", how="left").selectExpr(
        "*", f"{IS_DECLARED} AS declared"
    )
    entry_counts = (
        count_in_blocks(flagged, ["arrival_id", "declared"], "sequence")
        .groupBy("arrival_id")
        .agg(
            expr("sum(rows) AS entries"),
            expr("sum(numbers) AS distinct_sequences"),
            expr("max(greatest) AS max_sequence"),
            expr("sum(numbers) FILTER (WHERE declared) AS filled"),
            expr("sum(rows) FILTER (WHERE NOT declared) AS undeclared"),
        )
    )
    state_sql = """CASE
        WHEN tx_count IS NULL THEN 'NO_HEADER'
        WHEN missing > 0 THEN 'INCOMPLETE'
        WHEN surplus > 0 THEN 'SURPLUS'
        ELSE 'COMPLETE'
    END AS state"""
    return (
        headers.select("arrival_id", "tx_count")
        .join(entry_counts, "arrival_id", "full")
        .fillna(0, ["entries", "distinct_sequences", "filled", "undeclared"])
        .selectExpr(
            "arrival_id",
            "tx_count",
            "entries",
            "distinct_sequences",
            "max_sequence",
            "if(tx_count < 0, 0, tx_count - filled) AS missing",
            "nvl2(tx_count, undeclared, NULL) AS surplus",
        )
        .selectExpr("*", state_sql)
    )


def find_missing_ranges(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Find gaps in the declared sequences by comparing adjacent entries, without enumerating the missing values."""
    present = entries.filter("sequence >= 1").selectExpr(
        "arrival_id", "bigint(sequence) AS sequence"
    )
    # Add a sentinel at tx_count + 1, so that a trailing gap is detected like any other.
    with_sentinels = present.union(
        headers.filter("tx_count >= 1").selectExpr("arrival_id", "tx_count + 1L")
    )
    gaps = (
        OrderedGroups.sized_for(with_sentinels, ["arrival_id"], ["sequence"])
        .annotate(with_sentinels, before=lag_value("sequence"))
        .selectExpr(
            "arrival_id",
            "ifnull(before, 0) + 1 AS first_missing",
            "sequence - 1 AS last_missing",
        )
        .filter("first_missing <= last_missing")
    )
    return (
        with_header_columns(gaps, headers, "tx_count", "initg_pty")
        .filter("last_missing <= tx_count")
        .selectExpr(
            "arrival_id",
            "int(first_missing) AS first_missing",
            "int(last_missing) AS last_missing",
            "last_missing - first_missing + 1 AS missing",
            "initg_pty",
        )
    )


def count_mandates(entries: DataFrame, headers: DataFrame) -> DataFrame:
    mandate_counts = entries.groupBy("arrival_id").agg(
        expr("count(*) AS entries"),
        expr("count(mandate_ref) AS with_mandate"),
        expr("count(DISTINCT mandate_ref) AS distinct_mandates"),
    )
    return mandate_counts.join(
        headers.select("arrival_id", "layout_version"), "arrival_id", "left"
    ).selectExpr(
        "arrival_id",
        "layout_version",
        "entries",
        "with_mandate",
        "entries - with_mandate AS without_mandate",
        "distinct_mandates",
        "with_mandate / entries AS coverage",
        f"with_mandate > 0 AND ifnull(layout_version != {_VERSION_WITH_MANDATES}, false) AS unexpected",
    )


def entry_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each arrival's stored entries and sequences with the count that its header declares."""
    return reconcile_counts(*read_tables(spark, data_dir, TX_ENTRY, TX_HEADER))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sequence ranges that interrupted runs left unwritten, which a restart must backfill."""
    return find_missing_ranges(*read_tables(spark, data_dir, TX_ENTRY, TX_HEADER))


def mandate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each arrival's entries with and without a mandate, and flag mandates where the layout lacks that field."""
    return count_mandates(*read_tables(spark, data_dir, TX_ENTRY, TX_HEADER))
