"""Differences between stored books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, when

from bookmill.functions.compare import diff_struct_fields
from bookmill.operators.ordered import OrderedGroups, lag_value
from bookmill.operators.wanted import KeyFilter
from bookmill.schemas import ENTRY_VALUE_COLUMNS, TX_ENTRY, TX_HEADER
from bookmill.scratch import materialize
from bookmill.sources.tables import read_tables


def find_resend_pairs(headers: DataFrame) -> DataFrame:
    """Pair each arrival with the previous arrival that has the same client and message ID."""
    return (
        OrderedGroups.sized_for(
            headers, ["initg_pty", "msg_id"], ["created_at", "arrival_id"]
        )
        .annotate(headers, old_arrival=lag_value("arrival_id"))
        .filter("old_arrival IS NOT NULL")
        .selectExpr("old_arrival", "arrival_id AS new_arrival")
    )


def diff_arrivals(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the added or removed sequences and the changed values for each `old_arrival`, `new_arrival` pair.

    The entries are scanned once, and only those of paired arrivals are shuffled for the comparison.
    """
    group_key = ["new_arrival", "old_arrival", "sequence"]
    pair_filter = KeyFilter(
        materialize(
            pairs.selectExpr(
                "*", "explode(array(old_arrival, new_arrival)) AS arrival_id"
            )
        )
    )
    values_sql = f"struct({', '.join(ENTRY_VALUE_COLUMNS)})"
    side_aggs = (
        expr(
            f"first({values_sql}) FILTER (WHERE arrival_id = {side}_arrival) AS {side}"
        )
        for side in ("old", "new")
    )
    change_type = expr(
        "CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END"
    )
    row_change = expr(
        "array(struct('*' AS name, NULL AS left_value, NULL AS right_value))"
    )
    changes = when(
        col("kind") == "CHANGED", diff_struct_fields("old", "new", ENTRY_VALUE_COLUMNS)
    ).otherwise(row_change)
    return (
        pair_filter.attach(entries, "arrival_id")
        .groupBy(*group_key)
        .agg(*side_aggs)
        .filter("NOT old <=> new")
        .withColumn("kind", change_type)
        .select(
            *group_key,
            "kind",
            inline(changes).alias("column_name", "old_value", "new_value"),
        )
        .select(
            "new_arrival",
            "sequence",
            "column_name",
            "old_arrival",
            "kind",
            "old_value",
            "new_value",
        )
    )


def book_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resent book with its previous version, column by column, using null-safe equality."""
    entries, headers = read_tables(spark, data_dir, TX_ENTRY, TX_HEADER)
    return diff_arrivals(entries, find_resend_pairs(headers))
