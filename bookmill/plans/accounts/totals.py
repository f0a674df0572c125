"""Stored payment totals per client. Amounts are never summed across currencies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from bookmill.functions.money import total_or_zero
from bookmill.operators.joins import skew_join
from bookmill.plans.stored.entries import IS_DECLARED, with_header_columns
from bookmill.schemas import TX_ENTRY, TX_HEADER
from bookmill.scratch import materialize
from bookmill.sources.tables import read_tables


def compute_control_totals(entries: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate declared entries by currency, client and business date, with subtotals, gross and net of duplicates."""
    duplicates = (
        entries.filter("sequence >= 1 AND content_hash IS NOT NULL")
        .groupBy("arrival_id", "content_hash")
        .agg(expr("min(sequence) AS first_sequence"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    declared = with_header_columns(
        entries, headers, "tx_count", "initg_pty", "business_date"
    ).filter(IS_DECLARED)
    group_cols = ["currency", "initg_pty", "business_date"]
    # An arrival has one client and one date, so counting these rows counts distinct arrivals at every level.
    by_arrival = (
        skew_join(declared, duplicates, ["arrival_id", "content_hash"])
        .selectExpr("*", "ifnull(sequence > first_sequence, false) AS is_duplicate")
        .groupBy(*group_cols, "arrival_id")
        .agg(
            expr("count(*) AS entries"),
            expr("count_if(is_duplicate) AS duplicates"),
            expr("sum(amount) AS gross"),
            expr("sum(amount) FILTER (WHERE NOT is_duplicate) AS net"),
        )
    )
    level_sql = """CASE
        WHEN grouping(initg_pty) = 1 THEN 'CURRENCY'
        WHEN grouping(business_date) = 1 THEN 'CLIENT'
        ELSE 'DAY'
    END AS level"""
    return (
        by_arrival.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            expr(level_sql),
            expr("count(*) AS arrival_count"),
            expr("sum(entries) AS entries"),
            expr("sum(duplicates) AS duplicates"),
            total_or_zero(F.sum("gross")).alias("gross_amount"),
            total_or_zero(F.sum("net")).alias("net_amount"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def get_top_payees(
    entries: DataFrame, headers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top creditor accounts by amount for each client and currency, with their share of the total."""
    group_cols = ["initg_pty", "currency"]
    account_totals = materialize(
        with_header_columns(
            entries.filter("creditor_account != ''"), headers, "initg_pty"
        )
        .groupBy(*group_cols, "creditor_account")
        .agg(
            expr("count(*) AS entries"),
            expr("count(DISTINCT arrival_id) AS arrival_count"),
            expr("sum(amount) AS total_amount"),
        )
    )
    # Spark applies the rank limit in each task before the shuffle, so even a very large client shuffles few rows.
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(
            desc("total_amount"), "creditor_account"
        )
    )
    top_accounts = account_totals.withColumn("place", rank).filter(
        col("place") <= top_n
    )
    client_totals = account_totals.groupBy(*group_cols).agg(
        expr("sum(total_amount) AS paid")
    )
    return top_accounts.join(client_totals, group_cols).selectExpr(
        *group_cols,
        "place",
        "creditor_account",
        "entries",
        "arrival_count",
        "total_amount",
        "try_divide(double(total_amount), double(paid)) AS share",
    )


def client_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report control totals and subtotals by currency, client and business date, gross and net of in-file duplicates."""
    return compute_control_totals(*read_tables(spark, data_dir, TX_ENTRY, TX_HEADER))


def top_creditors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's ten largest payees per currency, with their share of the client's total."""
    return get_top_payees(*read_tables(spark, data_dir, TX_ENTRY, TX_HEADER))
