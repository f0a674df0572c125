"""Graph analysis with accounts as vertices and stored payments as edges."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from bookmill.operators.components import connected_components
from bookmill.operators.joins import skew_join
from bookmill.operators.wanted import KeyFilter
from bookmill.schemas import TX_ENTRY
from bookmill.scratch import materialize, new_session_path
from bookmill.sources.tables import read_table

_HAS_BOTH_ACCOUNTS = "debtor_account != '' AND creditor_account != ''"


def find_account_networks(entries: DataFrame) -> DataFrame:
    """Return each account with the ID (smallest account) and size of its connected component."""
    payments = entries.filter(_HAS_BOTH_ACCOUNTS).selectExpr(
        "debtor_account AS a", "creditor_account AS b"
    )
    edges = materialize(payments.groupBy("a", "b").count())
    # Attribute each entry to its debtor so it is counted only once in its network.
    endpoints = edges.selectExpr("stack(2, a, count, b, 0L) AS (account, paid)")
    accounts = endpoints.groupBy("account").agg(expr("sum(paid) AS paid"))
    members = connected_components(accounts, "account", edges)
    totals = members.groupBy("component").agg(
        expr("min(account) AS network_id"),
        expr("count(*) AS network_accounts"),
        expr("sum(paid) AS network_entries"),
    )
    return skew_join(members.select("component", "account"), totals, "component").drop(
        "component"
    )


def select_transfers(entries: DataFrame) -> DataFrame:
    """Select entries with a positive amount and both a debtor and a creditor account."""
    transfers = entries.filter(f"amount > 0 AND {_HAS_BOTH_ACCOUNTS}")
    return transfers.select("debtor_account", "creditor_account", "created_at")


def find_reachable_accounts(transfers: DataFrame, source: str | None) -> DataFrame:
    """Find accounts reachable from `source` through transfers with non-decreasing timestamps.

    Uses breadth-first search. Revisiting an account matters only at an earlier timestamp, which makes more of its
    transfers eligible. Each iteration therefore expands only the visits that improve on all previous ones, and
    writes only its new visits. The loop covers accounts with outgoing transfers, partitioned once by debtor; the
    far more numerous receive-only accounts are joined at the end.
    """
    spark = transfers.sparkSession
    payers = transfers.selectExpr("debtor_account AS creditor_account").distinct()
    transfers_to_payers = skew_join(
        transfers, payers, "creditor_account", "left_semi"
    ).distinct()
    transfers_to_payers = materialize(transfers_to_payers.orderBy("debtor_account"))
    new_visits = (
        transfers.filter(col("debtor_account") == source)
        .groupBy(expr("debtor_account AS account"))
        .agg(expr("0 AS hops"), expr("min(created_at) AS reached_at"))
    )
    visits_path = new_session_path(spark)
    for hops in count():
        new_visits.sortWithinPartitions("account").write.mode("append").parquet(
            visits_path
        )
        visits = spark.read.schema(new_visits.schema).parquet(visits_path)
        reached_keys = KeyFilter(
            visits.filter(f"hops = {hops}").selectExpr(
                "account", "account AS debtor_account"
            )
        )
        if not reached_keys.count:
            break
        frontier = _drop_dominated_visits(
            reached_keys.narrow(visits, "account")
        ).filter(f"hops = {hops}")
        new_visits = _expand_frontier(
            frontier, reached_keys.narrow(transfers_to_payers, "debtor_account")
        )
    return (
        _expand_frontier(_drop_dominated_visits(visits), transfers)
        .filter(col("account") != source)
        .withColumn("source_account", lit(source).cast("string"))
        .selectExpr(
            "account", "source_account", "hops", "reached_at AS first_reached_at"
        )
    )


def _drop_dominated_visits(visits: DataFrame) -> DataFrame:
    """Keep visits that reach an account earlier than all with fewer hops. Assumes (account, hops) is unique."""
    fewer_hops = (
        Window.partitionBy("account")
        .orderBy("hops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_earliest = visits.withColumn("earliest", F.min("reached_at").over(fewer_hops))
    return with_earliest.filter("earliest IS NULL OR reached_at < earliest").drop(
        "earliest"
    )


def _expand_frontier(visits: DataFrame, transfers: DataFrame) -> DataFrame:
    """Extend `visits` by one transfer, returning the minimum hop count and earliest time for each account reached."""
    return (
        skew_join(
            transfers,
            visits.withColumnRenamed("account", "debtor_account"),
            "debtor_account",
            "inner",
        )
        .filter("created_at >= reached_at")
        .groupBy(expr("creditor_account AS account"))
        .agg(expr("min(hops) + 1 AS hops"), expr("min(created_at) AS reached_at"))
    )


def account_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into networks connected by payments, to show which accounts an incident could affect."""
    return find_account_networks(read_table(spark, data_dir, TX_ENTRY))


def onward_payment_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace where money from the debtor with the most transfers could have gone, over any number of hops."""
    transfers = select_transfers(read_table(spark, data_dir, TX_ENTRY))
    top_debtor = (
        transfers.groupBy("debtor_account")
        .count()
        .orderBy(desc("count"), "debtor_account")
        .first()
    )
    return find_reachable_accounts(
        transfers, top_debtor.debtor_account if top_debtor else None
    )
