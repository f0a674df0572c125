"""Clustering of arrivals into families connected by resubmitted payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bookmill.operators.components import connected_components
from bookmill.operators.joins import skew_join
from bookmill.schemas import TX_ENTRY
from bookmill.sources.tables import read_table

_PAYMENT_KEY = ["e2e", "content_hash"]


def cluster_arrivals(entries: DataFrame) -> DataFrame:
    """Assign each arrival to a family using connected components.

    Arrivals that share a payment are linked to the one with the smallest ID (the anchor) rather than pairwise.
    Each payment is also attributed to its anchor, so it is counted only once in its family.
    """
    keyed_entries = entries.filter("e2e != '' AND content_hash IS NOT NULL")
    payments = keyed_entries.groupBy(*_PAYMENT_KEY).agg(
        expr("min(arrival_id) AS anchor"), expr("max(arrival_id) AS last")
    )
    resubmitted = skew_join(
        keyed_entries, payments.filter("anchor != last"), _PAYMENT_KEY, "inner"
    )
    edges = resubmitted.selectExpr("arrival_id AS a", "anchor AS b").distinct()
    arrivals = (
        entries.selectExpr("arrival_id", "1 AS entries", "0 AS payments")
        .union(payments.selectExpr("anchor", "0", "1"))
        .groupBy("arrival_id")
        .agg(expr("sum(entries) AS entries"), expr("sum(payments) AS payments"))
    )
    members = connected_components(arrivals, "arrival_id", edges)
    families = members.groupBy("component").agg(
        expr("min(arrival_id) AS family_id"),
        expr("count(*) AS family_size"),
        expr("sum(entries) AS family_entries"),
        expr("sum(payments) AS family_payments"),
    )
    return skew_join(
        members.select("component", "arrival_id"), families, "component"
    ).drop("component")


def resubmission_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group arrivals linked directly or transitively by resubmitted payments, so each family is checked once."""
    return cluster_arrivals(read_table(spark, data_dir, TX_ENTRY))
