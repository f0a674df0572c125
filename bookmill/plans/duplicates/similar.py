"""Near-duplicate detection for stored books: an exact Jaccard similarity join with prefix filtering.

Books with identical payment sets are first reduced to one representative (`leader`). Each representative's
payments are ordered by ascending frequency, and two books can meet the threshold only if their prefixes overlap.
Frequent payments sort last, so they generate no candidate pairs. See Xiao, Wang, Lin and
Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bookmill.operators.joins import fan_out_join, skew_join
from bookmill.operators.ordered import OrderedGroups, row_position
from bookmill.schemas import TX_ENTRY
from bookmill.scratch import materialize
from bookmill.sources.tables import read_table


def find_similar_arrivals(
    entries: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all pairs of arrivals whose content hash sets have a Jaccard similarity of at least `threshold`."""
    payments = (
        entries.filter("content_hash IS NOT NULL")
        .select("arrival_id", "content_hash")
        .distinct()
    )
    members = materialize(_group_equal_sets(payments))
    leaders = members.filter("arrival_id = leader")
    leader_payments = skew_join(
        payments, leaders.select("arrival_id", "size"), "arrival_id", "inner"
    )
    shared_hashes = (
        leader_payments.groupBy("content_hash")
        .agg(expr("-count(*) AS rarity"))
        .filter("rarity < -1")
    )
    shared = materialize(
        skew_join(leader_payments, shared_hashes, "content_hash", "inner")
    )

    similar_pairs = _verify_candidates(
        materialize(_candidates(shared, threshold).distinct()), shared, threshold
    )
    identical_pairs = leaders.filter("copies > 1").selectExpr(
        "leader AS a", "leader AS b", "size AS shared", "1D AS similarity"
    )
    return _expand_leader_pairs(
        materialize(similar_pairs.unionByName(identical_pairs)), members
    )


def _group_equal_sets(payments: DataFrame) -> DataFrame:
    """Return each arrival with its payment set's `size`, representative (`leader`) and number of `copies`."""
    fingerprint_cols = ["size", "high_bits", "low_bits"]
    fingerprints = payments.groupBy("arrival_id").agg(
        expr("count(*) AS size"),
        expr("bit_xor(xxhash64(1, content_hash)) AS high_bits"),
        expr("bit_xor(xxhash64(2, content_hash)) AS low_bits"),
    )
    leaders = fingerprints.groupBy(*fingerprint_cols).agg(
        expr("min(arrival_id) AS leader"), expr("count(*) AS copies")
    )
    return skew_join(fingerprints, leaders, fingerprint_cols).select(
        "arrival_id", "size", "leader", "copies"
    )


def _meets_threshold_sql(
    threshold: Fraction, overlap: str, size_a: str, size_b: str
) -> str:
    """Build a SQL predicate that checks the Jaccard threshold for a given overlap using integer arithmetic."""
    return f"{threshold.denominator} * {overlap} >= {threshold.numerator} * ({size_a} + {size_b} - {overlap})"


def _candidates(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a candidate pair (smaller book `a`, larger book `b`) per prefix match that can still meet the threshold."""
    by_frequency_desc = OrderedGroups.sized_for(
        shared, ["arrival_id"], ["rarity", "content_hash"]
    )
    ranked = materialize(by_frequency_desc.annotate(shared, to_come=row_position()))

    def select_prefix(side: str, min_size: str) -> DataFrame:
        return ranked.filter(
            _meets_threshold_sql(threshold, "to_come", "size", min_size)
        ).selectExpr(
            "content_hash",
            f"arrival_id AS {side}",
            f"size AS size_{side}",
            f"to_come AS to_come_{side}",
        )

    return (
        fan_out_join(
            select_prefix("b", min_size="to_come"),
            select_prefix("a", min_size="size"),
            "content_hash",
            spread_by="a",
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            _meets_threshold_sql(
                threshold, "least(to_come_a, to_come_b)", "size_a", "size_b"
            )
        )
        .select("a", "b", "size_a", "size_b")
    )


def _verify_candidates(
    candidates: DataFrame, shared: DataFrame, threshold: Fraction
) -> DataFrame:
    payments_a = fan_out_join(
        shared.selectExpr("arrival_id AS a", "content_hash"),
        candidates,
        "a",
        spread_by="b",
    )
    return (
        skew_join(
            payments_a,
            shared.selectExpr("arrival_id AS b", "content_hash"),
            ["b", "content_hash"],
            "left_semi",
        )
        .groupBy("a", "b", "size_a", "size_b")
        .agg(expr("count(*) AS shared"))
        .filter(_meets_threshold_sql(threshold, "shared", "size_a", "size_b"))
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS similarity"
        )
    )


def _expand_leader_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of leaders into all pairs of the arrivals they represent."""
    for side in ("a", "b"):
        side_members = members.selectExpr(
            f"leader AS {side}", f"arrival_id AS member_{side}"
        )
        pairs = fan_out_join(pairs, side_members, side, spread_by=f"member_{side}")
    return pairs.filter("a != b OR member_a < member_b").selectExpr(
        "least(member_a, member_b) AS arrival_a",
        "greatest(member_a, member_b) AS arrival_b",
        "shared",
        "similarity",
    )


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored books with a Jaccard similarity of at least 0.5, such as edited or reordered resends."""
    return find_similar_arrivals(read_table(spark, data_dir, TX_ENTRY))
