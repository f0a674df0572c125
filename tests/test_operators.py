"""Compare the generic operators with naive or brute-force reference implementations on skewed data."""

import hashlib
import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from bookmill.operators import texts
from bookmill.operators.components import connected_components
from bookmill.operators.distinct import count_in_blocks
from bookmill.operators.joins import fan_out_join, skew_join
from bookmill.operators.ordered import (
    SLICE_ROWS_SETTING,
    OrderedGroups,
    first,
    lead_value,
    row_position,
    lag_value,
    running_sum,
)
from bookmill.plans.accounts.networks import find_reachable_accounts
from bookmill.plans.duplicates.similar import find_similar_arrivals
from bookmill.session import configured
from tests.support import timestamp_at, get_executed_plan, collect_sorted_tuples


def largest_task_share(df) -> float:
    partition_sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


class TestOrderedGroups:
    @pytest.fixture
    def rows(self, spark):
        """Return skewed data: half the rows share one key, and most of those also tie on the first sort column."""
        key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 500) END AS key"
        return spark.range(6000).selectExpr(
            key_expr,
            "if(id % 5 = 0, id % 11, NULL) AS day",
            "id",
            "id % 13 - 6 AS value",
        )

    @pytest.fixture
    def groups(self, spark, rows):
        with configured(spark, {SLICE_ROWS_SETTING: 100}):
            return OrderedGroups.sized_for(rows, ["key"], ["day", "id"])

    def test_sliced_window_matches_native_window(self, rows, groups):
        window = Window.partitionBy("key").orderBy("day", "id")
        functions = (row_number(), F.sum("value"), lag("id"), lead("id"), F.first("id"))
        expected_df = rows.withColumns(
            {name: function.over(window) for name, function in zip("abcde", functions)}
        )
        measures = (
            row_position(),
            running_sum("value"),
            lag_value("id"),
            lead_value("id"),
            first("id"),
        )
        sliced_df = groups.annotate(rows, **dict(zip("abcde", measures)))
        assert groups.cuts is not None
        assert collect_sorted_tuples(sliced_df) == collect_sorted_tuples(expected_df)

    def test_hot_key_is_distributed_across_partitions(self, spark, rows, groups):
        shuffle_conf = {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
        with configured(spark, shuffle_conf):
            assert (
                largest_task_share(
                    groups.annotate(rows, n=row_position()).filter(
                        "key = 'hot' AND n > 0"
                    )
                )
                < 0.25
            )

    def test_null_key_is_distributed_across_partitions(self, spark, rows, groups):
        with configured(spark, {"spark.sql.shuffle.partitions": 16}):
            assert (
                largest_task_share(
                    groups.annotate(rows, n=row_position()).filter(
                        "key IS NULL AND n > 0"
                    )
                )
                < 0.6
            )


def test_skew_join_splits_hot_key_joined_to_own_aggregate(spark):
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 2 = 0, 0, id % 5000) AS key", "md5(string(id)) AS text"
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128KB",
    }
    with configured(spark, low_threshold_conf):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
        )


def test_fan_out_join_matches_inner_join_and_distributes_output(spark):
    left_df = spark.range(120).selectExpr("if(id < 100, 0, id) AS key", "id AS row")
    right_df = spark.range(120).selectExpr(
        "if(id < 110, 0, id) AS key", "id AS partner"
    )
    joined_df = fan_out_join(left_df, right_df, "key", spread_by="partner", share=4)
    assert collect_sorted_tuples(
        joined_df, "key", "row", "partner"
    ) == collect_sorted_tuples(left_df.join(right_df, "key"))
    assert largest_task_share(joined_df) < 0.5


def test_count_in_blocks_returns_exact_distinct_counts(spark):
    numbers = [*range(-70, 200), 63, 64, -1, -(2**31), 2**31 - 1, 2**31 - 1]
    df = spark.createDataFrame(
        [("a", n) for n in numbers] + [("b", 63)], "key string, n int"
    )
    counts_df = (
        count_in_blocks(df, ["key"], "n")
        .groupBy("key")
        .agg(F.sum("rows"), F.sum("numbers"), F.max("greatest"))
    )
    assert collect_sorted_tuples(counts_df) == [
        ("a", len(numbers), len(set(numbers)), 2**31 - 1),
        ("b", 1, 1, 63),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    random_node = random.Random(3).randrange
    edges = [(n, n + 1) for n in range(700)] + [(1000, n) for n in range(1000, 1600)]
    edges += [(random_node(2000, 3000), random_node(2000, 3000)) for _ in range(600)]
    expected = {node: frozenset([node]) for node in range(3000)}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    labelled_df = connected_components(
        spark.range(3000), "id", spark.createDataFrame(edges, "a long, b long")
    )
    components = labelled_df.groupBy("component").agg(collect_list("id")).collect()
    assert {frozenset(nodes) for _, nodes in components} == set(expected.values())


def test_reachability_tracks_min_hops_and_earliest_time_independently(spark):
    chain_edges = [(f"A{n:02}", f"A{n + 1:02}", n // 2) for n in range(14)]
    extra_edges = [
        ("A00", "A12", 50),
        ("A13", "A00", 60),
        ("A05", "before the money came", 1),
    ]
    rows = [
        (payer, payee, timestamp_at(minutes=minute))
        for payer, payee, minute in chain_edges + extra_edges
    ]
    transfers_df = spark.createDataFrame(
        rows, "debtor_account string, creditor_account string, created_at timestamp"
    )
    reachable = find_reachable_accounts(transfers_df, "A00").toArrow().to_pylist()
    expected = {
        payee: (n + 1, timestamp_at(minutes=minute))
        for n, (_, payee, minute) in enumerate(chain_edges)
    }
    expected["A12"] = (1, timestamp_at(minutes=5))
    assert {
        row["account"]: (row["hops"], row["first_reached_at"]) for row in reachable
    } == expected


def test_chunked_digest_matches_unchunked_digest(spark, monkeypatch):
    positions_by_key = {
        "long": [-(2**31), *range(-40, 200, 3), 2**31 - 1],
        "also long": list(range(30)),
        "short": [2, 10],
    }
    rows = [
        (key, position, f"é{position}")
        for key, positions in positions_by_key.items()
        for position in positions
    ]
    expected = [
        (
            key,
            hashlib.sha256("".join(f"é{n}\n" for n in positions).encode()).hexdigest(),
        )
        for key, positions in sorted(positions_by_key.items())
    ]
    lines_df = spark.createDataFrame(
        rows[::-1], "key string, position int, line string"
    )
    assert collect_sorted_tuples(texts.digest_lines(lines_df, "key")) == expected
    monkeypatch.setattr(texts, "CHUNK_LINES", 8)
    assert collect_sorted_tuples(texts.digest_lines(lines_df, "key")) == expected


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(4, 5)], ids=str
)
def test_prefix_filter_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    hash_sets = {
        f"book-{n:03}": {"common", *map(str, rng.sample(range(14), rng.randrange(9)))}
        for n in range(150)
    }
    rows = [
        (arrival_id, content_hash)
        for arrival_id, hashes in hash_sets.items()
        for content_hash in [*hashes, "common", None]
    ]
    expected = [
        (a, b, len(hash_sets[a] & hash_sets[b]))
        for a, b in combinations(hash_sets, 2)
        if Fraction(len(hash_sets[a] & hash_sets[b]), len(hash_sets[a] | hash_sets[b]))
        >= threshold
    ]
    pairs_df = find_similar_arrivals(
        spark.createDataFrame(rows, "arrival_id string, content_hash string"), threshold
    )
    assert (
        collect_sorted_tuples(pairs_df, "arrival_a", "arrival_b", "shared") == expected
    )
