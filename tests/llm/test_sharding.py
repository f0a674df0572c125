import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from bookmill.llm.queries import read_corpus_table, shard_manifest
from bookmill.llm.sharding import Permutation, assign_shards
from bookmill.session import configured
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_sorted_tuples


def assert_balanced_and_contiguous(assignments, n_shards):
    assert sorted(slot * n_shards + shard for shard, slot in assignments) == list(
        range(len(assignments))
    )


@pytest.mark.parametrize("size", [1, 2, 5, 17, 1024, 1090, 5000])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(col("id")))
    rows = permuted_df.withColumn("back", permutation.backward(col("to"))).collect()
    assert sorted(row.to for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_large_permutation_distributes_consecutive_ids_uniformly(spark):
    permutation = Permutation(3 * 10**12 + 1)
    permuted_df = spark.range(4000).withColumn("to", permutation.forward(col("id")))
    rows = permuted_df.withColumn("back", permutation.backward(col("to"))).collect()
    assert all(row.back == row.id for row in rows)
    for bucket_fn in (
        lambda index: index * 10 // permutation.size,
        lambda index: index % 10,
    ):
        assert all(
            320 < count < 480
            for count in Counter(bucket_fn(row.to) for row in rows).values()
        )


def test_shard_assignments_depend_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(spark, [(n, f"text {n % 7}") for n in range(300)])
    baseline, repartitioned, reseeded = (
        collect_sorted_tuples(
            assign_shards(df, 7, seed=seed), "doc_id", "shard", "slot"
        )
        for df, seed in (
            (docs_df, 0),
            (docs_df.repartition(5, "text"), 0),
            (docs_df, 1),
        )
    )
    assert baseline == repartitioned != reseeded
    assert_balanced_and_contiguous([row[1:] for row in reseeded], 7)


def test_assigns_shards_to_edge_case_rows_and_preserves_columns(spark):
    edge_case_rows = [
        (None, None),
        (None, ""),
        (2, None, None, None),
        (3, generate_text(1, 30_000)),
    ]
    docs_df = make_documents_df(spark, [(1, "same")] * 4 + edge_case_rows)
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("stale")), 3)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    rows = sharded_df.collect()
    assert Counter(row[:-2] for row in rows) == Counter(map(tuple, docs_df.collect()))
    assert_balanced_and_contiguous([row[-2:] for row in rows], 3)
    assert assign_shards(docs_df.limit(0), 3).isEmpty()


def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    skewed_df = spark.range(12_000).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id", "'same' AS text"
    )
    with configured(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        sharded_rows = (
            assign_shards(skewed_df, 7)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in sharded_rows).values()) < 2000
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in sharded_rows], 7)
    assert {row[:-1] for row in sharded_rows} == set(
        map(tuple, assign_shards(skewed_df.repartition(3), 7).collect())
    )


def test_manifest_describes_every_document(spark, sample_dir):
    rows = shard_manifest(spark, sample_dir).collect()
    texts_by_id = {
        row.doc_id: row.text.encode()
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in texts_by_id.items()
    )
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 40)
