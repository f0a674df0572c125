import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from bookmill.llm import pigeonhole
from bookmill.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from bookmill.llm.queries import simhash_groups
from bookmill.llm.simhash import (
    fingerprint,
    keep_one_per_group,
    find_near_duplicate_groups,
)
from bookmill.scratch import materialize
from tests.llm.support import make_documents_df, generate_text


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_hamming_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    ).tolist()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a b c",
        "ÀB\xa0c\x0bD e\x1cf g h",
        "a b c d " * 3,
        generate_text(1),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 4) % 2**64 == plain_fingerprint(text)


def test_thresholds_cover_distance_at_minimum_cost():
    costs = np.random.default_rng(1).random((3, 200, 6)).cumsum(2) ** 2
    thresholds = allocate_thresholds(list(costs))
    assert (thresholds.sum(1) == 4 - 3 + 1).all() and thresholds.min() == -1
    allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for row, row_thresholds in enumerate(thresholds):
        assert costs[range(3), row, row_thresholds + 1].sum() == min(
            costs[range(3), row, allocation].sum() for allocation in allocations
        )


def test_correlated_bits_share_a_partition():
    source_bits = np.random.default_rng(2).integers(0, 2, (500, 4))
    bits = source_bits[:, np.arange(64) % 4]
    groups = group_correlated_bits(bits.T @ bits / 500, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


@pytest.mark.parametrize(
    ("distance", "partitions"), [(4, None), (4, 2), (4, 3), (6, 4)]
)
def test_hamming_edges_preserve_components_and_stay_sparse_in_dense_clusters(
    spark, tmp_path, monkeypatch, distance, partitions
):
    monkeypatch.setattr(pigeonhole, "_SMALL_TILE", 200)
    rng = random.Random(3)

    def flip_random_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    base_fingerprints = [rng.getrandbits(64) for _ in range(1200)]
    boundary_neighbors = [
        flip_random_bits(value, distance + n % 2)
        for n, value in enumerate(base_fingerprints)
    ]
    dense_cluster = [flip_random_bits(base_fingerprints[0], 2) for _ in range(900)]
    fingerprints = sorted(
        {0, 2**64 - 1, *base_fingerprints, *boundary_neighbors, *dense_cluster}
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = materialize(
        spark.createDataFrame(
            [(value,) for value in signed_fingerprints], "fingerprint long"
        )
    )

    edges = find_hamming_edges(
        fingerprints_df, distance, str(tmp_path), partitions
    ).collect()
    expected = [
        (signed_fingerprints[a], signed_fingerprints[b])
        for a, b in reference_hamming_pairs(fingerprints, distance)
    ]
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_connected_components(signed_fingerprints, expected)
    assert len(edges) < len(expected) / 5


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(4, 30_000)
    rows = [
        (5, long_text),
        (2, long_text + " end"),
        (9, long_text.upper()),
        (7, None),
        (6, ""),
        (None, " "),
        (None, generate_text(5)),
    ]
    docs_df = make_documents_df(
        spark, [*rows, *[(8, generate_text(6))] * 3, (8, generate_text(7))]
    )
    groups_df = find_near_duplicate_groups(docs_df)
    expected = {(5, 2), (2, 2), (9, 2), (7, 6), (6, 6), (None, 6), (None, None), (8, 8)}
    assert {(row.doc_id, row.component_id) for row in groups_df.collect()} == expected
    deduplicated_df = keep_one_per_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        2,
        6,
        8,
        8,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(2, "same"), (1, "SAME")]], ids=["empty", "one fingerprint"]
)
def test_handles_empty_input_and_single_fingerprint(spark, rows):
    assert [
        row.component_id
        for row in find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    ] == [1] * len(rows)


def test_sample_groups_match_brute_force_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    doc_ids = docs["doc_id"]
    fingerprints = list(map(plain_fingerprint, docs["text"]))
    component_ids = reference_connected_components(
        doc_ids,
        [(doc_ids[a], doc_ids[b]) for a, b in reference_hamming_pairs(fingerprints, 4)],
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(doc_ids, fingerprints)
    ]
    assert sorted(map(tuple, simhash_groups(spark, sample_dir).collect())) == sorted(
        expected
    )
