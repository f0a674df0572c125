"""Hamming distance similarity search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
distance - m + 1. For any such allocation, two fingerprints within the distance are within the threshold in at least
one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Each fingerprint can therefore use the
allocation that generates the fewest candidates, and skip partitions in which its value is frequent.

The leading bits of a partition form a cell id. In each partition, a fingerprint is indexed as a member of its own
cell and routed as a query to every cell within its threshold. Each query probes the cell's members on the remaining
bits and verifies the resulting candidates.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bookmill.operators.joins import skew_join
from bookmill.scratch import materialize

FINGERPRINT_BITS = 64
# Cost of one probe, relative to verifying one candidate.
_PROBE_COST = 32
# Histograms cover blocks of at most this many bits, so their size is bounded regardless of the input size.
_BLOCK_BITS = 13
_CELL_MEMBERS = 256
# Skewed cells are split into tiles: up to 16 small tiles per axis, and beyond that as many large tiles as needed.
_SMALL_TILE = 1024
_SMALL_TILES = 16
_LARGE_TILE = 65_536
_CANDIDATE_BATCH_SIZE = 1 << 20
_MEMBER_SENTINEL = -1


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits, with statistics on the distribution of their values.

    Attributes:
        local_bits: number of bits probed within a cell. The remaining bits form the cell id.
        nearby: for each block of bits, the fraction of all fingerprints at each Hamming distance from each value.
    """

    bits: Sequence[int]
    local_bits: int
    nearby: Sequence[np.ndarray]

    def costs(self, fingerprints: np.ndarray, total: int) -> np.ndarray:
        """Estimate each fingerprint's probe and candidate cost per threshold from -1, assuming independent blocks."""
        pmf, *other_pmfs = (
            table[_extract_bits(fingerprints, block)]
            for block, table in zip(_split_into_blocks(self.bits), self.nearby)
        )
        radii = range(pmf.shape[1])
        for other_pmf in other_pmfs:
            pmf = np.column_stack(
                [
                    (pmf[:, : radius + 1] * other_pmf[:, radius::-1]).sum(1)
                    for radius in radii
                ]
            )
        probe_counts = np.array(
            [_hamming_ball_size(len(self.bits), radius) for radius in radii], float
        )
        return np.pad(
            total * pmf.cumsum(1) + _PROBE_COST * probe_counts, ((0, 0), (1, 0))
        )


def find_hamming_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    work_dir: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all fingerprint pairs within `max_distance`.

    Each tile emits a spanning forest of its verified edges, so a dense cluster never produces all of its pairs.

    Args:
        fingerprints_df: a materialized DataFrame of distinct `fingerprint` values.
        work_dir: a shared directory for intermediate tables, which must exist for as long as the result is used.
        num_partitions: number of bit partitions, at least 2. Affects only the cost, and defaults to the cheapest.
    """
    total = fingerprints_df.count()
    if total < 2:
        return fingerprints_df.selectExpr("fingerprint AS a", "fingerprint AS b").limit(
            0
        )
    layout = _learn_layout(
        fingerprints_df,
        total,
        max_distance,
        num_partitions or _choose_partition_count(total, max_distance),
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _route_to_cells(
                _fingerprints_as_uint64(batch), layout, total, max_distance
            )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, layout[tile["part"][0].as_py()], max_distance)

    routed_df = materialize(
        fingerprints_df.mapInArrow(
            route_batches, "part int, cell long, fingerprint long, radius int"
        ),
        work_dir,
    )
    return (
        _assign_tiles(routed_df, work_dir)
        .groupBy("part", "cell", "across", "down")
        .applyInArrow(find_edges, "a long, b long")
    )


def group_correlated_bits(cooccurrence: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, given the fraction of fingerprints with each pair of bits set.

    Grouping correlated bits maximises the skew of a partition's values, which unequal thresholds exploit.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in _even_split(FINGERPRINT_BITS, num_groups):
        group = []
        for _ in range(size):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds by dynamic programming, with one column per partition.

    `costs[p][i, u]` is the cost for fingerprint i of allocating u units to partition p, which corresponds to a
    threshold of u - 1. Each fingerprint's units sum to the largest u.
    """
    num_rows, num_choices = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(num_choices)
        ]
        backpointers.append(np.column_stack([option.argmin(1) for option in options]))
        min_costs = np.column_stack([option.min(1) for option in options])
    remaining = np.full(num_rows, num_choices - 1)
    allocated = []
    for backpointer in reversed(backpointers):
        allocated.append(backpointer[np.arange(num_rows), remaining])
        remaining = remaining - allocated[-1]
    return np.column_stack([remaining, *reversed(allocated)]) - 1


def _choose_partition_count(total: int, max_distance: int) -> int:
    """Choose the cheapest bit partition count for uniform fingerprints. Larger corpora need fewer, wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        shapes = zip(
            _even_split(FINGERPRINT_BITS, num_partitions),
            _even_split(max_distance + 1, num_partitions),
        )
        return sum(
            _hamming_ball_size(width, units - 1) * (_PROBE_COST + total / 2**width)
            for width, units in shapes
        )

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def _learn_layout(
    fingerprints_df: DataFrame, total: int, max_distance: int, num_partitions: int
) -> list[BitPartition]:
    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = (
            values[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64) & 1
        ).astype(float)
        return (bits.T @ bits).astype(np.int64)

    groups = group_correlated_bits(
        _aggregate_counts(
            fingerprints_df, count_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
        )
        / total,
        num_partitions,
    )
    blocks = [block for group in groups for block in _split_into_blocks(group)]

    def count_block_values(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_extract_bits(values, block), minlength=1 << _BLOCK_BITS)
                for block in blocks
            ]
        )

    frequencies = (
        _aggregate_counts(
            fingerprints_df, count_block_values, (len(blocks), 1 << _BLOCK_BITS)
        )
        / total
    )

    def build_distance_table(block: list[int]) -> np.ndarray:
        values = np.arange(1 << len(block))
        table = np.zeros((len(values), max_distance + 1), np.float32)
        for mask in _bit_flip_masks(len(block), max_distance):
            table[:, np.bitwise_count(mask)] += frequencies[
                blocks.index(block), values ^ mask
            ]
        return table

    cell_bits = (total // _CELL_MEMBERS).bit_length()
    return [
        BitPartition(
            group,
            max(len(group) - cell_bits, 0),
            list(map(build_distance_table, _split_into_blocks(group))),
        )
        for group in groups
    ]


def _aggregate_counts(
    fingerprints_df: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a fixed-size array of counts over all fingerprints. Each task pre-aggregates before the shuffle."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (count_fn(_fingerprints_as_uint64(batch)) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield pa.record_batch({"slot": np.flatnonzero(sums), "n": sums[sums != 0]})

    totals = (
        fingerprints_df.mapInArrow(compute_partial_sums, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        totals["slot"].to_numpy(), totals["n"].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _route_to_cells(
    fingerprints: np.ndarray,
    layout: Sequence[BitPartition],
    total: int,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield member and query rows. A query's `radius` is its threshold minus its distance to the target cell."""

    def build_batch(
        part: int, cells: np.ndarray, values: np.ndarray, radii: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(values), part, np.int32),
            cells,
            values.view(np.int64),
            radii.astype(np.int32),
        ]
        return pa.record_batch(columns, ["part", "cell", "fingerprint", "radius"])

    thresholds = allocate_thresholds(
        [partition.costs(fingerprints, total) for partition in layout]
    )
    for part, (partition, threshold) in enumerate(zip(layout, thresholds.T)):
        cell_ids = _extract_bits(fingerprints, partition.bits[partition.local_bits :])
        yield build_batch(
            part, cell_ids, fingerprints, np.full(len(fingerprints), _MEMBER_SENTINEL)
        )
        for mask in _bit_flip_masks(
            len(partition.bits) - partition.local_bits,
            min(threshold.max(initial=0), max_distance),
        ):
            remaining = threshold - int(mask).bit_count()
            yield build_batch(
                part,
                cell_ids[remaining >= 0] ^ mask,
                fingerprints[remaining >= 0],
                remaining[remaining >= 0],
            )


def _assign_tiles(routed_df: DataFrame, work_dir: str) -> DataFrame:
    """Salt a skewed cell's members (`across`) and queries (`down`) so that each pair shares one bounded-size tile."""

    def build_tile_count_sql(row_count: str) -> str:
        return f"int(greatest(1, least(ceil({row_count} / {_SMALL_TILE}), {_SMALL_TILES}), ceil({row_count} / {_LARGE_TILE})))"

    def build_salt_sql(is_salted: str, num_tiles: str) -> str:
        num_tiles = f"ifnull({num_tiles}, 1)"
        return f"explode(if({is_salted}, array(pmod(hash(fingerprint), {num_tiles})), sequence(0, {num_tiles} - 1)))"

    is_member = f"radius = {_MEMBER_SENTINEL}"
    is_query = f"radius != {_MEMBER_SENTINEL}"
    skewed_cells_df = (
        routed_df.groupBy("part", "cell")
        .agg(
            expr(build_tile_count_sql(f"count_if({is_member})")).alias("wide"),
            expr(build_tile_count_sql(f"count_if({is_query})")).alias("high"),
        )
        .filter("wide > 1 OR high > 1")
    )
    return (
        skew_join(routed_df, materialize(skewed_cells_df, work_dir), ["part", "cell"])
        .selectExpr("*", f"{build_salt_sql(is_member, 'wide')} AS across")
        .selectExpr(
            *routed_df.columns, "across", f"{build_salt_sql(is_query, 'high')} AS down"
        )
    )


def _find_tile_edges(
    tile: pa.Table, partition: BitPartition, max_distance: int
) -> pa.Table:
    """Probe a tile's members with its queries, verify the candidates, and return a spanning forest of the matches."""
    fingerprints, nodes = np.unique(_fingerprints_as_uint64(tile), return_inverse=True)
    radii = tile["radius"].to_numpy()
    local_keys = _extract_bits(fingerprints, partition.bits[: partition.local_bits])
    members = nodes[radii == _MEMBER_SENTINEL]
    members = members[local_keys[members].argsort()]
    index = local_keys[members]
    roots = np.arange(len(fingerprints))
    for radius in np.unique(radii[radii != _MEMBER_SENTINEL]):
        queries = nodes[radii == radius]
        masks = _bit_flip_masks(partition.local_bits, radius)
        num_chunks = math.ceil(
            len(queries) * max(len(members), len(masks)) / _CANDIDATE_BATCH_SIZE
        )
        for chunk in np.array_split(queries, num_chunks):
            probes = (local_keys[chunk, None] ^ masks).ravel()
            ends = index.searchsorted(probes, "right")
            hit_counts = ends - index.searchsorted(probes, "left")
            a = chunk.repeat(len(masks)).repeat(hit_counts)
            b = members[
                np.arange(len(a)) + (ends - hit_counts.cumsum()).repeat(hit_counts)
            ]
            is_match = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
            )
            roots = _union_components(roots, a[is_match], b[is_match])
    is_non_root = roots != np.arange(len(fingerprints))
    signed_fingerprints = fingerprints.view(np.int64)
    return pa.table(
        {
            "a": signed_fingerprints[is_non_root],
            "b": signed_fingerprints[roots[is_non_root]],
        }
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's union-find root after adding the edges (`a`, `b`)."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _fingerprints_as_uint64(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into an integer."""
    packed = np.zeros(len(fingerprints), np.uint64)
    for position, bit in enumerate(bits):
        packed |= (fingerprints >> bit & 1) << position
    return packed.view(np.int64)


def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `radius` bits set."""
    masks = np.zeros(1, np.int64)
    for _ in range(radius):
        masks = np.union1d(masks, masks[:, None] | 1 << np.arange(width))
    return masks


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flipped) for num_flipped in range(radius + 1))


def _split_into_blocks(bits: Sequence[int]) -> list[list[int]]:
    return [
        block.tolist()
        for block in np.array_split(bits, math.ceil(len(bits) / _BLOCK_BITS))
    ]


def _even_split(total: int, num_parts: int) -> list[int]:
    return [total // num_parts + (i < total % num_parts) for i in range(num_parts)]
