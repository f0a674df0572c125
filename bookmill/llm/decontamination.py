"""Detect benchmark items in documents using size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct word shingles found in the document.
Fixed-length signatures estimate Jaccard similarity, which is close to zero for a short item in a long document.
Items are therefore partitioned by size, and the signature length is chosen per partition:

- An item's signature is its k smallest shingle hashes. k exceeds the number of missing shingles allowed for the
  largest item in its partition, so a document that contains an item always shares part of its signature.
- A document's signature for a partition is all of its hashes up to the maximum signature value in that partition.
  It grows with the document, as containment search requires.

Pairs with enough signature overlap become candidates and are verified against the actual shingles, so the search
has no false negatives or false positives.

Item signatures are computed on the executors and materialized. For a small benchmark they are broadcast and the search
runs map-side. For a large benchmark they are joined to the document signatures, so no single process has to hold
them all in memory. Both strategies return the same results.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    expr,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bookmill.llm.documents import DOCUMENT_KEY, select_key_and_text, without
from bookmill.llm.per_text import hashes, map_texts, apply_text_udf, shingles
from bookmill.operators.joins import skew_join
from bookmill.operators.ordered import OrderedGroups, running_sum
from bookmill.scratch import materialize, temporary_folder

BLOCK_BYTES = 32 * 1024 * 1024
BROADCAST_BYTES = 64 * 1024 * 1024
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# Signature length beyond the allowed number of missing shingles. Each extra value raises the required overlap by one.
_EXTRA_SIGNATURE_VALUES = 3
_ITEM_OVERHEAD_BYTES = 32
_SIGN_BIT = np.uint64(1 << 63)
_SIGNATURE_SCHEMA = "signed struct<words: binary, width: int, size: int, may_lack: int, bound: long, signature: array<long>>"
_MATCHES_SCHEMA = "array<struct<item: long, item_shingles: int, shared_shingles: int, estimate: double>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair that meets `min_containment`.

    Matching ignores case and ASCII punctuation. An item with fewer than `shingle_words` words must appear in full.
    Null or empty items and documents never match. Duplicate rows in either input count once, but different items with
    the same text are each reported. The result is empty if either input is empty. Texts are never truncated, and
    other columns are ignored.

    Args:
        benchmark: DataFrame with item_id and text columns.
        block_bytes: bytes of item text to broadcast at a time for a small benchmark. Each block takes one pass over
            the documents, without shuffling them.
        broadcast_bytes: broadcast threshold for the measured size of the distinct item texts. Larger benchmarks use
            a join, which takes two passes over the documents.

    Returns:
        The document key, item_id, item_shingles, shared_shingles, the signature-based containment `estimate`,
        and the exact `containment`.
    """
    items = _with_text_digest(benchmark)
    item_texts = _assign_byte_offsets(items)
    item_signatures = _compute_signatures(item_texts, shingle_words, min_containment)

    def search_block(index: _Index) -> DataFrame:
        doc_matches = map_texts(
            docs,
            partial(_find_contained_items, index=index),
            f"matches {_MATCHES_SCHEMA}",
        )
        return materialize(doc_matches.selectExpr(*DOCUMENT_KEY, "inline(matches)"))

    if (total_bytes := _total_bytes(item_texts)) <= broadcast_bytes:
        matches = reduce(
            DataFrame.union,
            map(
                search_block,
                _iter_block_indexes(item_signatures, total_bytes, block_bytes),
            ),
        )
    else:
        matches = _find_matches_by_join(docs, item_signatures)
    return (
        matches.join(
            materialize(
                items.join(item_texts, "digest").select("item", "item_id").distinct()
            ),
            "item",
        )
        .select(
            *DOCUMENT_KEY, "item_id", "item_shingles", "shared_shingles", "estimate"
        )
        .distinct()
        .withColumn("containment", expr("shared_shingles / item_shingles"))
    )


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents that `find_benchmark_items` would match, preserving all columns.

    With a small benchmark, rows are filtered map-side, so no text is shuffled regardless of how many are
    contaminated. The remaining rows are materialized between blocks so that a task holds only one index at a time.
    With a large benchmark, texts are shuffled if there are too many candidates or matches to broadcast.
    """
    item_texts = _assign_byte_offsets(_with_text_digest(benchmark))
    item_signatures = _compute_signatures(item_texts, shingle_words, min_containment)
    if (total_bytes := _total_bytes(item_texts)) > broadcast_bytes:
        return without(
            docs,
            _find_matches_by_join(docs, item_signatures)
            .select(*DOCUMENT_KEY)
            .distinct(),
        )
    for block_number, index in enumerate(
        _iter_block_indexes(item_signatures, total_bytes, block_bytes)
    ):
        docs = (materialize(docs) if block_number else docs).where(
            apply_text_udf(partial(_is_clean, index=index), pa.bool_())
        )
    return docs


def _with_text_digest(benchmark: DataFrame) -> DataFrame:
    return benchmark.selectExpr(
        "item_id", "ifnull(text, '') AS text", "sha2(ifnull(text, ''), 256) AS digest"
    )


def _assign_byte_offsets(items: DataFrame) -> DataFrame:
    """Assign each distinct text its byte offset as `item`, so that an offset range selects a block of known size."""
    texts = items.select("digest", "text").distinct()
    with_sizes = materialize(
        texts.selectExpr(
            "*", "0 AS shelf", f"octet_length(text) + {_ITEM_OVERHEAD_BYTES} AS bytes"
        )
    )
    with_offsets = OrderedGroups.sized_for(with_sizes, ["shelf"], ["digest"]).annotate(
        with_sizes, end=running_sum("bytes")
    )
    return materialize(
        with_offsets.selectExpr("digest", "text", "end - bytes AS item", "end")
    )


def _total_bytes(item_texts: DataFrame) -> int:
    return item_texts.agg(F.max("end")).first()[0] or 0


def _compute_signatures(
    item_texts: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return the `_BenchmarkItem` fields, `signature` and partition size `bound` for each item that has words."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")

    def max_missing(size: int) -> int:
        return size - max(math.ceil(round(min_containment * size, 9)), 1)

    def compute_signature(text: bytes) -> tuple | None:
        words = _tokenize(text)
        if not (width := min(shingle_words, len(words))):
            return None
        sorted_hashes = _sorted_signed_hashes(set(shingles(words, width)))
        size = len(sorted_hashes)
        bound = _next_power_of_two(len(sorted_hashes))
        return (
            b" ".join(words),
            width,
            size,
            max_missing(size),
            bound,
            sorted_hashes[: max_missing(bound) + _EXTRA_SIGNATURE_VALUES].tolist(),
        )

    signatures = map_texts(
        item_texts.selectExpr("item AS doc_id", "text"),
        compute_signature,
        _SIGNATURE_SCHEMA,
    )
    return materialize(
        signatures.where("signed IS NOT NULL").selectExpr(
            "doc_id AS number", "signed.*"
        )
    )


class _BenchmarkItem(NamedTuple):
    number: int
    words: bytes
    width: int
    size: int
    may_lack: int


def _find_matches_by_join(docs: DataFrame, item_signatures: DataFrame) -> DataFrame:
    """Join on signature values and verify the candidates, returning each match with its document key."""
    ceilings = dict(
        item_signatures.groupBy("width").agg(F.max(array_max("signature"))).collect()
    )
    doc_hashes = map_texts(
        docs, partial(_signature_values, ceilings=ceilings), "signature array<long>"
    )
    doc_hashes = doc_hashes.selectExpr("text_hash", "explode(signature) AS value")
    item_hashes = item_signatures.selectExpr(
        "number",
        "may_lack",
        "size(signature) AS length",
        "posexplode(signature) AS (place, value)",
    )
    matches_type = DataType.fromDDL(_MATCHES_SCHEMA)
    matches_arrow_type = to_arrow_type(matches_type)

    @arrow_udf(matches_type)
    def verify(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        def verify_row(text: pa.Scalar, row_candidates: pa.Scalar) -> list[tuple]:
            return _verify_candidates(
                _tokenize(text.as_py()),
                [
                    (_BenchmarkItem(**c["item"]), c["estimate"])
                    for c in row_candidates.as_py()
                ],
            )

        return pa.array(list(map(verify_row, texts, candidates)), matches_arrow_type)

    with temporary_folder(docs.sparkSession) as temp_dir:
        # Duplicate texts produce the same hashes, so count distinct positions to avoid double counting.
        candidate_pairs = (
            skew_join(doc_hashes, item_hashes, "value", "inner")
            .groupBy("text_hash", "number", "length", "may_lack")
            .agg(count_distinct("place").alias("votes"))
            .where("votes >= length - may_lack")
            .selectExpr("text_hash", "number", "votes / length AS estimate")
        )
        items = item_signatures.select(
            "number", struct(*_BenchmarkItem._fields).alias("item")
        )
        candidates = (
            skew_join(materialize(candidate_pairs, temp_dir), items, "number", "inner")
            .groupBy("text_hash")
            .agg(collect_list(struct("item", "estimate")).alias("candidates"))
        )
        candidate_docs = skew_join(
            select_key_and_text(docs),
            materialize(candidates, temp_dir),
            "text_hash",
            "inner",
        )
        verified = candidate_docs.select(
            *DOCUMENT_KEY,
            verify(col("text").cast("binary"), "candidates").alias("matches"),
        )
        return materialize(verified).selectExpr(*DOCUMENT_KEY, "inline(matches)")


def _signature_values(text: bytes, ceilings: Mapping[int, int]) -> np.ndarray:
    """Return a document's distinct hashes per shingle width, up to the maximum item signature value for that width."""
    words = _tokenize(text)
    signatures = [np.empty(0, np.int64)]
    for width, max_hash in ceilings.items():
        doc_hashes = _distinct_hashes(words, width)
        signatures.append(doc_hashes[: doc_hashes.searchsorted(max_hash, "right")])
    return np.concatenate(signatures)


@dataclass(frozen=True)
class _SizePartition:
    """An inverted index over the signatures of similarly sized items.

    Attributes:
        values: the sorted signature values of all items.
        owners: for each value, the index of its item in `items`.
        lengths: the signature length of each item.
        needed: for each item, the minimum signature overlap of a document that contains it.
        least_shingles: the minimum number of distinct shingles a document needs to contain any of these items.
    """

    items: Sequence[_BenchmarkItem]
    values: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray
    needed: np.ndarray
    least_shingles: int

    @classmethod
    def of(
        cls, items: Sequence[_BenchmarkItem], signatures: Sequence[np.ndarray]
    ) -> "_SizePartition":
        lengths = np.array([len(signature) for signature in signatures])
        values = np.concatenate(signatures)
        order = values.argsort()
        item_indices = np.arange(len(items)).repeat(lengths)
        min_overlaps = lengths - [item.may_lack for item in items]
        min_shingles = min(item.size - item.may_lack for item in items)
        return cls(
            items,
            values[order],
            item_indices[order],
            lengths,
            min_overlaps,
            min_shingles,
        )

    def candidates(
        self, sorted_hashes: np.ndarray
    ) -> list[tuple[_BenchmarkItem, float]]:
        """Return (item, estimated containment) candidates for a document's sorted, distinct shingle hashes."""
        if len(sorted_hashes) < self.least_shingles:
            return []
        signature = sorted_hashes[
            : sorted_hashes.searchsorted(self.values[-1], "right")
        ]
        starts = self.values.searchsorted(signature)
        is_shared = self.values[starts] == signature
        if not is_shared.any():
            return []
        ranges = zip(
            starts[is_shared], self.values.searchsorted(signature[is_shared], "right")
        )
        item_indices, overlaps = np.unique(
            np.concatenate([self.owners[start:end] for start, end in ranges]),
            return_counts=True,
        )
        is_candidate = overlaps >= self.needed[item_indices]
        return [
            (self.items[i], n / self.lengths[i])
            for i, n in zip(item_indices[is_candidate], overlaps[is_candidate])
        ]


_Index = dict[int, list[_SizePartition]]


def _iter_block_indexes(
    item_signatures: DataFrame, total_bytes: int, block_bytes: int
) -> Iterator[_Index]:
    for start in range(0, max(total_bytes, 1), block_bytes):
        block = item_signatures.where(
            f"number >= {start} AND number < {start + block_bytes}"
        ).collect()
        if block or not start:
            yield _index(block)


def _index(block: Iterable[Row]) -> _Index:
    """Group a block of item signatures into partitions with power-of-two size bounds, keyed by shingle width."""
    groups = defaultdict(list)
    for row in block:
        groups[row.width, row.bound].append(
            (
                _BenchmarkItem(*(row[name] for name in _BenchmarkItem._fields)),
                np.array(row.signature),
            )
        )
    index = defaultdict(list)
    for (width, _), entries in groups.items():
        index[width].append(_SizePartition.of(*zip(*entries)))
    return dict(index)


def _is_clean(text: bytes, index: _Index) -> bool:
    return not _find_contained_items(text, index)


def _find_contained_items(
    text: bytes, index: _Index
) -> list[tuple[int, int, int, float]]:
    words, candidates = _tokenize(text), []
    for width, partitions in index.items():
        doc_hashes = _distinct_hashes(words, width)
        candidates += [
            candidate
            for partition in partitions
            for candidate in partition.candidates(doc_hashes)
        ]
    return _verify_candidates(words, candidates)


def _verify_candidates(
    words: Sequence[bytes], candidates: Sequence[tuple[_BenchmarkItem, float]]
) -> list[tuple[int, int, int, float]]:
    doc_shingles = {
        width: set(shingles(words, width))
        for width in {item.width for item, _ in candidates}
    }
    matches = []
    for item, estimate in candidates:
        overlap = len(
            doc_shingles[item.width].intersection(
                shingles(item.words.split(), item.width)
            )
        )
        if item.size - overlap <= item.may_lack:
            matches.append((item.number, item.size, overlap, estimate))
    return matches


def _distinct_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    sorted_hashes = _sorted_signed_hashes(shingles(words, width))
    return np.delete(
        sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    )


def _sorted_signed_hashes(texts: Iterable[bytes]) -> np.ndarray:
    """Return sorted hashes, shifted into Spark's signed long range with their order preserved."""
    return np.sort((hashes(texts) ^ _SIGN_BIT).view(np.int64))


def _tokenize(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _next_power_of_two(size: int) -> int:
    return 1 << (size - 1).bit_length()
