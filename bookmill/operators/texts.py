"""Assembly and hashing of texts stored as one row per line."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmill.operators.joins import skew_join
from bookmill.scratch import materialize

CHUNK_LINES = 16_384


class AssembledTexts(NamedTuple):
    """DataFrames with a key and a `bytes` column of complete, newline-separated lines with no trailing newline.

    Attributes:
        short: one row per text of at most `CHUNK_LINES` lines.
        long: the longer texts, each as consecutive chunks within a single partition, or None if there are none.
    """

    short: DataFrame
    long: DataFrame | None


def assemble_texts(
    lines: DataFrame, key: str, charset: str, line_counts: DataFrame
) -> AssembledTexts:
    """Concatenate each key's non-null `line` values by ascending `position`, an integer that is unique per key.

    Long texts are never held in memory in full. Their chunks are sorted and concatenated in parallel, and a single
    task only streams the results.

    Args:
        line_counts: the `count` of lines per key, which is often cheaper to compute than the lines themselves.
    """
    concat_lines = expr(
        rf"encode(array_join(sort_array(collect_list(struct(position, line))).line, '\n'), '{charset}') AS bytes"
    )
    long_keys = materialize(line_counts.filter(f"count > {CHUNK_LINES}").select(key))
    if long_keys.isEmpty():
        return AssembledTexts(lines.groupBy(key).agg(concat_lines), None)
    chunks = skew_join(lines, long_keys, key, "left_semi").groupBy(
        key, expr(f"position DIV {CHUNK_LINES} AS chunk")
    )
    return AssembledTexts(
        skew_join(lines, long_keys, key, "left_anti").groupBy(key).agg(concat_lines),
        chunks.agg(concat_lines)
        .repartition(key)
        .sortWithinPartitions(key, "chunk")
        .drop("chunk"),
    )


def digest_lines(lines: DataFrame, key: str, charset: str = "UTF-8") -> DataFrame:
    """Return the hex `sha256` digest of each key's assembled, newline-terminated lines. The key must be a string."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            row
            for batch in batches
            for row in zip(batch[key].to_pylist(), batch["bytes"].to_pylist())
        )
        for key_value, group in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for _, chunk in group:
                digest.update(chunk + b"\n")
            yield pa.record_batch({key: [key_value], "sha256": [digest.hexdigest()]})

    short_texts, long_texts = assemble_texts(
        lines, key, charset, lines.groupBy(key).count()
    )
    digests = short_texts.selectExpr(key, "sha2(concat(bytes, X'0A'), 256) AS sha256")
    return (
        digests
        if long_texts is None
        else digests.union(
            long_texts.mapInArrow(hash_chunks, f"{key} string, sha256 string")
        )
    )
