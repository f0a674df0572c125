"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from bookmill.llm.documents import DOCUMENT_KEY, only, without
from bookmill.llm.per_text import hashes, map_texts, shingles
from bookmill.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges
from bookmill.operators.components import connected_components
from bookmill.operators.joins import skew_join
from bookmill.scratch import materialize, temporary_folder


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    A fingerprint bit is set if it is set in more than half of the text's word shingle hashes, after ASCII
    lowercasing. A text shorter than `shingle_words` is a single shingle. Null and empty texts have fingerprint zero
    and are matched like any other. The search is exact, and fingerprints are deduplicated beforehand. Texts are never
    truncated, other columns are ignored, and empty input returns an empty result.

    Returns:
        One row per document: its key, `fingerprint`, `copies` (its input row count), `component_id` (the minimum
        doc_id in its group; null if all are null) and `is_first`, which is true for one document per group.
    """
    with temporary_folder(docs.sparkSession) as temp_dir:
        fingerprinted = map_texts(
            docs, partial(fingerprint, shingle_words=shingle_words), "fingerprint long"
        )
        unique_docs = materialize(
            fingerprinted.groupBy(*DOCUMENT_KEY, "fingerprint").agg(
                count("*").alias("copies")
            ),
            temp_dir,
        )
        fingerprints = materialize(
            unique_docs.select("fingerprint").distinct(), temp_dir
        )
        edges = materialize(
            find_hamming_edges(fingerprints, max_distance, temp_dir), temp_dir
        )
        components = connected_components(fingerprints, "fingerprint", edges)
        grouped = materialize(
            skew_join(unique_docs, components, "fingerprint"), temp_dir
        )
        sort_key = "struct(doc_id IS NULL AS nameless, doc_id, text_hash)"
        representatives = grouped.groupBy("component").agg(
            expr(f"min({sort_key}) AS first")
        )
        return materialize(
            skew_join(grouped, representatives, "component").selectExpr(
                *DOCUMENT_KEY,
                "fingerprint",
                "copies",
                "first.doc_id AS component_id",
                f"first = {sort_key} AS is_first",
            )
        )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `docs` to a single row for the first document of each group, preserving all columns."""
    unique_docs = without(docs, groups.filter("NOT is_first OR copies > 1"))
    duplicate_keys = groups.filter("is_first AND copies > 1")
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(
            only(docs, duplicate_keys).dropDuplicates(["doc_id", "text"])
        )
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shingle_hashes = hashes(shingles(words, min(shingle_words, len(words))))
    bit_counts = (
        np.unpackbits(shingle_hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(shingle_hashes) // 2).view("<i8")[0])
