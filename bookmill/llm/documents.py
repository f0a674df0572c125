"""Document keys and helpers for applying per-document decisions to rows.

A document is identified by its `doc_id` and the hash of its `text`. Rows that match on both are duplicates of one
document; rows with a null or reused id are still distinguished by their text. Operators read only the columns they
need and return narrow decision tables, which avoids column name collisions and keeps text out of shuffles.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from bookmill.functions import ColumnOrName
from bookmill.scratch import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# A decision row holds at most three numbers, so a broadcast hash table with this many rows stays under 100 MB.
BROADCAST_DECISIONS = 500_000


def select_key_and_text(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the document key, text and any extra columns, replacing null text with an empty string."""
    return docs.select(
        "doc_id",
        expr("xxhash64(text) AS text_hash"),
        expr("ifnull(text, '') AS text"),
        *extra_cols,
    )


def extract_words(text: ColumnOrName, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with `keys` on the document key, preserving all columns."""
    return _join_decisions(docs, keys.select(*DOCUMENT_KEY), "left_anti")[0]


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `docs` with `keys` on the document key, preserving all columns."""
    return _join_decisions(docs, keys.select(*DOCUMENT_KEY), "left_semi")[0]


def repeat(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Emit each row `copies` times, or once if its document is not in `counts`."""
    joined, decision = _join_decisions(
        docs, counts.filter("copies != 1").select(*DOCUMENT_KEY, "copies"), "left"
    )
    copy_col = unique_column_name(joined, "copy")
    num_copies = coalesce(decision["copies"], lit(1)).cast("int")
    return (
        joined.withColumn(copy_col, explode(array_repeat(lit(0), num_copies)))
        .drop(copy_col)
        .drop(decision)
    )


def _join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Join on the document key, broadcasting the decisions if their row count allows and shuffling otherwise."""
    name = unique_column_name(docs, "decision")
    decision_df = materialize(decisions).select(struct("*").alias(name))
    decision = col(name)
    if decision_df.count() <= BROADCAST_DECISIONS:
        decision_df = broadcast(decision_df)
    join_condition = col("doc_id").eqNullSafe(decision["doc_id"]) & (
        xxhash64("text") == decision["text_hash"]
    )
    return docs.join(decision_df, join_condition, how), decision
