"""Key-based filtering for joining a small batch against large tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from bookmill.operators.joins import skew_join

LISTED_ROWS = 500
BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
# Maximum number of 64-bit words in the Bloom filter used when the key set is too large to broadcast.
_BLOOM_FILTER_WORDS = 2**19


class KeyFilter:
    """Filters tables by a batch's string keys. The key set is measured once, and its size determines the strategy.

    A small set becomes an IN predicate that lets Parquet skip row groups. A larger set is broadcast, which still
    drops non-matching rows before any shuffle. Above the broadcast limit, a Bloom filter is broadcast instead.
    Its size is bounded, so the false positive rate grows with the number of keys.
    """

    def __init__(self, df: DataFrame):
        row_bytes = f"octet_length(concat_ws('', {', '.join(df.columns)})) + {_ROW_OVERHEAD_BYTES}"
        self.count, total_bytes = df.selectExpr(
            "count(*)", f"ifnull(sum({row_bytes}), 0)"
        ).collect()[0]
        self.are_few = total_bytes <= BROADCAST_BYTES
        self.rows = df
        self._listed = (
            df.collect() if self.are_few and self.count <= LISTED_ROWS else None
        )

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter `df` by key. False positives are possible, so an exact join must follow."""
        if self._listed is not None:
            return df.filter(
                in_list_sql(key, {row[key] for row in self._listed} - {None})
            )
        if self.are_few:
            return df.join(broadcast(self.rows.select(key)), key, "left_semi")
        word_index = f"pmod(xxhash64({key}) >> 6, {_BLOOM_FILTER_WORDS})"
        bit_mask = f"(1L << int(xxhash64({key}) & 63))"
        bloom_filter = self.rows.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
        return df.join(
            broadcast(bloom_filter),
            expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0"),
            "left_semi",
        )

    def select(self, df: DataFrame, key: str) -> DataFrame:
        """Return exactly the rows of `df` whose key is in the batch."""
        return (
            self.narrow(df, key)
            if self.are_few
            else skew_join(df, self.rows.select(key).distinct(), key, "semi")
        )

    def as_lookup_side(self, df: DataFrame) -> DataFrame:
        """Hint `df`, which must be no larger than the key set, as the build side of its next join.

        This avoids sorting the other side and, if the keys are small enough to broadcast, shuffling it.
        """
        return df.hint("broadcast" if self.are_few else "shuffle_hash")

    def attach(self, df: DataFrame, key: str) -> DataFrame:
        """Inner join `df` with the batch rows. If they are small enough to broadcast, `df` is not shuffled."""
        if not self.are_few:
            return skew_join(df, self.rows, key, "inner")
        return (df if self._listed is None else self.narrow(df, key)).join(
            broadcast(self.rows), key
        )


def in_list_sql(column: str, values: Iterable[str]) -> str:
    """Build a SQL IN predicate. Values are hex-encoded so they can contain any character."""
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in sorted(values)
    )
    return f"{column} IN ({literals})" if literals else "false"
