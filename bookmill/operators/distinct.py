"""Exact distinct counts of mostly consecutive integers, such as an arrival's sequence numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def count_in_blocks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count (`rows`), distinct count (`numbers`) and maximum (`greatest`) per key and block of 64 integers.

    Each block is a 64-bit bitmap, so partial aggregation reduces up to 64 distinct values to one row before the
    shuffle.
    """
    return df.groupBy(*keys, expr(f"{value_col} >> 6 AS block")).agg(
        expr("count(*) AS rows"),
        expr(f"bit_count(bit_or(1L << int({value_col} & 63))) AS numbers"),
        expr(f"max({value_col}) AS greatest"),
    )
