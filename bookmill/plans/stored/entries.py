"""Join stored entries to their arrival headers."""

from pyspark.sql import DataFrame

from bookmill.operators.joins import skew_join

# Rows beyond the declared count are stale entries from an earlier, longer version of the book.
IS_DECLARED = "sequence BETWEEN 1 AND tx_count"


def with_header_columns(
    entries_df: DataFrame, headers_df: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add header columns, given as SQL expressions, to each entry. By default, entries without a header are dropped."""
    return skew_join(
        entries_df, headers_df.selectExpr("arrival_id", *columns), "arrival_id", how
    )
