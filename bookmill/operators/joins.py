"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bookmill.session import get_shuffle_partitions

_KEY_HASH = "_key_hash"


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join in which adaptive query execution (AQE) can always split a hot key of `left` across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. Joining a DataFrame to its own aggregate, or grouping by the key afterwards, breaks these
    conditions. Adding a hash of the keys as an extra join key forces dedicated shuffles, so both conditions hold.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = f"xxhash64({', '.join(keys)}) AS {_KEY_HASH}"
    joined = left.selectExpr("*", key_hash).join(
        right.selectExpr("*", key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, share: int = 32
) -> DataFrame:
    """Perform a salted inner equi-join for keys with very high fan-out.

    AQE splits a join by input size, so it misses small inputs that produce a huge output.
    Each key's `right` rows are salted by `spread_by` into buckets of about `share` rows, and its `left` rows
    are replicated once per bucket.
    """
    hot_keys = (
        right.groupBy(key)
        .agg(expr(f"ceil(count(*) / {share}) AS _shares"))
        .filter("_shares > 1")
    )
    if hot_keys.isEmpty():
        return skew_join(left, right, key, "inner")
    salted = skew_join(right, hot_keys, key).selectExpr(
        *right.columns, f"pmod(xxhash64({spread_by}), ifnull(_shares, 1)) AS _share"
    )
    replicated = skew_join(left, hot_keys, key).selectExpr(
        *left.columns, "explode(sequence(0, ifnull(_shares, 1) - 1)) AS _share"
    )
    # An explicit partition count prevents AQE from coalescing the small inputs back into a few tasks.
    replicated, salted = (
        side.repartition(get_shuffle_partitions(left.sparkSession), key, "_share")
        for side in (replicated, salted)
    )
    return replicated.join(salted, [key, "_share"]).drop("_share")
