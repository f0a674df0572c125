"""A reproducible shuffle into shards of equal row counts, in built-in expressions only.

Rows are numbered from 0, and a keyed Feistel network permutes those numbers. The network works on the smallest
square that holds them; a number that lands beyond the last row is sent through again until it is back in range
(cycle walking: Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Shard and slot are remainder and
quotient of the permuted number, so either can be computed from the other side without a table.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    when,
    xxhash64,
)

from bookmill.llm.documents import unique_column_name
from bookmill.scratch import materialize

# Part of the numbering, and so fixed: it must not follow the size of the cluster. It also bounds the offset table.
_BUCKETS = 16_384
_MIN_HOT_KEY_ROWS = 256
_FEISTEL_STEPS = 6
_MAX_CYCLE_WALK_STEPS = 64


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random one-to-one map of the numbers from 0 to `size` - 1, chosen by `seed`."""

    size: int
    seed: int = 0

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def forward(self, number: Column) -> Column:
        def step(value: Column, key: Column) -> Column:
            left, right = self._halves(value)
            return right * self._side + pmod(
                left + self._scramble(right, key), self._side
            )

        return self._walk(number, sequence(lit(1), lit(_FEISTEL_STEPS)), step)

    def backward(self, position: Column) -> Column:
        def step(value: Column, key: Column) -> Column:
            left, right = self._halves(value)
            return (
                pmod(right - self._scramble(left, key), self._side) * self._side + left
            )

        return self._walk(position, sequence(lit(_FEISTEL_STEPS), lit(1)), step)

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._side), value % self._side

    def _scramble(self, half: Column, key: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("long"), key, half), self._side)

    def _walk(
        self, start: Column, keys: Column, step: Callable[[Column, Column], Column]
    ) -> Column:
        """A walk visits each spare number at most once. Where those are many, under 1 in 16 numbers is spare."""

        def network(value: Column) -> Column:
            return aggregate(keys, value, step)

        return aggregate(
            array_repeat(lit(0), min(self._side**2 - self.size, _MAX_CYCLE_WALK_STEPS)),
            network(start.cast("long")),
            lambda value, _: when(value < self.size, value).otherwise(network(value)),
            lambda value: when(value < self.size, value).otherwise(
                raise_error("the walk did not end; reseed")
            ),
        )


def assign_shards(
    rows: DataFrame, shards: int, key: Sequence[str] = ("doc_id", "text"), seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, replacing any columns of those names. Every row stays whole, with all its other columns.

    Shard sizes are at most one row apart, and slots run from 0 without gaps. The result depends on the set of keys
    and the seed, not on how the input is ordered or partitioned. Null is a key value like any other, and rows that
    tie on `key` each get a place of their own. No rows give no rows. The input is read twice, so it must be stable.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    number = unique_column_name(rows, "number")
    position = unique_column_name(rows, "position")
    numbered, total = number_rows(rows, key, number)
    return (
        numbered.withColumn(position, Permutation(total, seed).forward(col(number)))
        .withColumns(
            {
                "shard": (col(position) % shards).cast("int"),
                "slot": _integer_divide(col(position), shards),
            }
        )
        .drop(number, position)
    )


def number_rows(
    rows: DataFrame, key: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Add a gapless row number, and count the rows. Each hash bucket is numbered by itself, from its offset."""
    bucket = unique_column_name(rows, "bucket")
    offset = unique_column_name(rows, "offset")
    dealt = rows.withColumn(bucket, pmod(xxhash64(*key), _BUCKETS))
    sizes = materialize(dealt.groupBy(bucket).count())
    total, largest = sizes.selectExpr(
        "ifnull(sum(count), 0)", "ifnull(max(count), 0)"
    ).first()
    limit = max(4 * total // _BUCKETS, _MIN_HOT_KEY_ROWS)
    if largest > limit:
        dealt = _salt_hot_keys(dealt, xxhash64(*key), bucket, limit)
        sizes = materialize(dealt.groupBy(bucket).count())
    before = F.sum("count").over(Window.orderBy(bucket)) - col("count")
    offsets = broadcast(sizes.select(bucket, before.alias(offset)))
    within = row_number().over(Window.partitionBy(bucket).orderBy(*key)) - 1
    return (
        dealt.join(offsets, bucket)
        .withColumn(name, col(offset) + within)
        .drop(bucket, offset),
        total,
    )


def _salt_hot_keys(
    dealt: DataFrame, key_hash: Column, bucket: str, limit: int
) -> DataFrame:
    """Deal the rows of each key that has more than `limit`, which 4,096 keys can at most, over buckets of their own.

    Rows that tie may go to any of them, so the deal is written down before it is counted.
    """
    name = unique_column_name(dealt, "crowd")
    crowd = col(name)
    crowds = dealt.groupBy(key_hash.alias("hash")).count().filter(f"count > {limit}")
    placed = crowds.selectExpr("hash", f"ceil(count / {limit}) AS buckets").selectExpr(
        f"struct(hash, buckets, {_BUCKETS} + sum(buckets) OVER (ORDER BY hash) - buckets AS first) AS {name}"
    )
    own_bucket = crowd["first"] + pmod(
        xxhash64(monotonically_increasing_id()), crowd["buckets"]
    )
    marked = dealt.join(broadcast(placed), key_hash == crowd["hash"], "left")
    return materialize(
        marked.withColumn(bucket, coalesce(own_bucket, bucket)).drop(name)
    )


def sort_by_shard(sharded: DataFrame, run_slots: int = 256) -> DataFrame:
    """Lay rows out for writing, sorted by shard and slot in runs of consecutive slots. Many tasks share a shard."""
    return sharded.repartition(
        "shard", _integer_divide(col("slot"), run_slots)
    ).sortWithinPartitions("shard", "slot")


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
