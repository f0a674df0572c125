"""Window functions over ordered groups of any size.

A standard window processes an entire group in one task. This module uses a bounded sample to detect large groups
and choose range boundaries that split them into slices. Each slice is windowed independently, and a one-row
summary per slice carries counts, sums and lag/lead values across boundaries. Sampling only affects
partitioning; the results are identical to those of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    shiftrightunsigned,
    struct,
)

from bookmill.functions import ColumnOrName
from bookmill.scratch import materialize
from bookmill.session import get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.bookmill.minSliceRows"
_DEFAULT_SLICE_ROWS = 25_000
_MIN_SLICES = 4
# Caps the sample size and the number of boundaries and slice summaries, regardless of input size.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    Attributes:
        within: computes the local value within one slice.
        summary: aggregates a slice into the value that other slices need, given the sort key.
        carry: computes the value carried into a slice from its group's summaries.
        combine: computes the final value from the results of `within` and `carry`.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null column, from the group's first row through the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_position() -> SlicedWindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def lag_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the previous row's value of a non-null column, or null for the group's first row."""
    return SlicedWindowFunction(
        within=lag(value).over,
        summary=lambda order: max_by(value, order),
        carry=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def lead_value(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the next row's value of a non-null column, or null for the group's last row."""
    return SlicedWindowFunction(
        within=lead(value).over,
        summary=lambda order: min_by(value, order),
        carry=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def first(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the value of a non-null column in the group's first row."""
    return SlicedWindowFunction(
        within=lambda window: F.first(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: min_by(value, order),
        carry=lambda summary, window: F.first(summary).over(window),
        combine=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by `keys` and sorted ascending by the `order` columns, which must have no ties.

    Create it with `sized_for`, unless the groups are known to be small.

    Attributes:
        cuts: one row per large group, with its sorted slice boundaries in the array `_cuts`.
        search_depth: the number of binary search steps needed for one group's boundaries.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    search_depth: int = 0

    @classmethod
    def sized_for(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Count and sample `df` to choose slice boundaries.

        The result can be reused for derived DataFrames with a similar distribution.
        """
        row_count = df.count()
        rows_per_slice = int(
            df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS))
        )
        num_slices = min(row_count // rows_per_slice, _MAX_SLICES)
        if num_slices < _MIN_SLICES:
            return cls(keys, order)

        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample = df.select(*keys, struct(*order).alias("_cut")).sample(
            fraction=num_slices * stride / row_count, seed=1
        )
        boundaries = materialize(
            sample.withColumn(
                "_rank", row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
            )
            .filter(f"_rank % {stride} = 0")
            .groupBy(_null_safe_group_key(keys))
            .agg(expr("sort_array(collect_list(_cut)) AS _cuts"))
        )
        return (
            cls(keys, order)
            if boundaries.isEmpty()
            else cls(keys, order, boundaries, num_slices.bit_length())
        )

    def annotate(self, df: DataFrame, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function, named after its keyword argument."""
        if self.cuts is None:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.select(
                "*", *(fn.within(window).alias(name) for name, fn in window_fns.items())
            )

        sliced = self._slice(df)
        window = Window.partitionBy("_task", *self.keys, "_slice").orderBy(*self.order)
        output_cols = [
            fn.combine(fn.within(window), col(f"_carry.{name}")).alias(name)
            for name, fn in window_fns.items()
        ]
        # Assign a group's slices to consecutive partitions. With hash partitioning, collisions would cause skew.
        partitioned = sliced.withColumn(
            "_task", shiftrightunsigned(F.hash(*self.keys), 2) + col("_slice")
        )
        partitioned = partitioned.repartitionById(
            get_shuffle_partitions(df.sparkSession), "_task"
        )
        carries = broadcast(self._carries(sliced, window_fns))
        joined = partitioned.select("*", _null_safe_group_key(self.keys)).join(
            carries, ["_group", "_slice"], "left"
        )
        return joined.select(*df.columns, *output_cols)

    def _slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the count of its group's boundaries at or before a row, by binary search in generated code."""
        sliced = df.select("*", _null_safe_group_key(self.keys), expr("0 AS _slice"))
        sliced = sliced.join(broadcast(self.cuts), "_group", "left")
        for step in (2**power for power in reversed(range(self.search_depth))):
            reached_boundary = (
                f"get(_cuts, _slice + {step - 1}) <= struct({', '.join(self.order)})"
            )
            sliced = sliced.withColumn(
                "_slice", expr(f"_slice + if({reached_boundary}, {step}, 0)")
            )
        return sliced.selectExpr("*", "_cuts IS NOT NULL AS _large").drop(
            "_cuts", "_group"
        )

    def _carries(
        self, sliced: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        summaries = (
            sliced.filter("_large")
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    fn.summary(struct(*self.order)).alias(name)
                    for name, fn in window_fns.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_cols = (
            fn.carry(name, window).alias(name) for name, fn in window_fns.items()
        )
        return summaries.select(
            _null_safe_group_key(self.keys),
            "_slice",
            struct(*carry_cols).alias("_carry"),
        )


def _null_safe_group_key(keys: Sequence[str]) -> Column:
    """Pack the keys into a struct for use as a null-safe join key."""
    return struct(*keys).alias("_group")
