"""A blocked Bloom filter stored as a table.

Each value sets a few bits in a single 256-bit block, and each block is a row. Building the filter is an
aggregation and probing it is a join, so it never has to fit on one machine. With 16 values per block the
false positive rate is about 0.2%.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, expr

from bookmill import filesystem
from bookmill.operators.joins import skew_join

_VALUES_PER_BLOCK = 16
_WORD_COLUMNS = [f"word_{n}" for n in range(4)]


def _with_block_masks(df: DataFrame, column: str, block_count: int) -> DataFrame:
    """Add each value's `block` and one bitmask per word. Each mask sets two bits, selected by six hash bits each."""
    mask_exprs = (
        f"shiftleft(1L, int(_bits >> {12 * n} & 63)) | shiftleft(1L, int(_bits >> {12 * n + 6} & 63)) AS _{word}"
        for n, word in enumerate(_WORD_COLUMNS)
    )
    block_expr = f"pmod(xxhash64(1, {column}), {block_count}) AS block"
    return df.selectExpr("*", block_expr, f"xxhash64(2, {column}) AS _bits").selectExpr(
        "*", *mask_exprs
    )


@dataclass(frozen=True)
class BloomTable:
    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, column: str) -> "BloomTable":
        """Build a filter from a column's non-null values, sized by their approximate distinct count."""
        values = df.select(column).dropna()
        approx_distinct = values.agg(approx_count_distinct(column)).collect()[0][0]
        block_count = max(math.ceil(approx_distinct / _VALUES_PER_BLOCK), 1)
        word_aggs = (expr(f"bit_or(_{word}) AS {word}") for word in _WORD_COLUMNS)
        return cls(
            _with_block_masks(values, column, block_count)
            .groupBy("block")
            .agg(*word_aggs),
            block_count,
        )

    def save(self, path: str) -> None:
        self.blocks.write.parquet(f"{path}/blocks")
        filesystem.write_json(
            self.blocks.sparkSession,
            f"{path}/filter.json",
            {"block_count": self.block_count},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomTable":
        schema = ", ".join(f"{name} bigint" for name in ("block", *_WORD_COLUMNS))
        blocks = spark.read.schema(schema).parquet(f"{path}/blocks")
        return cls(blocks, **filesystem.read_json(spark, f"{path}/filter.json"))

    def screen(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Probe the filter and add a boolean `output_col`, with rare false positives and no false negatives."""
        all_bits_set = " AND ".join(
            f"({word} & _{word}) = _{word}" for word in _WORD_COLUMNS
        )
        probed = skew_join(
            _with_block_masks(df, column, self.block_count), self.blocks, "block"
        )
        return probed.selectExpr(
            *df.columns, f"ifnull({all_bits_set}, false) AS {output_col}"
        )
