"""Schema validation and text column profiling for the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, octet_length, when

from bookmill.functions.text import strip
from bookmill.schemas import ENTRY_LINEAGE_COLUMNS, TX_ENTRY, TX_HEADER, Table
from bookmill.sources.tables import read_raw_table


class SchemaMismatch(ValueError):
    """Raised when a stored table does not match its expected schema."""


def check_schema(df: DataFrame, table: Table) -> None:
    """Require every non-lineage column and reject a flow column, which is redundant as each route has its own store."""
    missing = [
        name
        for name in table.columns
        if name not in df.columns and name not in ENTRY_LINEAGE_COLUMNS
    ]
    if missing:
        raise SchemaMismatch(f"{table.name} lacks {', '.join(missing)}")
    if "flow" in map(str.lower, df.columns):
        raise SchemaMismatch(f"{table.name} must not have a flow column")


def profile_text_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return one profile row per text column. Each distinct value is evaluated once and weighted by its frequency."""
    text_columns = [
        name
        for name, dtype in table.columns.items()
        if dtype == "string" and name not in ENTRY_LINEAGE_COLUMNS
    ]
    value_counts = (
        df.unpivot([], text_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    value = col("value")
    profile = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        count_where(value.isNull()).alias("null_values"),
        count_where(strip(value) == "").alias("blank_values"),
        count_where(strip(value) != value).alias("padded_values"),
        count_where(octet_length(value) > length(value)).alias("non_ascii_values"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )
    columns_df = df.sparkSession.range(1).select(
        explode(lit(text_columns)).alias("column_name")
    )
    return (
        columns_df.join(profile, "column_name", "left")
        .fillna(
            0,
            [
                name
                for name in profile.columns
                if name not in ("column_name", "max_length")
            ],
        )
        .select(lit(table.name).alias("table_name"), "*")
    )


def stored_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both stored schemas, and profile each text column for nulls, blanks, padding and non-ASCII values."""
    profiles = []
    for table in (TX_HEADER, TX_ENTRY):
        df = read_raw_table(spark, data_dir, table)
        check_schema(df, table)
        profiles.append(profile_text_columns(df, table))
    return reduce(DataFrame.union, profiles)
