"""Read the tables in a data folder with their declared schemas.

Each table is stored as `<name>.parquet`, either a file or a folder. If the data folder is also the root of a store,
tables managed by the store are read from it instead, so every report sees the ingest job's output.
"""

from pyspark.sql import DataFrame, SparkSession

from bookmill.schemas import BOOK_FILES, Table
from bookmill.sinks.store import Store
from bookmill.sources.books import Books, BookTable


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    snapshot = Store(spark, data_dir).snapshot()
    return (
        snapshot.read(table)
        if snapshot.holds(table)
        else read_parquet(spark, table_path(data_dir, table), table)
    )


def read_raw_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with the schema inferred from its files. Store tables always have the declared schema."""
    snapshot = Store(spark, data_dir).snapshot()
    return (
        snapshot.read(table)
        if snapshot.holds(table)
        else spark.read.parquet(table_path(data_dir, table))
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_exchange(spark: SparkSession, data_dir: str) -> BookTable:
    return BookTable(lambda: read_table(spark, data_dir, BOOK_FILES))


def read_books(spark: SparkSession, data_dir: str) -> Books:
    return read_exchange(spark, data_dir).open()
