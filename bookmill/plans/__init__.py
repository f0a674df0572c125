"""Batch jobs and reports.

Each module provides DataFrame transformations and, for each report, a (spark, data_dir) entry point that reads
the tables from a data directory. Entry points never modify that directory: output is written to a new
directory under `spark.checkpoint.dir`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookmill.schemas import Table
from bookmill.scratch import new_scratch_path
from bookmill.sinks.store import Store
from bookmill.sources.tables import read_table


def create_working_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store on shared storage, seeded with copies of the given tables with `action` cleared."""

    def read_seed_data(table: Table) -> DataFrame:
        df = table.complete(read_table(spark, data_dir, table).drop("action"))
        # Repartition entries if the scan would leave most cores idle. This also parallelizes later rewrites.
        parallelism = spark.sparkContext.defaultParallelism
        needs_repartition = (
            table.indexed and 2 * df.rdd.getNumPartitions() < parallelism
        )
        return df.repartition(parallelism, table.key[0]) if needs_repartition else df

    store = Store(spark, new_scratch_path(spark, "store"))
    store.load({table: partial(read_seed_data, table) for table in tables})
    return store
