"""Bloom filter pre-check for incoming payments that may already be stored."""

from pyspark.sql import DataFrame, SparkSession

from bookmill.operators.bloom import BloomTable
from bookmill.operators.parsing import entries_of
from bookmill.schemas import TX_ENTRY
from bookmill.scratch import new_scratch_path
from bookmill.sources.books import Books
from bookmill.sources.tables import read_books, read_table


def screen_books(books: Books, bloom_filter: BloomTable) -> DataFrame:
    details = entries_of(books.pieces()).select(
        "input_file", "sequence", "content_hash"
    )
    return bloom_filter.screen(details, "content_hash", "maybe_stored")


def approx_stored_hash_screen(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Screen detail records against a saved Bloom filter of stored hashes, so only possible duplicates need a lookup."""
    folder = folder or new_scratch_path(spark, "hash-filter")
    BloomTable.build(read_table(spark, data_dir, TX_ENTRY), "content_hash").save(folder)
    return screen_books(read_books(spark, data_dir), BloomTable.load(spark, folder))
