"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from bookmill.catalog import REPORTS
from bookmill.operators.parsing import entries_of
from bookmill.operators.wanted import KeyFilter
from bookmill.plans.duplicates import similar
from bookmill.plans.exchange.catalogue import scan_records
from bookmill.schemas import BOOK_FILES, TX_ENTRY
from bookmill.session import configured
from bookmill.sources.books import Books
from bookmill.sources.tables import read_table
from tests.support import NO_BROADCAST_CONF, make_entry_row, get_executed_plan, make_df


@pytest.fixture(scope="module")
def wide_scan(spark, sample_dir):
    return Books(read_table(spark, sample_dir, BOOK_FILES), concentrated=False)


@pytest.mark.parametrize(
    "read",
    [
        scan_records,
        Books.profiles,
        lambda books: entries_of(books.pieces()).filter("amount > 0"),
    ],
    ids=["numbering", "profiling", "parsing"],
)
def test_books_are_split_once_and_never_shuffled(wide_scan, read):
    plan = get_executed_plan(read(wide_scan))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("split(") == 1


@pytest.mark.parametrize(
    "name", ["header_parse", "book_length_profile", "amount_reconciliation"]
)
def test_row_wise_reports_do_not_shuffle(spark, sample_dir, name):
    assert "Exchange" not in get_executed_plan(REPORTS[name](spark, sample_dir))


def test_duplicate_scan_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = get_executed_plan(REPORTS["in_file_duplicates"](spark, sample_dir))
    assert (
        "ReadSchema: struct<arrival_id:string,sequence:int,content_hash:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(content_hash)]" in plan
    assert plan.count("Exchange") == 1


def test_small_batch_key_filter_is_pushed_down(spark, sample_dir):
    files_df = read_table(spark, sample_dir, BOOK_FILES)
    key_filter = KeyFilter(
        files_df.select("input_file").orderBy("input_file").limit(20)
    )
    filtered_df = key_filter.narrow(files_df, "input_file")
    assert "PushedFilters: [In(input_file" in get_executed_plan(filtered_df)
    assert filtered_df.count() == 20


def test_top_creditors_are_limited_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(REPORTS["top_creditors"](spark, sample_dir)),
    )


def count_wide_row_shuffles(df) -> int:
    """Count the shuffles of full entry rows or raw records in the physical plan."""

    def count_in_subtree(node):
        children = node.children()
        is_wide_shuffle = node.nodeName() == "Exchange" and re.search(
            "debtor_name|record_text", node.schema().toDDL()
        )
        return bool(is_wide_shuffle) + sum(
            count_in_subtree(children.apply(n)) for n in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    return count_in_subtree(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


@pytest.mark.parametrize(
    ("name", "in_report"),
    [
        ("staged_entry_upsert", 0),
        ("stream_entry_upsert", 0),
        ("reprocess_stored_arrivals", 0),
        ("amount_rescale", 0),
        ("book_diff", 1),
    ],
)
def test_wide_rows_are_shuffled_at_most_once_per_step(
    spark, sample_dir, monkeypatch, name, in_report
):
    shuffles_per_write = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args):
        shuffles_per_write.append(count_wide_row_shuffles(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with configured(spark, NO_BROADCAST_CONF):
        assert count_wide_row_shuffles(REPORTS[name](spark, sample_dir)) == in_report
    assert max(shuffles_per_write) <= 1


def test_hot_hash_candidates_are_distributed_across_partitions(spark, monkeypatch):
    book_count = 2000
    partition_sizes = []
    original_candidates = similar._candidates

    def candidates_spy(*args):
        candidates_df = original_candidates(*args)
        partition_sizes.extend(
            row["count"]
            for row in candidates_df.groupBy(spark_partition_id()).count().collect()
        )
        return candidates_df

    monkeypatch.setattr(similar, "_candidates", candidates_spy)
    entries = [
        make_entry_row(str(n), sequence, content_hash=value)
        for n in range(book_count)
        for sequence, value in enumerate(["x", "y", str(n)])
    ]
    with configured(spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": 16}):
        pair_counts_df = (
            similar.find_similar_arrivals(make_df(spark, TX_ENTRY, entries))
            .groupBy("shared", "similarity")
            .count()
        )
        assert pair_counts_df.collect() == [
            (2, 0.5, book_count * (book_count - 1) // 2)
        ]
    assert max(partition_sizes) <= sum(partition_sizes) / 4
