import os
import random

import pytest

from bookmill.llm import decontamination
from bookmill.llm.decontamination import (
    find_benchmark_items,
    drop_contaminated_documents,
)
from bookmill.llm.queries import benchmark_leaks
from tests.llm.support import (
    assert_matches_sql,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_tuples


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


def shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize(("percent", "block_bytes"), [(80, 1 << 20), (50, 6000)])
def test_search_matches_brute_force(spark, percent, block_bytes):
    rng = random.Random(1)

    def generate_words(count):
        return [f"w{rng.randrange(500)}" for _ in range(count)]

    def perturb(item):
        truncated = item[: len(item) - rng.randrange(len(item) // 3 + 1)]
        split_index = rng.randrange(len(truncated))
        return rng.choice(
            [
                truncated,
                truncated[split_index:] + generate_words(300) + truncated[:split_index],
            ]
        )

    items = [
        generate_words(size) for size in [5, 6, 9, 14, 20, 21, 36, 37, 70, 300] * 5
    ]
    docs = [
        " ".join(
            generate_words(rng.choice([0, 30, 3000]))
            + perturb(item)
            + generate_words(20)
        )
        for item in items * 6
    ]
    items = [" ".join(item) for item in items]
    benchmark_shingles = list(map(shingles, items))
    expected = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, docs))
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    ]
    tables = make_documents_df(spark, enumerate(docs)), make_benchmark_df(
        spark, enumerate(items)
    )
    matches = find_benchmark_items(
        *tables, min_containment=percent / 100, block_bytes=block_bytes
    )
    assert (
        collect_sorted_tuples(
            matches, "doc_id", "item_id", "item_shingles", "shared_shingles"
        )
        == expected
    )
    assert matches.selectExpr("avg(abs(estimate - containment))").first()[0] < 0.1
    assert 50 < len(expected) < 280 and any(
        100 * shared == percent * size for *_, size, shared in expected
    )

    clean_docs = drop_contaminated_documents(
        *tables, min_containment=percent / 100, block_bytes=block_bytes
    )
    assert sorted(row.doc_id for row in clean_docs.collect()) == sorted(
        {*range(len(docs))} - {row[0] for row in expected}
    )
    assert clean_docs.columns == tables[
        0
    ].columns and "Exchange" not in get_executed_plan(clean_docs)


def test_handles_edge_case_rows(spark):
    question = "Which Straße, then, leads to the made-up mill?"
    items = [
        (1, question),
        (1, question),
        (2, question),
        (None, "blue otter"),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    rows = [
        *[(1, f"{generate_text(1, 40_000)} {question.upper().replace(' ', '!! ')}")]
        * 2,
        (None, "a Blue\notter"),
        (3, "blue sea otter"),
        (4, None),
        (5, ""),
    ]
    matches = find_benchmark_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_sorted_tuples(matches, "doc_id", "item_id", "containment") == [
        (None, None, 1),
        (1, 1, 1),
        (1, 2, 1),
    ]
    clean_docs = drop_contaminated_documents(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_sorted_tuples(clean_docs, "doc_id", "text") == rows[3:]
    assert drop_contaminated_documents(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).count() == len(rows)
    assert find_benchmark_items(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    ).isEmpty()
    assert find_benchmark_items(
        make_documents_df(spark, []), make_benchmark_df(spark, items)
    ).isEmpty()


def test_items_are_hashed_on_executors_and_join_fallback_matches_broadcast(
    spark, monkeypatch
):
    texts = [
        generate_text(n, size) for n, size in enumerate([3, 5, 9, 24, 70, 300] * 4)
    ]
    items = make_benchmark_df(
        spark, [*enumerate(texts), (None, texts[3]), (98, None), (99, "?!")]
    )
    rows = [
        (n, f"{generate_text(-n - 1)} {text[: len(text) * (10 - n // 6) // 10]}")
        for n, text in enumerate(texts)
    ]
    docs = make_documents_df(
        spark,
        [
            *rows,
            rows[10],
            (None, rows[10][1]),
            (50, " ".join(texts[:6])),
            (51, None),
            (52, ""),
        ],
    )
    driver_pid = os.getpid()
    real_hashes = decontamination.hashes
    real_collect = type(docs).collect
    collected = []

    def hash_on_executor_only(shingled):
        if os.getpid() == driver_pid:
            raise AssertionError("an item was signed outside a task")
        return real_hashes(shingled)

    def collect_spy(df):
        collected.extend(result := real_collect(df))
        return result

    monkeypatch.setattr(decontamination, "hashes", hash_on_executor_only)
    expected = collect_sorted_tuples(find_benchmark_items(docs, items))
    with monkeypatch.context() as patch:
        patch.setattr(type(docs), "collect", collect_spy)
        matches = find_benchmark_items(docs, items, broadcast_bytes=0)
    assert len(collected) < len(texts) / 2
    assert collect_sorted_tuples(matches) == expected

    contaminated_ids = {row.doc_id for row in matches.collect()}
    assert {None, 0, 10, 50} <= contaminated_ids and 23 not in contaminated_ids
    clean_docs = drop_contaminated_documents(docs, items, broadcast_bytes=0)
    assert sorted(clean_docs.collect()) == sorted(
        row for row in docs.collect() if row.doc_id not in contaminated_ids
    )


def test_sample_benchmark_leaks_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_leaks(spark, sample_dir), sample_dir, "benchmark_leaks"
    )
