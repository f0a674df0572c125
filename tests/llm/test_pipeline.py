from collections import Counter

import pytest

import corpus_pipeline
from bookmill.llm import documents as decisions
from bookmill.llm.queries import SHARDS, read_corpus_table
from bookmill.scratch import materialize
from bookmill.session import configured
from tests.llm.support import make_documents_df
from tests.support import NO_BROADCAST_CONF, get_executed_plan, collect_sorted_tuples


def run_stages(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    corpus_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    benchmark_texts = [
        row.text for row in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    high_quality_df = (
        corpus_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND n_chars > 800")
        .select("text")
        .distinct()
    )
    clean_texts = [
        text
        for (text,) in collect_sorted_tuples(high_quality_df)
        if not any(item[:25] in text or item[-25:] in text for item in benchmark_texts)
    ]
    # Inject synthetic cases: corrupted text, duplicates, benchmark contamination, and rows with nulls.
    injected_rows = [
        (900, clean_texts[0].replace(" ", "### ")),
        (901, clean_texts[1]),
        (2, clean_texts[2]),
        (902, f"{clean_texts[79]}\n{benchmark_texts[0]}"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(clean_texts[:78]),
            *injected_rows,
            (None, clean_texts[78], None, None),
            (903, None),
            (904, ""),
        ],
    )

    *filtered_dfs, sharded_df = run_stages(spark, docs_df, sample_dir)
    assert all(stage_df.columns == docs_df.columns for stage_df in filtered_dfs)
    id_counts = [
        Counter(row.doc_id for row in stage_df.collect() if row.text)
        for stage_df in (docs_df, *filtered_dfs, sharded_df)
    ]
    dropped = [before - after for before, after in zip(id_counts, id_counts[1:])]
    assert dropped[:3] == [{900: 1}, {901: 1, 2: 1}, {902: 1}]
    assert 10 < dropped[3].total() < 60 and id_counts[5] == id_counts[4] <= id_counts[3]
    assert set(collect_sorted_tuples(sharded_df, "copies", "bucket")) == {
        ("theirs", "theirs")
    }


def test_every_stage_handles_empty_input(spark, sample_dir):
    assert all(
        stage_df.isEmpty()
        for stage_df in run_stages(spark, make_documents_df(spark, []), sample_dir)
    )


def test_pipeline_outputs_balanced_shards_of_distinct_texts(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert len({row.text for row in rows}) == len(rows) > 300
    assert sorted(row.slot * SHARDS + row.shard for row in rows) == list(
        range(len(rows))
    )


@pytest.mark.parametrize("limit", [0, 10], ids=["shuffled", "broadcast"])
def test_shuffle_and_broadcast_joins_apply_decisions_identically(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(decisions, "BROADCAST_DECISIONS", limit)
    docs_df = make_documents_df(
        spark, [(None, "a"), (None, None), (1, "a"), (1, "bb"), (2, "")]
    )
    decisions_df = (
        decisions.select_key_and_text(docs_df)
        .filter("text != 'a'")
        .selectExpr("*", "length(text) AS copies")
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert (
            "Broadcast" in get_executed_plan(decisions.without(docs_df, decisions_df))
        ) == bool(limit)
        assert collect_sorted_tuples(
            decisions.without(docs_df, decisions_df), "doc_id", "text"
        ) == [(None, "a"), (1, "a")]
        assert collect_sorted_tuples(
            decisions.repeat(docs_df, decisions_df), "doc_id", "text"
        ) == [(None, "a"), (1, "a"), (1, "bb"), (1, "bb")]
