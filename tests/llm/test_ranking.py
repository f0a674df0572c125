"""Tests for pairwise quality ranking. Low-quality texts are intentionally corrupted."""

import numpy as np
import pytest

from bookmill.llm.queries import quality_scores, read_corpus_table
from bookmill.llm.ranking import (
    classify_quality,
    fit_ranker,
    filter_by_quality,
    preferences_from_labels,
)
from tests.llm.support import make_documents_df, generate_text
from tests.support import get_executed_plan, collect_sorted_tuples


def generate_noisy_text(seed):
    """Generate text whose noise level increases with `seed % 10`."""
    return generate_text(seed).replace(" ", " ### ", 8 * (seed % 10))


@pytest.fixture(scope="module")
def ranker(spark):
    pairs = [
        (n, n + gap) for n in range(300) for gap in (1, 2) if n % 10 + gap < 10
    ] + [(None, 1), (1, 999)]
    docs_df = make_documents_df(
        spark, [(n, generate_noisy_text(n)) for n in range(300)]
    )
    return fit_ranker(docs_df, spark.createDataFrame(pairs, "winner long, loser long"))


def test_learns_global_ranking_from_pairs_of_similar_quality(ranker):
    strengths = np.array(
        [ranker.strength(generate_noisy_text(n).encode()) for n in range(1000, 1200)]
    ).reshape(-1, 10)
    assert (np.diff(strengths.mean(0)) < 0).all()
    assert (strengths[:, :-3] > strengths[:, 3:]).mean() > 0.98


@pytest.mark.parametrize("share", [0, 0.25, 1])
def test_rejects_requested_share(spark, ranker, share):
    docs_df = make_documents_df(
        spark, [(n, generate_noisy_text(n)) for n in range(2000, 2040)]
    )
    rows = sorted(
        classify_quality(docs_df, ranker, reject_share=share).collect(),
        key=lambda row: row.strength,
    )
    assert [row.kept for row in rows] == [rank >= 40 * share for rank in range(40)]
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in rows)


def test_default_threshold_rejects_only_low_quality_documents(spark, ranker):
    clean_rows = [(n, generate_noisy_text(n)) for n in range(3000, 3200, 10)]
    for rows, rejected_ids in (
        (clean_rows, []),
        ([*clean_rows, (9, generate_noisy_text(9))], [9]),
    ):
        classified_df = classify_quality(make_documents_df(spark, rows), ranker)
        assert [
            row.doc_id for row in classified_df.collect() if not row.kept
        ] == rejected_ids


def test_scores_edge_case_rows_and_keeps_ties_at_cutoff(spark, ranker):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 40_000)),
        *[(3, generate_noisy_text(9))] * 17,
    ]
    classified_rows = classify_quality(
        make_documents_df(spark, rows), ranker, reject_share=0.5
    ).collect()
    rows_by_id = {row.doc_id: row for row in classified_rows}
    assert (
        len(classified_rows) == 20
        and rows_by_id[1].score == rows_by_id[2].score
        and 0 <= rows_by_id[None].score <= 1
    )
    assert all(row.kept for row in classified_rows if row.doc_id == 3)
    assert classify_quality(
        make_documents_df(spark, []), ranker, reject_share=0.5
    ).isEmpty()


@pytest.mark.parametrize("share", [None, 0.4])
def test_filter_matches_classification_without_shuffle(spark, ranker, share):
    rows = [
        *((n, generate_noisy_text(n)) for n in range(4000, 4030)),
        (1, None),
        (2, ""),
        (None, generate_noisy_text(0)),
        (4000, generate_noisy_text(4000)),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'theirs' AS level")
    filtered_df = filter_by_quality(docs_df, ranker, share)
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        classify_quality(docs_df, ranker, share).filter("kept"), "doc_id"
    )
    assert filtered_df.columns == docs_df.columns and set() < set(
        filtered_df.collect()
    ) < set(docs_df.collect())
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_preference_pairs_are_capped_and_rank_positive_over_negative(spark):
    labels_df = spark.range(1000).selectExpr(
        "id AS doc_id", "nullif(id % 3, 2) AS label"
    )
    pairs = preferences_from_labels(labels_df, max_per_class=50, rivals=3).collect()
    assert len(set(pairs)) == len(pairs) == 150 and all(
        (a % 3, b % 3) == (1, 0) for a, b in pairs
    )


def test_single_class_training_data_rejects_nothing(spark):
    docs_df = make_documents_df(spark, [(n, generate_noisy_text(n)) for n in range(5)])
    labels_df = spark.createDataFrame(
        [(0, 1), (1, None), (None, 0)], "doc_id long, label int"
    )
    classified_df = classify_quality(
        docs_df, fit_ranker(docs_df, preferences_from_labels(labels_df))
    )
    assert [row.kept for row in classified_df.collect()] == [True] * 5


def test_predicts_held_out_labels(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_recall
        )
