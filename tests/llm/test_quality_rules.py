"""Tests for quality rules and outlier detection. Low-quality texts are intentionally corrupted."""

import numpy as np
import pytest

from bookmill.llm.covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_mcd,
    with_distances,
)
from bookmill.llm.quality_rules import apply_quality_rules, text_statistics
from bookmill.llm.queries import quality_outliers, read_corpus_table
from bookmill.scratch import materialize
from tests.llm.support import assert_matches_sql, make_documents_df, generate_text
from tests.support import get_executed_plan, collect_sorted_tuples


def reference_mcd_distances(points, support_fraction=0.75):
    """Return squared Mahalanobis distances from an MCD fit using exact concentration steps and random restarts."""
    n_features = points.shape[1]
    subset_size = int(np.ceil(support_fraction * len(points)))
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )
    candidates = []
    for seed in range(20):
        subset = np.random.default_rng(seed).choice(points, n_features + 1)
        for _ in range(40):
            covariance = consistency_factor * np.cov(subset.T, bias=True) + np.eye(
                n_features
            )
            centred = points - subset.mean(0)
            distances = (centred @ np.linalg.inv(covariance) * centred).sum(1)
            subset = points[distances.argsort()[:subset_size]]
        candidates.append((np.linalg.det(covariance), seed, distances))
    return min(candidates)[2]


def test_chi_square_quantiles_match_tabulated_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.999, 5),
    ] == pytest.approx([7.3778, 20.515], abs=1e-3)


def test_mcd_is_robust_to_outlier_masking(spark, tmp_path):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal(
        [0, 0, 0], [[100, 80, 0], [80, 100, 0], [0, 0, 25]], 1600
    )
    groups = {
        "masked": np.vstack([inliers, rng.normal([25, -25, 0], 3, (400, 3))]),
        "flat": np.column_stack([rng.normal(500, 10, (600, 2)), np.full(600, 7.0)]),
    }
    rows = [
        (name, n, *map(float, point))
        for name, points in groups.items()
        for n, point in enumerate(points)
    ]
    points_df = materialize(
        spark.createDataFrame(
            rows, "group string, n int, x0 double, x1 double, x2 double"
        )
    )
    distance_rows = (
        with_distances(
            points_df, fit_mcd(points_df, 3, str(tmp_path), tolerance=1e-3), 3
        )
        .orderBy("n")
        .collect()
    )
    distances_by_group = {
        name: np.array([row.distance2 for row in distance_rows if row.group == name])
        for name in groups
    }
    for name, distances in distances_by_group.items():
        assert np.sqrt(distances) == pytest.approx(
            np.sqrt(reference_mcd_distances(groups[name])), rel=0.15, abs=0.2
        )
    is_outlier = distances_by_group["masked"] > chi_square_quantile(0.999, 3)
    assert is_outlier[1600:].all() and is_outlier[:1600].mean() < 0.005


def test_computes_text_statistics_without_shuffle(spark):
    texts = [
        None,
        "",
        "a a a",
        "a a a a",
        "x a b c y a b c",
        "Up #1\n\n \nUp #1\nUp #1 \n\n",
        "É\xa0😀\x0b<b>",
    ]
    stats_df = text_statistics(make_documents_df(spark, enumerate(texts)))
    assert "Exchange" not in get_executed_plan(stats_df)
    assert collect_sorted_tuples(
        stats_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == [
        (0, 0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0, 0),
        (2, 3, 3, 0, 0, 0),
        (3, 4, 4, 0, 0, 4),
        (4, 8, 8, 0, 0, 6),
        (5, 6, 12, 3, 1, 6),
        (6, 2, 6, 2, 0, 0),
    ]


def test_detects_outliers_per_group(spark):
    def generate_tabular_text(seed):
        return generate_text(seed).replace(" ", " | ")

    rows = [
        *((n, generate_text(n), "en", "news") for n in range(60)),
        *((100 + n, generate_tabular_text(n), "en", None) for n in range(60)),
        *((200 + n, generate_text(n, lang="fr"), None, f"blog {n}") for n in range(60)),
        *[(900, generate_tabular_text("a"), "en", "news")] * 2,
        (901, generate_text("b"), "en", None),
        (902, generate_text("c", lang="fr").upper(), None, "blog 1"),
        (903, None, "en", "news"),
        (904, generate_text("d", 49), "en", "news"),
        (None, generate_text("e", 30_000), "en", "news"),
    ]
    result_df = apply_quality_rules(make_documents_df(spark, rows))
    assert result_df.count() == len(rows)
    rejected = collect_sorted_tuples(
        result_df.filter("NOT kept"), "doc_id", "base_failed"
    )
    assert rejected == [
        (900, False),
        (900, False),
        (901, False),
        (902, False),
        (903, True),
        (904, True),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1).upper()), (2, "short")]],
    ids=["empty", "two rows"],
)
def test_small_corpus_uses_only_fixed_thresholds(spark, rows):
    assert (
        collect_sorted_tuples(
            apply_quality_rules(make_documents_df(spark, rows)), "doc_id", "kept"
        )
        == [(1, True), (2, False)][: len(rows)]
    )


def test_sample_results_match_reference_sql_and_labels(spark, sample_dir):
    result_df = quality_outliers(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, "text_statistics")
    rows = (
        result_df.filter("NOT base_failed")
        .join(read_corpus_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.kept == label for row in rows if row.quality == label]) > 0.97
        )
