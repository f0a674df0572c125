import numpy as np
import pytest

from bookmill.llm.domains import domain_posteriors, fit_domain_model
from bookmill.llm.mixing import mix_to_targets
from bookmill.llm.queries import (
    DOMAIN_WEIGHTS,
    MIN_TOKEN_SHARE,
    domain_mixture,
    read_corpus_table,
)
from tests.llm.support import make_documents_df, generate_text


def make_posteriors_df(spark, token_counts, posteriors):
    rows = [
        (n, 0, int(count), list(map(float, posterior)))
        for n, (count, posterior) in enumerate(zip(token_counts, posteriors))
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text_hash long, n_tokens long, posterior array<double>"
    )


def test_posteriors_are_soft_and_null_or_empty_text_gets_prior(spark):
    languages = ["en", "fr", "fr", "es"]
    train_df = make_documents_df(
        spark,
        [(n, generate_text(n, 300, languages[n % 4])) for n in range(160)]
        + [(160, None)],
    )
    labels = [(n, languages[n % 4]) for n in range(161)] + [
        (0, "en"),
        (None, "en"),
        (1, None),
    ]
    model = fit_domain_model(
        train_df,
        spark.createDataFrame(labels, "doc_id long, domain string"),
        ["en", "fr"],
    )
    rows = [
        (1, generate_text("a", 30_000)),
        *[(2, generate_text("b", 50, "fr"))] * 2,
        (3, f"{generate_text('c', 200)} {generate_text('d', 200, 'fr')}"),
        (None, None),
        (5, ""),
    ]
    actual = {
        row.doc_id: row
        for row in domain_posteriors(make_documents_df(spark, rows), model).collect()
    }
    assert {doc_id: row.n_tokens for doc_id, row in actual.items()} == {
        1: 30_000,
        2: 100,
        3: 400,
        None: 0,
        5: 0,
    }
    assert (
        actual[1].posterior[0] > 0.99
        and actual[2].posterior[1] > 0.99
        and 0.1 < actual[3].posterior[0] < 0.9
    )
    assert (
        actual[None].posterior
        == actual[5].posterior
        == pytest.approx([42 / 123, 81 / 123])
    )


def test_sampling_rates_meet_targets_with_minimal_adjustment(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(0, 500, 4000)
    posteriors = rng.dirichlet([0.3, 0.1, 0.05], 4000)
    mixture = mix_to_targets(
        make_posteriors_df(spark, token_counts, posteriors), [2, 1, 1]
    )
    rates, copies = np.array(
        mixture.rates.orderBy("doc_id").select("rate", "copies").collect()
    ).T
    domain_tokens = (posteriors * token_counts[:, None]).T
    targets = token_counts.sum() * np.array([0.5, 0.25, 0.25])
    closed_form = 1 + posteriors @ np.linalg.solve(
        domain_tokens @ posteriors, targets - domain_tokens.sum(1)
    )
    assert rates == pytest.approx(closed_form, abs=1e-3)
    assert mixture.expected == pytest.approx(targets, rel=1e-3)
    assert (
        np.abs(copies - rates) < 1
    ).all() and domain_tokens @ copies == pytest.approx(targets, rel=0.05)


def test_rates_are_clipped_to_bounds_for_infeasible_targets(spark):
    posteriors = [[1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0.5, 0, 0.5, 0]]
    mixture = mix_to_targets(
        make_posteriors_df(spark, [800, 100, 100, 0], posteriors),
        [2, 2, 0, 1],
        max_rate=2,
    )
    assert [
        row.rate for row in mixture.rates.orderBy("doc_id").take(3)
    ] == pytest.approx([0.5, 2, 0])
    assert mixture.targets == [400, 400, 0, 200] and mixture.expected == pytest.approx(
        [400, 200, 0, 0]
    )


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        ([600, 300, 100], [285, 285, 0]),
        ([900, 0, 100], [100, 0, 0]),
        ([0, 0, 0], [0, 0, 0]),
    ],
    ids=["scarce", "absent", "no tokens"],
)
def test_token_budget_grows_to_scarcest_domain_limit_and_never_shrinks(
    spark, tokens, expected
):
    mixture = mix_to_targets(
        make_posteriors_df(spark, tokens, np.eye(3)),
        [1, 1, 0],
        token_share=0.2,
        max_rate=1,
        grow=True,
    )
    assert mixture.expected == pytest.approx(expected, abs=1e-6)


def test_handles_empty_labels_and_empty_corpus(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(1))])
    model = fit_domain_model(
        docs_df, spark.createDataFrame([], "doc_id long, domain string"), ["en", "fr"]
    )
    assert domain_posteriors(docs_df, model).first().posterior == [0.5, 0.5]
    assert mix_to_targets(
        domain_posteriors(docs_df.limit(0), model), [1, 1]
    ).rates.isEmpty()


def test_sample_mixture_matches_target_language_weights(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rows = (
        domain_mixture(spark, sample_dir)
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    unlabeled_correct = [
        row[f"p_{row.lang}"] > 0.5 for row in rows if row.quality is None
    ]
    assert len(rows) == docs_df.count() and np.mean(unlabeled_correct) > 0.97
    budget_limits = (
        sum(row.n_tokens * row[f"p_{name}"] for row in rows) / share
        for name, share in DOMAIN_WEIGHTS.items()
    )
    budget = 0.95 * min(budget_limits)
    assert budget > MIN_TOKEN_SHARE * sum(row.n_tokens for row in rows)
    for language, weight in DOMAIN_WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row[f"p_{language}"] for row in rows
        )
        assert expected_tokens / budget == pytest.approx(weight, abs=0.01)
