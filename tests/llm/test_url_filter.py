"""Tests for URL filtering and trust propagation. All hosts and pages are synthetic."""

import numpy as np
import pytest

from bookmill.llm.link_graph import propagate_trust
from bookmill.llm.queries import URL_RULES, url_verdicts
from bookmill.llm.url_filter import filter_urls
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import collect_sorted_tuples


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_scores_match_exact_pagerank_solution(spark):
    rng = np.random.default_rng(1)
    edges = [
        *rng.integers(1, 25, (70, 3)).tolist(),
        *([n, 0, 1] for n in range(1, 30, 2)),
    ]
    rows = [(str(src), str(dst), weight) for src, dst, weight in edges] + [
        (None, "1", 1),
        ("1", "2", None),
    ]
    seeds_df = spark.createDataFrame(
        [("1", True), ("1", True), ("2", True), ("0", False)],
        "host string, trusted boolean",
    )
    scores_df = propagate_trust(
        spark.createDataFrame(rows, "source string, target string, weight int"),
        seeds_df,
        damping=0.5,
    )

    weights = np.zeros((30, 30))
    for src, dst, weight in edges:
        weights[src, dst] += weight * (src != dst)
    actual = np.zeros((30, 2))
    for host, *values in scores_df.collect():
        actual[int(host)] = values
    for column, (adjacency, seed_nodes) in enumerate(
        ((weights, [1, 2]), (weights.T, [0]))
    ):
        transition_matrix = adjacency / adjacency.sum(1, keepdims=True).clip(1)
        expected = np.linalg.solve(
            np.eye(30) - 0.5 * transition_matrix.T, np.isin(range(30), seed_nodes)
        )
        assert actual[:, column] == pytest.approx(expected, abs=1e-3)


def test_blocks_hosts_linking_to_blocked_hosts_but_not_hosts_linked_from_them(spark):
    html_by_host = {
        "casino.test": '<a href="https://victim.test/">',
        "feeder.test": "<A class=x HREF='//Casino.test/win'>",
        "second.test": "<a href=http://feeder.test>",
        "victim.test": '<a href="/casino.test"><img src="http://casino.test/x">'
        + "<a " * 50_000,
        "careful.test": '<a rel="noopener nofollow" href="http://casino.test/">',
        "library.org": '<a href="http://news.test/">',
        "news.test": '<a href="http://listed.test/">',
        "www.listed.test": None,
        "casinos.test": "",
    }
    rows = [
        (n, f"https://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    blocklist_df = spark.createDataFrame(
        [("Listed.test", False)], "host string, trusted boolean"
    )
    verdicts_df = filter_urls(
        make_pages_df(spark, rows), URL_RULES, ["casino"], blocklist_df
    )
    blocked_hosts = [
        host
        for (host,) in collect_sorted_tuples(
            verdicts_df.filter("verdict = 'block'"), "host"
        )
    ]
    assert blocked_hosts == [
        "casino.test",
        "feeder.test",
        "second.test",
        "www.listed.test",
    ]


def test_applies_longest_matching_rule_and_allows_malformed_urls(spark):
    expected = {
        "HTTP://A.Example.ORG/en/12?x=/#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://spam.com/fr/x": ("spam.com", "/fr/x", "com/fr/", "allow"),
        "http://spam.com#/fr/": ("spam.com", "", None, "block"),
        "http://É.com:80/de/?u=http://a.org/": ("É.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, None) for n, url in enumerate(expected)] + [(None, "", None)] * 2
    verdicts_df = filter_urls(make_pages_df(spark, rows), URL_RULES, ["spam"])
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            verdicts_df, "page_id", "host", "path", "rule", "verdict"
        )
    ]
    assert actual == [expected[None]] * 2 + list(expected.values())
    assert filter_urls(make_pages_df(spark, [])).isEmpty()


def test_sample_rule_verdicts_match_reference_sql(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir).selectExpr(
        "*", "nvl2(rule, verdict, NULL) AS rule_verdict"
    )
    assert_matches_sql(verdicts_df, sample_dir, "url_rule_matches")


def test_unrelated_seeds_do_not_affect_verdicts(spark):
    chain = ["casino.test", *(f"hop{n}.test" for n in range(1, 17))]
    links = [*zip(chain[1:], chain), ("a.org", "guide.test"), ("b.org", "guide.test")]
    links += [("guide.test", "news.test"), ("news.test", "casino.other")]
    rows = [
        (n, f"https://{host}/", f'<a href="//{target}/">')
        for n, (host, target) in enumerate(links)
    ]
    unrelated_seed_rows = [
        (-1, f"https://{host}/", "")
        for n in range(3000)
        for host in (f"casino-{n}.test", f"club{n}.org")
    ]
    baseline, with_unrelated_seeds = (
        {
            row.host: row
            for row in filter_urls(
                make_pages_df(spark, input_rows), URL_RULES, ["casino"]
            ).collect()
            if row.page_id >= 0
        }
        for input_rows in (rows, rows + unrelated_seed_rows)
    )
    for rows_by_host in (baseline, with_unrelated_seeds):
        assert {
            host for host, row in rows_by_host.items() if row.verdict == "block"
        } == set(chain[1:15])
        assert [rows_by_host[host].distrust for host in chain[1:]] == pytest.approx(
            0.85 ** np.arange(1, 17), abs=1e-4
        )
        assert rows_by_host["news.test"].trust == pytest.approx(2 * 0.85**2, abs=1e-4)
