"""URL filtering by allow/block rules, falling back to host trust scores from the link graph."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from bookmill.llm.documents import lower_ascii
from bookmill.llm.link_graph import propagate_trust
from bookmill.operators.joins import skew_join
from bookmill.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an absolute or scheme-relative link, skipping anchors marked nofollow, ugc or sponsored.
_LINK_PATTERN = (
    r"""(?i)<a(?![^<>]*\srel\s*=[^<>=]*\b(?:nofollow|ugc|sponsored)\b)(?=\s)[^<>]*?"""
    r"""\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Score tolerance relative to `min_distrust`, and the absolute tolerance used when `min_distrust` is not positive.
_SCORE_PRECISION, _FINEST_TOLERANCE = 1e-3, 1e-9


class Rule(NamedTuple):
    """An allow or block `verdict` for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def covers(self, host: Column) -> Column:
        return (host == self.host) | host.endswith(f".{self.host}")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocked_words: Sequence[str] = (),
    seeds: DataFrame | None = None,
    min_distrust: float = 0.1,
    damping: float = 0.85,
) -> DataFrame:
    """Assign an allow or block verdict to each (page_id, url, html) row.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the verdict depends on
    the host: blocked seeds are blocked, and the remaining trusted seeds are allowed. Other hosts are blocked if their
    distrust is at least `min_distrust` and exceeds their trust. Both scores are accurate to within
    `min_distrust` / 1000, regardless of graph size.

    A url that is null or has no `://` gets an empty host and path, is excluded from the graph and is allowed. Null
    html has no links. Duplicate rows are preserved and each counts as a page. Empty input returns an empty result.
    Pages are never truncated, and other columns are ignored.

    Args:
        rules: allow/block rules. A rule that covers entire hosts also marks them as seeds.
        blocked_words: words that mark a host as a blocked seed when they appear as dot- or hyphen-delimited tokens.
        seeds: additional seeds, with columns `host` and `trusted`.

    Returns:
        page_id, host, path, rule, verdict, and the host's trust and distrust.
    """
    parsed_pages = materialize(_parse_pages(pages))
    edges = materialize(build_host_edges(parsed_pages))
    hosts = (
        parsed_pages.select("host")
        .union(edges.select("target"))
        .filter("host != ''")
        .distinct()
    )
    labelled_hosts = hosts.select(
        "host", _seed_trust_label(rules, blocked_words).alias("trusted")
    )
    seed_candidates = (
        labelled_hosts
        if seeds is None
        else labelled_hosts.union(seeds.select(lower_ascii("host"), "trusted"))
    )
    resolved_seeds = materialize(
        seed_candidates.dropna()
        .groupBy("host")
        .agg(bool_and("trusted").alias("trusted"))
    )

    is_blocked = f"ifnull(NOT trusted, distrust >= {min_distrust} AND distrust > trust) AS blocked"
    tolerance = (
        _SCORE_PRECISION * min(min_distrust, 1)
        if min_distrust > 0
        else _FINEST_TOLERANCE
    )
    scores = propagate_trust(edges, resolved_seeds, damping, tolerance).join(
        resolved_seeds, "host", "left"
    )
    host_verdicts = materialize(
        scores.selectExpr("host", "trust", "distrust", is_blocked)
    )
    return (
        skew_join(parsed_pages.drop("linked"), host_verdicts, "host")
        .withColumn("fit", _longest_matching_rule(rules))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "fit.rule",
            "ifnull(fit.verdict, if(blocked, 'block', 'allow')) AS verdict",
            "ifnull(trust, 0) AS trust",
            "ifnull(distrust, 0) AS distrust",
        )
    )


def build_host_edges(parsed_pages: DataFrame) -> DataFrame:
    """Build host-to-host edges weighted by linking page count, plus an edge from each host to its parent domain.

    Parent edges propagate distrust from a domain to its subdomains, but not between sibling subdomains.
    """
    pages_with_host = parsed_pages.filter("host != ''")
    link_edges = (
        pages_with_host.selectExpr("host AS source", "explode(linked) AS target")
        .groupBy("source", "target")
        .count()
    )
    parent_domain = regexp_extract("host", r"\A[^.]+\.(.+\.[a-z][^.]*)\z", 1)
    parent_edges = (
        pages_with_host.select("host").distinct().select("host", parent_domain, lit(1))
    )
    return (
        link_edges.union(parent_edges)
        .toDF("source", "target", "weight")
        .filter("target != ''")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Extract each page's host, path and distinct `linked` hosts. This is the only pass over the html."""
    host, path = (
        regexp_extract(expr("ifnull(url, '')"), _URL_PATTERN, group) for group in (1, 2)
    )
    linked_hosts = array_distinct(
        transform(regexp_extract_all("html", lit(_LINK_PATTERN), 1), lower_ascii)
    )
    return pages.select(
        "page_id",
        lower_ascii(host).alias("host"),
        path.alias("path"),
        linked_hosts.alias("linked"),
    )


def _seed_trust_label(rules: Sequence[Rule], blocked_words: Sequence[str]) -> Column:
    """Return a column that is true for trusted seeds, false for blocked seeds and null otherwise."""
    host = col("host")
    word_pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        host.rlike(rf"(?:\A|[.-])(?:{word_pattern})(?:\z|[.-])")
        if blocked_words
        else lit(False)
    )
    host_rules = (rule for rule in _sort_by_precedence(rules) if rule.path in ("", "/"))
    return coalesce(
        when(has_blocked_word, False),
        *(when(rule.covers(host), rule.verdict == "allow") for rule in host_rules),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    matches = (
        when(
            rule.covers(col("host")) & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in _sort_by_precedence(rules)
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _sort_by_precedence(rules: Sequence[Rule]) -> list[Rule]:
    return sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
