"""Soft domain membership from a naive Bayes classifier over hashed words, in built-in expressions only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    lit,
    posexplode_outer,
    xxhash64,
)

from bookmill.llm.documents import DOCUMENT_KEY, select_key_and_text, extract_words
from bookmill.scratch import materialize

# Together they bound the model, which is broadcast, to 32 MB.
WORD_BUCKETS = 32_768
MAX_DOMAINS = 128
# The share of a domain's words that is taken to come from the words of all domains.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """A fitted classifier.

    Attributes:
        evidence: for each word `bucket` that was seen, a column `e<n>` per domain: how much likelier, in logarithms,
            the bucket is there than in all domains together.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    evidence: DataFrame


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 20_000,
) -> DomainModel:
    """Learn from up to `max_labelled` rows of doc_id and `domain`, picked by hash, and their texts in `docs`.

    Labels that are null, repeated or not among `domains` are ignored. A domain without examples is given to no text
    with a known word. Without any example, every text belongs to all domains alike.
    """
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(f"give between 1 and {MAX_DOMAINS} domains")
    numbers = range(len(domains))
    numbered = labels.select(
        "doc_id",
        (array_position(lit(list(domains)), col("domain")) - 1).alias("domain"),
    )
    usable = numbered.filter("doc_id IS NOT NULL AND domain >= 0").distinct()
    sample = materialize(
        usable.orderBy(xxhash64("doc_id"), "domain").limit(max_labelled)
    )
    counts = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("domain", explode_outer(extract_words("text")).alias("word"))
        .groupBy(_word_bucket())
        .agg(
            *(expr(f"count_if(domain = {n}) AS n{n}") for n in numbers),
            count("*").alias("n"),
        )
        .dropna()
    )
    *words, all_words = counts.selectExpr(
        *(f"greatest(sum(n{n}), 1)" for n in (*numbers, ""))
    ).first()
    lift = (f"(n{n} / {words[n]}) / (n / {all_words})" for n in numbers)
    evidence = (
        f"ln({_SMOOTHING}D + {1 - _SMOOTHING}D * {ratio}) AS e{n}"
        for n, ratio in enumerate(lift)
    )
    examples = dict(sample.groupBy("domain").count().collect())
    log_priors = [math.log1p(examples.get(n, 0)) for n in numbers]
    return DomainModel(domains, log_priors, counts.selectExpr("bucket", *evidence))


def domain_posteriors(
    docs: DataFrame, model: DomainModel, independent_words: int = 8
) -> DataFrame:
    """One row per document: its key, `n_tokens` (the words of all its rows) and `posterior`, a share per domain.

    All words of a text are weighed. As they are far from independent, together they count for no more than
    `independent_words`, which keeps a text that mixes domains in several of them. A null or empty text has no
    tokens and the prior as its posterior. Other columns are ignored, and no rows give no rows.
    """
    numbers = range(len(model.domains))
    totals = (
        select_key_and_text(docs)
        .select(
            *DOCUMENT_KEY,
            posexplode_outer(extract_words("text")).alias("place", "word"),
        )
        .select(*DOCUMENT_KEY, "place", _word_bucket())
        .join(broadcast(model.evidence), "bucket", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("count(place) AS n_tokens"),
            expr(f"least(ifnull(max(place) + 1, 0), {independent_words}) AS weight"),
            *(expr(f"ifnull(sum(e{n}), 0) AS e{n}") for n in numbers),
        )
    )
    logits = ", ".join(
        f"{model.log_priors[n]}D + weight * e{n} / greatest(n_tokens, 1)"
        for n in numbers
    )
    return (
        totals.selectExpr(*DOCUMENT_KEY, "n_tokens", f"array({logits}) AS logits")
        .selectExpr(
            *DOCUMENT_KEY,
            "n_tokens",
            "transform(logits, logit -> exp(logit - array_max(logits))) AS odds",
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "n_tokens",
            "transform(odds, odd -> odd / aggregate(odds, 0D, (a, b) -> a + b)) AS posterior",
        )
    )


def _word_bucket() -> Column:
    return expr(f"nvl2(word, pmod(xxhash64(word), {WORD_BUCKETS}), NULL) AS bucket")
