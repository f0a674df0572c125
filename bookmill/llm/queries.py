"""Report queries that take (spark, data_dir) and run each operator over a full table with production settings.

The data directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) for reviewed
documents, `benchmark` (item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from bookmill.llm.chat import render_perspectives
from bookmill.llm.decontamination import find_benchmark_items
from bookmill.llm.domains import domain_posteriors, fit_domain_model
from bookmill.llm.license_templates import NAME_TEMPLATES
from bookmill.llm.licenses import scan_licenses
from bookmill.llm.mixing import Mixture, mix_to_targets
from bookmill.llm.pii import BASE_RECOGNIZERS, detect_pii
from bookmill.llm.quality_rules import apply_quality_rules
from bookmill.llm.ranking import (
    Ranker,
    classify_quality,
    fit_ranker,
    preferences_from_labels,
)
from bookmill.llm.sharding import assign_shards
from bookmill.llm.simhash import find_near_duplicate_groups
from bookmill.llm.url_filter import Rule, filter_urls
from bookmill.scratch import materialize

SHARDS = 40
# The mixture's domains are languages. It samples without replacement, so the scarcest language limits its size.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
# Minimum fraction of tokens that the mixture targets, even if a language is nearly absent.
MIN_TOKEN_SHARE = 0.6
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "warez",
    "xxx",
)
# Hold out a third of the labels from training to evaluate the quality classifier.
IS_HELD_OUT = "ifnull(crc32(string(doc_id)) % 3 = 1, false)"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Train a ranker on the labelled documents in `data_dir`, excluding the holdout set."""
    corpus_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    training_df = labels_df.filter(f"NOT {IS_HELD_OUT}").selectExpr(
        "doc_id", "quality AS label"
    )
    return fit_ranker(corpus_df, preferences_from_labels(training_df))


def mix_languages(docs_df: DataFrame, data_dir: str) -> Mixture:
    """Sample `docs_df` to match `DOMAIN_WEIGHTS`, using a classifier trained on the labelled documents in `data_dir`."""
    corpus_df, labels_df = (
        read_corpus_table(docs_df.sparkSession, data_dir, name)
        for name in ("documents", "labels")
    )
    training_df = corpus_df.selectExpr("doc_id", "lang AS domain").join(
        labels_df, "doc_id", "semi"
    )
    posteriors_df = domain_posteriors(
        docs_df, fit_domain_model(corpus_df, training_df, list(DOMAIN_WEIGHTS))
    )
    return mix_to_targets(
        posteriors_df,
        list(DOMAIN_WEIGHTS.values()),
        MIN_TOKEN_SHARE,
        max_rate=1.0,
        grow=True,
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of sampled copies."""
    rates_df = mix_languages(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    ).rates
    posterior_cols = (
        col("posterior")[index].alias(f"p_{domain}")
        for index, domain in enumerate(DOMAIN_WEIGHTS)
    )
    return rates_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, threshold check and outlier check within its language and source."""
    quality_df = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, the matching rule, and its host's trust and distrust scores."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its email, IP, card and phone number spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recognizer.name for recognizer in BASE_RECOGNIZERS]
    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near duplicates."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with the spans to train on."""
    return render_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored_df = classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        train_quality_ranker(spark, data_dir),
    )
    return scored_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "int(kept) AS predicted"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's explicit licence name positions, all detected licences and the best match score."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.selectExpr(
        "*",
        f"filter(notices, notice -> notice.template < {len(NAME_TEMPLATES)}) AS names",
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.first_word) AS first_word",
        "array_max(names.first_word) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
        "ifnull(array_max(notices.score), 0) AS score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(docs_df, benchmark_df).drop("text_hash", "estimate")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot. Assignments balance rows and depend on the shard count."""
    sizes_df = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(ifnull(text, '')) + 16L AS size",
        "crc32(ifnull(text, '')) AS text_crc32",
    )
    sharded_df = assign_shards(materialize(sizes_df), SHARDS, key=sizes_df.columns)
    return sharded_df.selectExpr(
        *sizes_df.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )
