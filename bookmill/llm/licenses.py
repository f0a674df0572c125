"""License notice detection by diagonal voting, using only built-in Spark expressions.

Every word n-gram of a text is hashed and joined to the template n-grams. Each hit votes for a diagonal: its position
in the text minus its position in the template. All hits from a verbatim notice fall on one diagonal. Insertions and
deletions shift later hits to a nearby diagonal, so nearby diagonals are merged into a span. Hits include their
words, so a span can be verified against its template without rereading or shuffling the text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count_if,
    expr,
    lag,
    lit,
    posexplode,
)

from bookmill.llm.documents import (
    DOCUMENT_KEY,
    select_key_and_text,
    lower_ascii,
    extract_words,
)
from bookmill.llm.license_templates import TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Templates are broadcast. This limit is several times the combined length of all common licenses.
MAX_TEMPLATE_WORDS = 500_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 4,
    min_score: float = 0.75,
) -> DataFrame:
    """Return one row per document with its key, `n_words` and `notices`, an array of all template matches.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Each notice has
    zero-based `first_word` and `last_word` positions, a `template` index, a `label` and a `score`: the number of
    aligned template words divided by the template length or span length, whichever is greater. When inexact notices
    overlap, only the highest-scoring ones are kept. A null or empty text has no words or notices. Duplicate rows count
    once, and empty input gives an empty result. Texts are never truncated, and other columns are ignored.

    Args:
        ngram_size: number of words per n-gram. A shorter template is treated as a single n-gram.
        max_drift: maximum number of words inserted or deleted at any one position of an inexact template.
        min_score: minimum score for an inexact match.
    """
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.encode().lower().decode()))
        for template in templates
    ]
    if not lengths or min(lengths) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give templates of at least one word each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    widths = sorted({min(length, ngram_size) for length in lengths})
    tokenized_templates = _tokenize_templates(
        docs.sparkSession, templates, ngram_size, max_drift
    )
    template_ngrams = (
        _explode_ngrams(tokenized_templates, ["template", "drift", "own_width"], widths)
        .filter("width = own_width AND gram_hash IS NOT NULL")
        .selectExpr("gram_hash", "template", "drift", "at AS template_at")
    )
    tokenized_docs = select_key_and_text(docs).select(
        *DOCUMENT_KEY, extract_words(lower_ascii("text"), WORD_PATTERN).alias("words")
    )
    # Keep each text's first n-gram even if unmatched, so every document appears in the result without a second pass.
    hits = (
        _explode_ngrams(
            tokenized_docs.selectExpr("*", "bigint(size(words)) AS n_words"),
            [*DOCUMENT_KEY, "n_words"],
            widths,
        )
        .join(broadcast(template_ngrams), "gram_hash", "left")
        .filter("template IS NOT NULL OR ifnull(at, 0) = 0")
    )
    spans = _merge_diagonals(hits, widths[-1]).join(
        broadcast(tokenized_templates), "template", "left"
    )
    overlaps_better_match = """NOT notice.exact AND exists(inexact, other -> other.score > notice.score
        AND other.first_word <= notice.last_word AND notice.first_word <= other.last_word)"""
    return (
        _verify_spans(spans, min_score)
        .groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            expr("sort_array(collect_list(notice)) AS notices"),
            expr("collect_list(notice) FILTER (WHERE NOT notice.exact) AS inexact"),
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "n_words",
            f"filter(notices, notice -> NOT ({overlaps_better_match})) AS notices",
        )
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int, max_drift: int
) -> DataFrame:
    columns = (
        lit(list(values)).alias(name)
        for name, values in zip(Template._fields, zip(*templates))
    )
    template_df = spark.range(1, numPartitions=1).select(
        posexplode(arrays_zip(*columns)).alias("template", "given")
    )
    return template_df.select(
        "template",
        "given.label",
        "given.exact",
        extract_words(lower_ascii("given.text"), WORD_PATTERN).alias("words"),
    ).selectExpr(
        "*",
        f"if(exact, 0, {max_drift}) AS drift",
        f"least(size(words), {ngram_size}) AS own_width",
    )


def _explode_ngrams(
    df: DataFrame, passthrough_cols: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Emit a row per position `at` and `width`, with the words in `ahead` and their hash (null if too few remain)."""
    shifted_arrays = ", ".join(
        f"slice(words, {start + 1}, size(words))" for start in range(widths[-1])
    )
    word_fields = [f"ahead.`{start}`" for start in range(widths[-1])]
    hash_structs = ", ".join(
        f"struct({width} AS width, nvl2({word_fields[width - 1]}, xxhash64({', '.join(word_fields[:width])}), NULL) AS gram_hash)"
        for width in widths
    )
    sliding_windows = df.selectExpr(
        *passthrough_cols,
        f"posexplode_outer(arrays_zip({shifted_arrays})) AS (at, ahead)",
    )
    return sliding_windows.selectExpr("*", f"inline(array({hash_structs}))")


def _merge_diagonals(hits: DataFrame, max_width: int) -> DataFrame:
    """Merge nearby diagonals into one row per span with its matching `grams`. Each group is limited to one document.

    When several hits share a template position, keep the one closest to the diagonal with the most hits, so that
    words repeated next to a notice do not extend its span.
    """
    sorted_by_distance = "sort_array(transform(diagonals, each -> struct(abs(each.diagonal - peak), each.grams AS grams)))"
    nearest_hits = "transform(array_distinct(votes.template_at), at -> votes[array_position(votes.template_at, at) - 1])"
    ngram_expr = f"slice(array({', '.join(f'ahead.`{start}`' for start in range(max_width))}), 1, width)"
    window = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    is_span_start = col("diagonal") - lag("diagonal").over(window) > col("drift")
    return (
        hits.groupBy(
            *DOCUMENT_KEY,
            "n_words",
            "template",
            "drift",
            expr("at - template_at AS diagonal"),
        )
        .agg(
            expr(
                f"collect_set(struct(at, template_at, {ngram_expr} AS words)) FILTER (WHERE template >= 0) AS grams"
            )
        )
        .withColumn("opens_span", is_span_start)
        .withColumn("span", count_if("opens_span").over(window))
        .groupBy(*DOCUMENT_KEY, "n_words", "template", "span")
        .agg(
            expr("max(struct(size(grams), diagonal)).diagonal AS peak"),
            expr("collect_list(struct(diagonal, grams)) AS diagonals"),
        )
        .selectExpr("*", f"flatten({sorted_by_distance}.grams) AS votes")
        .selectExpr(*DOCUMENT_KEY, "n_words", "template", f"{nearest_hits} AS grams")
    )


def _verify_spans(spans: DataFrame, min_score: float) -> DataFrame:
    """Score each span against its template. `notice` is null for spans below the required score."""
    matched_positions = """transform(grams, gram -> filter(
        sequence(gram.template_at, gram.template_at + size(gram.words) - 1),
        (place, i) -> gram.words[i] = get(words, place)
    ))"""
    is_match = f"template IS NOT NULL AND score >= if(exact, 1, {min_score})"
    notice_expr = f"if({is_match}, struct(first_word, last_word, template, label, exact, score), NULL) AS notice"
    return (
        spans.selectExpr(
            "*",
            f"size(array_distinct(flatten({matched_positions}))) AS matched",
            "bigint(array_min(grams.at)) AS first_word",
            "bigint(array_max(transform(grams, gram -> gram.at + size(gram.words) - 1))) AS last_word",
        )
        .selectExpr(
            "*", "matched / greatest(size(words), last_word - first_word + 1) AS score"
        )
        .selectExpr(*DOCUMENT_KEY, "n_words", notice_expr)
    )
