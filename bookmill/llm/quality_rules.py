"""Quality rules: two fixed thresholds and robust per-group outlier detection, using only built-in expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    length,
    lit,
    regexp_count,
    size,
    split,
    to_json,
)

from bookmill.llm.covariance import chi_square_quantile, fit_mcd, with_distances
from bookmill.llm.documents import (
    DOCUMENT_KEY,
    NON_WHITESPACE_PATTERN,
    select_key_and_text,
    extract_words,
)
from bookmill.operators.joins import skew_join
from bookmill.scratch import materialize, temporary_folder

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_marks",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Expressions that transform the statistics to be roughly normal, each mapped to its minimum standard deviation.
_COORDINATES = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.06,
    "asin(sqrt(n_symbols / greatest(word_chars, 1)))": 0.03,
    "asin(sqrt(n_capitals / greatest(word_chars, 1)))": 0.05,
    "asin(sqrt(n_marks / greatest(word_chars, 1)))": 0.06,
    "asin(sqrt(n_dup_lines / greatest(n_lines, 1)))": 0.14,
    "asin(sqrt(n_repeat_words / greatest(n_words, 1)))": 0.14,
}


def apply_quality_rules(
    docs_df: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-9,
    min_group_rows: int = 50,
) -> DataFrame:
    """Check each row against the fixed thresholds, then flag outliers within each group.

    A minimum covariance determinant (MCD) estimate is fitted per group on the transformed statistics of the rows
    that pass the thresholds. A row is an outlier if its distance is above the cutoff that normally distributed data
    would exceed with probability `false_positive_rate`.

    A group with fewer than `min_group_rows` falls back to shorter prefixes of `group_cols`, and finally to the whole
    corpus. If that is also too small, only the fixed thresholds apply. Null is treated as a regular group value.
    Null text has no words and fails the thresholds. Duplicate rows are each returned and counted, and empty input
    produces empty output. Texts are never truncated, rows with equal statistics are treated identically, and other
    columns are ignored.

    Returns:
        Each row's key, the `STATISTICS`, `base_failed`, `kept`, and the Mahalanobis `distance` if an estimate exists.
    """
    num_features = len(_COORDINATES)
    cutoff = chi_square_quantile(1 - false_positive_rate, num_features)
    group_values = array(*(col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    rollup_keys = array(
        *(
            to_json(F.slice(group_values, 1, depth))
            for depth in range(len(group_cols), -1, -1)
        )
    )
    feature_exprs = [
        f"{expr} / {min_stddev} AS x{i}"
        for i, (expr, min_stddev) in enumerate(_COORDINATES.items())
    ]
    base_failed_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words AS base_failed"
    with temporary_folder(docs_df.sparkSession) as work_dir:
        stats_df = text_statistics(
            docs_df.select("doc_id", "text", rollup_keys.alias("groups")), "groups"
        )
        stats_df = materialize(
            stats_df.selectExpr("*", "groups[0] AS cell", base_failed_expr), work_dir
        )
        reference_groups_df = materialize(
            _select_reference_groups(stats_df, min_group_rows), work_dir
        )
        training_df = stats_df.filter("NOT base_failed").selectExpr(
            "explode(groups) AS group", *feature_exprs
        )
        estimates = fit_mcd(
            materialize(
                skew_join(training_df, reference_groups_df, "group", "semi"), work_dir
            ),
            num_features,
            work_dir,
        )
        features_df = skew_join(stats_df, reference_groups_df, "cell").selectExpr(
            "*", *feature_exprs
        )
        kept_expr = f"NOT base_failed AND ifnull(distance2 <= {cutoff}D, true) AS kept"
        return materialize(
            with_distances(features_df, estimates, num_features).selectExpr(
                *DOCUMENT_KEY,
                *STATISTICS,
                "base_failed",
                kept_expr,
                "sqrt(distance2) AS distance",
            )
        )


def text_statistics(docs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each row's key and the `STATISTICS` of its full text, without a shuffle.

    `n_marks` counts ASCII digits and punctuation. `n_dup_lines` counts non-blank lines that duplicate an earlier
    line. `n_repeat_words` counts words covered by a trigram that occurs more than once; trigrams are sorted so that
    duplicates are adjacent.
    """
    trigrams_expr = """sort_array(transform(
        slice(words, 3, size(words)), (third, at) -> struct(concat_ws(' ', words[at], words[at + 1], third) AS text, at)
    )) AS windows"""
    repeated_trigrams_expr = "filter(windows, (this, i) -> this.text IN (get(windows, i - 1).text, get(windows, i + 1).text))"
    repeated_positions_expr = f"array_distinct(flatten(transform({repeated_trigrams_expr}, this -> sequence(this.at, this.at + 2))))"
    stat_cols = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_marks": regexp_count("text", lit(r"[0-9\p{Punct}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(F.expr(repeated_positions_expr)),
    }
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return (
        select_key_and_text(docs_df, *passthrough_cols)
        .withColumns({"words": extract_words("text"), "lines": lines})
        .selectExpr("*", trigrams_expr)
        .select(
            *DOCUMENT_KEY,
            *passthrough_cols,
            *(stat_cols[name].cast("long").alias(name) for name in STATISTICS),
        )
    )


def _select_reference_groups(stats_df: DataFrame, min_rows: int) -> DataFrame:
    """Map each `cell` to its most specific group with at least `min_rows` rows that pass the fixed thresholds."""
    cell_counts_df = stats_df.groupBy("cell", "groups").agg(
        F.expr("count_if(NOT base_failed) AS n")
    )
    group_levels_df = cell_counts_df.selectExpr(
        "cell", "n", "posexplode(groups) AS (level, group)"
    )
    eligible_groups_df = (
        group_levels_df.groupBy("group")
        .agg(F.sum("n").alias("n"))
        .filter(f"n >= {min_rows}")
    )
    return (
        skew_join(group_levels_df, eligible_groups_df, "group", "semi")
        .groupBy("cell")
        .agg(F.expr("min_by(group, level) AS group"))
    )
