"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each text has a strength that is linear in its features. The probability that one text is preferred to another is the
logistic function of the difference in their strengths. The weights minimise the logistic loss over (winner, loser)
pairs. Pairs only determine a ranking, so the decision threshold is chosen afterwards: by default the value that best
separates the training losers from the winners, or else a given quantile of the corpus's strengths.
"""

import math
from collections import Counter
from dataclasses import dataclass
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, min_by, xxhash64

from bookmill.llm.documents import DOCUMENT_KEY, unique_column_name
from bookmill.llm.per_text import map_texts, apply_text_udf
from bookmill.scratch import materialize

# Byte classes whose relative frequencies are features. All other bytes, including non-ASCII, form one extra class.
_BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&|<>{}[]=_~^\\/@+",
)
_CLASS_OF_BYTE = bytes(
    next(
        (index for index, members in enumerate(_BYTE_CLASSES) if chr(byte) in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
# Quantiles used as knots for each statistic's piecewise-linear features, so that both extremes can be penalised.
_KNOTS = (0.0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1.0)
_MAX_NEWTON_STEPS = 50
# Strengths are quantized log odds, so their exact histogram has at most 12,801 rows.
_GRID, _MAX_STRENGTH = 100, 64


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model.

    Attributes:
        knots: knot positions, one row per statistic.
        weights: one weight per ramp feature between adjacent knots.
        losing_below: strength threshold that best separates examples that lost most of their pairs from the rest.
    """

    knots: np.ndarray
    weights: np.ndarray
    losing_below: float = -math.inf

    def strength(self, text: bytes) -> float:
        return float(
            _compute_ramp_features(np.array(text_statistics(text)), self.knots)
            @ self.weights
        )


def text_statistics(text: bytes) -> list[float]:
    """Compute language-independent length, vocabulary, repetition and character statistics over the full text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    num_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    class_counts = np.bincount(
        np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8),
        minlength=len(_BYTE_CLASSES) + 1,
    )
    return [
        math.log1p(len(words)),
        math.log1p(len(words) / max(len(lines), 1)),
        math.log1p(word_lengths.sum() / num_words),
        np.count_nonzero(word_lengths <= 3) / num_words,
        math.log1p(len(word_counts)) / math.log1p(num_words),
        max(word_counts.values(), default=0) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        len(set(zip(words, words[1:]))) / max(num_words - 1, 1),
        len(set(lines)) / max(len(lines), 1),
        *(class_counts / max(len(text), 1)),
    ]


def preferences_from_labels(
    labels_df: DataFrame, max_per_class: int = 10_000, rivals: int = 4
) -> DataFrame:
    """Build (`winner`, `loser`) id pairs from rows of `doc_id` and `label`, where 1 is good and 0 is bad.

    Up to `max_per_class` documents per class are sampled by hash, and each is paired with at least `rivals` documents
    of the other class, if that many exist. Other labels and null ids are ignored. The result is empty if either
    class is missing.
    """

    def sample_ids(label: int) -> np.ndarray:
        ids_df = (
            labels_df.filter(f"label = {label} AND doc_id IS NOT NULL")
            .selectExpr("bigint(doc_id) AS id")
            .distinct()
        )
        return np.array(
            [row.id for row in ids_df.orderBy(xxhash64("id")).take(max_per_class)],
            np.int64,
        )

    positive_ids = sample_ids(1)
    negative_ids = sample_ids(0)
    indices, offsets = np.indices(
        (
            max(len(positive_ids), len(negative_ids)),
            min(rivals, len(positive_ids), len(negative_ids)),
        )
    ).reshape(2, -1)
    pairs = pa.table(
        {
            "winner": positive_ids.take(indices, mode="wrap"),
            "loser": negative_ids.take(indices + offsets, mode="wrap"),
        }
    )
    return labels_df.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = 40_000,
    l2_penalty: float = 1e-5,
) -> Ranker:
    """Fit a ranker on (`winner`, `loser`) pairs of ids from `docs_df`. Features are derived from the text only.

    At most `max_pairs` pairs are sampled by hash. Pairs that reference a missing document are ignored, and only one
    text is used for a duplicate id. If there are no usable pairs, all texts get the same strength.
    """
    pairs_df = preferences_df.select("winner", "loser").dropna()
    pairs_df = materialize(
        pairs_df.orderBy(xxhash64("winner", "loser")).limit(max_pairs)
    )
    paired_ids_df = broadcast(
        pairs_df.selectExpr("explode(array(winner, loser)) AS doc_id")
    )
    training_df = docs_df.select("doc_id", "text").join(paired_ids_df, "doc_id", "semi")
    stats_df = map_texts(training_df, text_statistics, "x array<double>")
    stats_by_id = dict(
        stats_df.groupBy("doc_id").agg(min_by("x", "text_hash")).collect()
    )
    index_by_id = {doc_id: index for index, doc_id in enumerate(sorted(stats_by_id))}
    index_pairs = sorted(
        (index_by_id[winner], index_by_id[loser])
        for winner, loser in pairs_df.collect()
        if winner in index_by_id and loser in index_by_id
    )
    if not index_pairs:
        knots = np.zeros((len(text_statistics(b"")), 2))
        return Ranker(knots, np.zeros(len(knots)))
    training_stats = np.array([stats_by_id[doc_id] for doc_id in index_by_id])
    knots = np.quantile(training_stats, _KNOTS, axis=0).T
    features, (winners, losers) = (
        _compute_ramp_features(training_stats, knots),
        np.array(index_pairs).T,
    )
    weights = _minimise_logistic_loss(features[winners] - features[losers], l2_penalty)
    is_loser = np.bincount(losers, minlength=len(training_stats)) > np.bincount(
        winners, minlength=len(training_stats)
    )
    return Ranker(knots, weights, _find_best_threshold(features @ weights, is_loser))


def classify_quality(
    docs_df: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Score each row and reject those below the ranker's fitted threshold, or below a given score quantile.

    Rows with equal strength always get the same decision; if the quantile falls within a tie, all tied rows are kept.
    Null text is scored as empty text. Duplicate rows are each returned and counted towards the quantile. Empty input
    produces empty output. Texts are never truncated, and other columns are ignored.

    Args:
        reject_share: the quantile, from 0 to 1. If omitted, the decision depends only on the ranker's `losing_below`
            and not on other rows' scores, so no rows are rejected from a clean corpus.

    Returns:
        Each row's key, `strength`, `kept`, and `score`: the probability that the row is preferred to a text at the
        threshold, which is at least 0.5 if and only if the row is kept.
    """
    scored_df = map_texts(docs_df, ranker.strength, "strength double")
    quantized_df = materialize(
        scored_df.select(
            *DOCUMENT_KEY, _quantize_strength(col("strength")).alias("level")
        )
    )
    margin_expr = f"(level - {_quantile(quantized_df, 'level', ranker, reject_share):.3f}D) / {_GRID}"
    return quantized_df.selectExpr(
        *DOCUMENT_KEY,
        f"level / {_GRID} AS strength",
        f"1 / (1 + exp(-{margin_expr})) AS score",
        f"{margin_expr} >= 0 AS kept",
    )


def filter_by_quality(
    docs_df: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that `classify_quality` keeps, with all their original columns.

    Rows are materialized with their strengths and then filtered, so text is never shuffled at any rejection rate.
    """
    level_col = unique_column_name(docs_df, "level")
    quantized_df = materialize(
        docs_df.withColumn(
            level_col, _quantize_strength(apply_text_udf(ranker.strength, pa.float64()))
        )
    )
    return quantized_df.filter(
        col(level_col) >= _quantile(quantized_df, level_col, ranker, reject_share)
    ).drop(level_col)


def _quantize_strength(strength: Column) -> Column:
    return F.round(
        greatest(lit(-_MAX_STRENGTH), least(lit(_MAX_STRENGTH), strength)) * _GRID
    ).cast("int")


def _quantile(
    quantized_df: DataFrame, level_col: str, ranker: Ranker, reject_share: float | None
) -> float:
    """Return a threshold at the `reject_share` quantile of `level_col`. It never equals any row's value."""
    levels, counts = np.array(
        sorted(quantized_df.groupBy(level_col).count().collect()) or [(0, 1)]
    ).T
    cdf = np.r_[0, counts.cumsum()] / counts.sum()
    if reject_share is None:
        reject_share = cdf[levels.searchsorted(ranker.losing_below * _GRID)]

    # Any value between the highest rejected level and the lowest kept level is a valid threshold for this quantile.
    num_rejected_levels = max(cdf.searchsorted(reject_share, "right") - 1, 0)
    sentinel_level = _MAX_STRENGTH * _GRID + 1
    lower_bound, upper_bound = np.r_[-sentinel_level, levels, sentinel_level][
        num_rejected_levels : num_rejected_levels + 2
    ]
    return float(
        np.clip(ranker.losing_below * _GRID, lower_bound + 0.5, upper_bound - 0.5)
    )


def _find_best_threshold(strengths: np.ndarray, is_loser: np.ndarray) -> float:
    """Return the midpoint of the gap between strengths that minimises misclassifications, preferring the widest."""
    values, inverse_indices = np.unique(strengths, return_inverse=True)
    error_reduction = np.bincount(inverse_indices, np.where(is_loser, 1, -1)).cumsum()[
        :-1
    ]
    if error_reduction.max(initial=0) <= 0:
        return -math.inf
    gap_index = (np.diff(values) * (error_reduction == error_reduction.max())).argmax()
    return float(values[gap_index : gap_index + 2].mean())


def _compute_ramp_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Scale and clip each statistic to [-0.5, 0.5] between each pair of adjacent knots, for one or many texts."""
    ramps = ((statistics[..., None] - knots[:, :-1]) / np.diff(knots).clip(1e-9)).clip(
        0, 1
    ) - 0.5
    return ramps.reshape(*statistics.shape[:-1], -1)


def _minimise_logistic_loss(feature_diffs: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit the weights with Newton's method, halving any step that would increase the loss."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(feature_diffs @ weights)).mean()
            + l2_penalty / 2 * weights @ weights
        )

    num_pairs, num_features = feature_diffs.shape
    weights = np.zeros(num_features)
    for _ in range(_MAX_NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = l2_penalty * weights - misrank_prob @ feature_diffs / num_pairs
        if np.abs(gradient).max() < 1e-7:
            break
        hessian = (
            feature_diffs.T * (misrank_prob * (1 - misrank_prob))
        ) @ feature_diffs / num_pairs + l2_penalty * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
    return weights
