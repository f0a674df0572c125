"""Mixing a corpus to target weights when documents belong to domains only in part, in built-in expressions only.

A document with t tokens, posterior p and rate r is expected to bring r * t * p[d] tokens of domain d. The rates
minimise the sum over the domains of (expected - target)^2 / available, within their bounds, by projected gradient
descent. With each document's step scaled by its tokens, the gradient's Lipschitz constant is at most 1, so whole
steps converge and there is nothing to tune. Rates stay on the executors; a step returns one number per domain.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from bookmill.llm.documents import DOCUMENT_KEY
from bookmill.scratch import materialize, temporary_folder

_STEPS_PER_TABLE = 10
# The last tokens of a domain lie in documents that mostly belong to others, and cannot be had without those.
_USABLE_SHARE = 0.95


@dataclass(frozen=True)
class Mixture:
    """Fitted rates, with the tokens per domain that were `available`, were the `targets`, and are now `expected`.

    Attributes:
        rates: each document's key, n_tokens, posterior, `rate`, and `copies`: the rate, rounded up or down by a
            reproducible draw.
    """

    rates: DataFrame
    available: Sequence[float]
    targets: Sequence[float]
    expected: Sequence[float]


def mix_to_targets(
    posteriors: DataFrame,
    weights: Sequence[float],
    token_share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    tolerance: float = 1e-5,
    max_steps: int = 60,
    grow: bool = False,
) -> Mixture:
    """Fit a rate for each row of `domain_posteriors`.

    Targets that cannot be met, as for a domain without documents, are approached as closely as the bounds allow;
    compare `expected` with `targets`. Documents with equal posteriors get equal rates, whatever their length, and
    that includes documents without tokens. No rows give no rates.

    Args:
        weights: the wanted proportion of each domain, in the order of the posteriors.
        token_share: the size of the mixture, as a multiple of the corpus's tokens.
        max_rate: how often a document may be used. At 1, nothing is repeated.
        tolerance: the descent ends when a step moves no domain by more than this share of the mixture.
        grow: whether to go beyond `token_share` as far as the scarcest domain allows, so that no more is left out
            than the weights require.
    """
    if min(weights) < 0 or sum(weights) <= 0 or token_share < 0 or max_rate < 0:
        raise ValueError(
            "weights, token_share and max_rate must not be negative, and some weight must be positive"
        )

    def tokens(rows: DataFrame, rate: str) -> list[float]:
        sums = (
            f"ifnull(sum({rate} * n_tokens * posterior[{n}]), 0)"
            for n in range(len(weights))
        )
        return list(rows.selectExpr(*sums).first())

    with temporary_folder(posteriors.sparkSession) as work:
        rows = materialize(
            posteriors.select(*DOCUMENT_KEY, "n_tokens", "posterior"), work
        )
        available = tokens(rows, "1")
        if grow:
            token_share = max(
                token_share, max_rate * _max_feasible_share(available, weights)
            )
        budget = token_share * sum(available)
        start = float(min(token_share, max_rate))
        rows = rows.withColumn("rate", lit(start))
        targets, expected = [budget * weight / sum(weights) for weight in weights], [
            start * n for n in available
        ]
        for step in range(1, max_steps + 1):
            excess = (
                (have - want) / max(there, 1)
                for have, want, there in zip(expected, targets, available)
            )
            gradient = " + ".join(
                f"posterior[{n}] * {value:.12e}D" for n, value in enumerate(excess)
            )
            rows = rows.withColumn(
                "rate",
                expr(f"least({float(max_rate)}D, greatest(0D, rate - ({gradient})))"),
            )
            if step % _STEPS_PER_TABLE == 0:
                rows = materialize(rows, work)
            before, expected = expected, tokens(rows, "rate")
            if (
                max(abs(now - then) for now, then in zip(expected, before))
                <= tolerance * budget
            ):
                break
        draw = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(DOCUMENT_KEY)}), 24) / {2**40}"
        return Mixture(
            materialize(rows.selectExpr("*", f"int(rate + {draw}) AS copies")),
            available,
            targets,
            expected,
        )


def _max_feasible_share(available: Sequence[float], weights: Sequence[float]) -> float:
    """The share of all tokens at which the scarcest domain, each of its documents used once, still meets its weight."""
    largest = min(
        there * sum(weights) / weight
        for there, weight in zip(available, weights)
        if weight
    )
    return _USABLE_SHARE * largest / max(sum(available), 1)
