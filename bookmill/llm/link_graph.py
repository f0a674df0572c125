"""Trust and distrust propagation over a host graph using personalized PageRank.

Trust propagates from trusted seeds along links, since good hosts rarely link to bad ones (Gyöngyi, Garcia-Molina and
Pedersen, 2004). Distrust propagates from blocked seeds along reversed links: a host is penalized for linking to bad
hosts, but not for inbound links from them (Krishnan and Raj, 2006). Both are computed in the same iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from bookmill.operators.joins import skew_join
from bookmill.scratch import materialize, temporary_folder


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return `trust` and `distrust` scores for every `host` reached by either propagation.

    Each seed starts with unit mass, so scores are comparable across graph sizes. In each iteration, a host distributes
    a `damping` fraction of the mass it just received to its neighbors, in proportion to edge weight. Mass at dangling
    nodes is not redistributed. Each iteration materializes only the score deltas, and high-degree hosts are handled
    by partial aggregation.

    Args:
        edges: rows of source, target and weight. Duplicate edges are summed; self-loops and rows with nulls are ignored.
        seeds: rows of host and `trusted`, which is false for a blocked seed. Duplicates count once.
        tolerance: maximum amount by which a score may be underestimated, regardless of the number of seeds. Iteration
            stops once the remaining mass, at most damping / (1 - damping) times the last delta, is within this bound.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    with temporary_folder(edges.sparkSession) as temp_dir:
        merged_edges = (
            edges.filter("source != target AND weight > 0")
            .groupBy("source", "target")
            .sum("weight")
        )
        bidirectional_edges = materialize(
            merged_edges.toDF("source", "target", "weight"), temp_dir
        ).selectExpr(
            "stack(2, true, source, target, false, target, source) AS (trusted, host, neighbour)",
            "weight",
        )
        weight_totals = bidirectional_edges.groupBy("trusted", "host").agg(
            F.sum("weight").alias("total")
        )
        edges_with_totals = skew_join(
            bidirectional_edges, weight_totals, ["trusted", "host"], "inner"
        )
        transitions = materialize(
            edges_with_totals.selectExpr(
                "trusted", "host", "neighbour", "weight / total AS share"
            ),
            temp_dir,
        )

        deltas = [
            materialize(
                seeds.select("host", "trusted")
                .dropna()
                .distinct()
                .withColumn("mass", lit(1.0)),
                temp_dir,
            )
        ]
        while _max_score_mass(deltas[-1]) * damping / (1 - damping) > tolerance:
            next_delta = (
                skew_join(transitions, deltas[-1], ["trusted", "host"], "inner")
                .groupBy(col("neighbour").alias("host"), "trusted")
                .agg(expr(f"{float(damping)}D * sum(mass * share) AS mass"))
            )
            deltas.append(materialize(next_delta, temp_dir))
        return materialize(
            reduce(DataFrame.union, deltas)
            .groupBy("host")
            .agg(
                expr("sum(if(trusted, mass, 0)) AS trust"),
                expr("sum(if(trusted, 0, mass)) AS distrust"),
            )
        )


def _max_score_mass(delta: DataFrame) -> float:
    trust, distrust = delta.selectExpr(
        "sum(if(trusted, mass, 0))", "sum(if(trusted, 0, mass))"
    ).first()
    return max(trust or 0.0, distrust or 0.0)
