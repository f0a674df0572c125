"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest random rank within two hops, and keeps only
the edges between the merged groups. The iteration count is logarithmic in component size, regardless of
diameter, and each iteration processes fewer edges than the previous one. The algorithm is from Łącki,
Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from bookmill.operators.joins import skew_join
from bookmill.scratch import materialize, temporary_folder


def connected_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add `component`, an arbitrary numeric ID shared by connected nodes.

    Args:
        nodes: one row per value of `key`.
        edges: pairs of node keys in columns `a` and `b`. Direction, duplicates and self-loops are ignored.
    """
    with temporary_folder(nodes.sparkSession) as temp_dir:
        indexed_nodes = materialize(
            nodes.withColumn("label", monotonically_increasing_id()), temp_dir
        )
        labels = indexed_nodes.selectExpr(f"{key} AS node", "label")
        label_history = []
        while not (
            edges := materialize(_contract_edges(edges, labels), temp_dir)
        ).isEmpty():
            labels = materialize(
                _elect_leaders(edges, seed=len(label_history)), temp_dir
            )
            label_history.append(labels)

        # Resolve labels in reverse iteration order so that the largest table is joined only once.
        *earlier_labels, resolved = indexed_nodes, *label_history
        for labelled in reversed(earlier_labels):
            label_mapping = resolved.selectExpr("node AS label", "label AS final")
            resolved = skew_join(labelled, label_mapping, "label").withColumn(
                "label", coalesce("final", "label")
            )
        return materialize(resolved.selectExpr(*nodes.columns, "label AS component"))


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-ranked node within two hops.

    Partial aggregation keeps high-degree nodes cheap.
    """
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop_labels = (
        neighbours.groupBy("node")
        .agg(expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS best"))
        .selectExpr(
            "node AS neighbour",
            f"if(xxhash64({seed}, node) < xxhash64({seed}, best), node, best) AS label",
        )
    )
    return (
        skew_join(neighbours, one_hop_labels, "neighbour")
        .groupBy("node")
        .agg(expr(f"min_by(label, xxhash64({seed}, label)) AS label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges,
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return (
        edges.filter("NOT a_label <=> b_label")
        .selectExpr("least(a_label, b_label) AS a", "greatest(a_label, b_label) AS b")
        .distinct()
    )
