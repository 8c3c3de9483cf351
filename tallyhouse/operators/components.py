"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with the minimum of itself and its neighbours under some ordering,
then relabels the edge endpoints. A random ordering eliminates a constant fraction of the nodes, so
even a long chain converges in O(log n) iterations. Each ordering is used for two iterations, enough
to contract any star, starting with the nodes' natural order. Neighbours are aggregated without
building adjacency lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyhouse.operators.joins import attach_salted, look_up
from tallyhouse.sources.scratch import materialize, release, short_lived_scratch


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize the result."""
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct())


def _assign_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Compute and materialize the new ``label`` and the ``degree`` of each ``node``."""
    sort_key = f"xxhash64({seed}, choice)" if seed else "choice"
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    label = expr(f"min_by(choice, {sort_key}) AS label")
    degree = expr("count(*) div 2 AS degree")
    return materialize(candidates.groupBy("node").agg(label, degree))


def _relabel_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    for endpoint, other in ("ab", "ba"):
        labels = label_map.toDF(endpoint, f"{endpoint}_label", "degree")
        edges = attach_salted(
            edges, labels, [endpoint], size="degree", spread=other
        ).drop("degree")
    return edges.selectExpr("a_label AS a", "b_label AS b")


def _resolve_final_labels(label_map: DataFrame, *later_maps: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its final ``label`` through the label maps of later iterations.

    The maps shrink with each iteration, so joining in reverse order joins the largest only once.
    """
    if not later_maps:
        return label_map.select("node", "label")
    resolved = _resolve_final_labels(*later_maps).toDF("label", "last")
    joined = look_up(
        label_map,
        materialize(resolved) if len(later_maps) > 1 else resolved,
        "label",
        "left",
    )
    return joined.selectExpr("node", "coalesce(last, label) AS label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in the edge list ``(a, b)`` with the minimum node of its component.

    Returns ``node`` and ``component``. Nodes that have only self-loops are excluded.
    """
    with short_lived_scratch() as keep:
        edges = _simplify_edges(edges)
        label_maps: list[DataFrame] = []
        while not label_maps or not edges.isEmpty():
            label_maps.append(_assign_labels(edges, seed=len(label_maps) // 2))
            previous_edges, edges = edges, _simplify_edges(
                _relabel_edges(edges, label_maps[-1])
            )
            release(previous_edges)

        labels = _resolve_final_labels(*label_maps)
        if len(label_maps) <= 2:
            return keep(labels.toDF("node", "component"))
        # After a randomly ordered iteration, a label may not be its component's minimum node.
        labels = materialize(labels)
        min_nodes = labels.groupBy("label").agg(
            F.min("node").alias("component"), count("*").alias("nodes")
        )
        components = attach_salted(
            labels, materialize(min_nodes), ["label"], size="nodes", spread="node"
        )
        return keep(components.select("node", "component"))
