"""Connected components of an undirected graph.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never increases, and the number of iterations grows logarithmically with path length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import joins
from vitrine.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest node in its connected component.

    Roots and nodes that only have self-loops are omitted from the output.
    """
    pairs = edge_list.toDF("a", "b").where("a <> b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while True:
        degrees = _degrees(edges)
        needs_iteration, max_degree = degrees.selectExpr(
            "bool_or(downward > 0 AND links > 1)", "max(links)"
        ).first()
        if not needs_iteration:
            return edges
        hot_keys = (
            joins.hot_keys_from_counts(degrees, "node", "links")
            if max_degree >= joins.HOT_KEY_ROWS
            else []
        )
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))


def _degrees(edges: DataFrame) -> DataFrame:
    """Return each node's degree (``links``) and its number of edges to smaller nodes (``downward``)."""
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (leads_down, node)")
    return endpoints.groupBy("node").agg(
        F.expr("count(*) AS links"), F.expr("sum(leads_down) AS downward")
    )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS least_root"))


def _large_star(edges: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Run the large-star step: replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return joins.salted_join(edges, min_roots, "root", hot_keys).selectExpr(
        "node", "coalesce(least_root, root) AS root"
    )


def _small_star(edges: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Run the small-star step: connect each node and all its other roots to its minimum root."""
    joined = joins.salted_join(
        edges, _min_root_per_node(edges), "node", hot_keys, "inner"
    )
    return joined.selectExpr(
        "IF(root = least_root, node, root) AS node", "least_root AS root"
    ).distinct()
