"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in component size, and the edge count never increases. Minimum neighbours
are found by aggregation, so the edges of a high-degree node are never collected into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from offerhouse.operators.reuse import checkpoint


def build_edges_by_shared_key(
    nodes: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` linking nodes that share ``keys`` to their group's minimum node."""
    groups = nodes.groupBy(*keys).agg(F.min(node_col).alias("b"), count("*").alias("n"))
    joined = nodes.join(groups.filter("n > 1"), list(keys))
    return joined.select(col(node_col).alias("a"), "b")


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column holding the minimum node id reachable from each node.

    Edges are undirected pairs ``(a, b)``. An isolated node is its own component.
    """
    # Orient edges so that ``a`` > ``b``. All later steps maintain this invariant.
    edges = edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    roots = edges.selectExpr(f"a AS {node_col}", "b AS component")
    return nodes.join(roots, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    # AQE only splits a high-degree node's skewed partition if the other join side is materialized.
    min_neighbours = checkpoint(_find_min_neighbours(edges)).withColumnRenamed("a", "b")
    joined = edges.join(min_neighbours, "b", "left")
    return joined.selectExpr("a", "coalesce(smallest, b) AS b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges), "a")
    return joined.selectExpr("if(b = smallest, a, b) AS a", "smallest AS b").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached directly to a root."""
    endpoints = edges.selectExpr("stack(2, a, 1, b, 0) AS (node, leads_down)")
    degrees = endpoints.groupBy("node").agg(
        F.max("leads_down").alias("down"), count("*").alias("n")
    )
    return degrees.filter("down = 1 AND n > 1").isEmpty()
