"""Connected components using the large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014).

The edge count never grows, and long chains converge in few iterations. Each step is a partial aggregation and a
splittable join, so nodes of any degree are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.operators.joins import lookup_join
from dunlin.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    ordered = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    edges = materialize(ordered.filter("node > neighbour").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    is_converged = F.expr("min(neighbour) > node OR count(*) = 1 AS is_settled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_converged)
        .filter("NOT is_settled")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr("neighbour AS node", "smallest AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_expr = "if(neighbour = smallest, node, neighbour)"
    return (
        _with_min_neighbour(edges)
        .selectExpr(f"{node_expr} AS node", "smallest AS neighbour")
        .distinct()
    )
