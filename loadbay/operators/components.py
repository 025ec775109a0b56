"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path of n nodes converges in roughly log(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, least

from loadbay.operators.sizing import hint_shuffle_join
from loadbay.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two non-null columns of the same orderable type. Direction and duplicates are ignored.
    """
    current_edges = _normalise_edges(edges)
    while not _is_star_forest(current_edges):
        symmetric_edges = current_edges.union(current_edges.select("neighbour", "node"))
        current_edges = _normalise_edges(
            _with_min_neighbour(symmetric_edges)
            .filter("neighbour > node")
            .select("neighbour", "lowest")
        )
        endpoints = explode(array("node", "neighbour"))
        current_edges = _normalise_edges(
            _with_min_neighbour(current_edges).select(endpoints, "lowest")
        )
    return current_edges.withColumnRenamed("neighbour", "root")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, and direct each edge from the larger ``node`` to the smaller ``neighbour``."""
    pairs = edges.toDF("a", "b").filter("a != b")
    return checkpoint(
        pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour"
        ).distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each node and its neighbours.

    The minima are partially aggregated before the shuffle, and checkpointed so that a skew join can split
    high-degree nodes.
    """
    min_neighbours = checkpoint(
        edges.groupBy("node").agg(F.min(least("node", "neighbour")).alias("lowest"))
    )
    return edges.join(hint_shuffle_join(min_neighbours), "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS points), struct(neighbour AS node, 0 AS points)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("sum(points) > 0 AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
