"""Connected components by alternating large-star and small-star steps.

The method follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is logarithmic in path length, and the number of edges never grows.
A node's neighbours are aggregated with ``min`` and joined back, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from epitally.operators.lookups import with_group_aggregates
from epitally.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the component's smallest node and has no row of its own.
    """
    edges = edge_list.toDF("a", "b").filter("a <> b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    while True:
        edges = materialize(edges.distinct(), "components")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], F.min("other").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    return (
        _with_smallest_neighbour(_symmetrize_edges(edges))
        .filter("other > node")
        .select(col("other").alias("node"), least("node", "smallest").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    src = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    return _with_smallest_neighbour(edges).select(
        src.alias("node"), col("smallest").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count("*").alias("degree"))
        .filter("smallest < node AND degree > 1")
        .isEmpty()
    )
