"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond" (2014).
Edges point from a ``node`` to a smaller ``neighbor``. Both steps preserve connectivity and
redirect edges until every component is a star centered on its smallest node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewood.operators.grouping import with_group_aggregates
from tablewood.workspace import materialize_to_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``component``, its smallest reachable node.

    The smallest node itself is omitted. Duplicate edges, self-loops and null endpoints are ignored.
    Edges are materialized after each iteration, so executor loss recomputes at most one iteration.
    """
    endpoint_cols = links.columns
    edges = links.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("neighbor"),
    )
    edges = edges.filter(F.col("node") != F.col("neighbor"))
    while True:
        edges = materialize_to_parquet(edges.distinct(), "star-edges")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("neighbor", "component")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    larger_neighbors = _with_min_neighbor(_symmetrize_edges(edges)).filter(
        F.col("neighbor") > F.col("node")
    )
    return larger_neighbors.select("neighbor", F.least("node", "smallest")).toDF(
        "node", "neighbor"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    source_node = F.coalesce(F.nullif("neighbor", "smallest"), "node")
    return (
        _with_min_neighbor(edges)
        .select(source_node, "smallest")
        .toDF("node", "neighbor")
    )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "neighbor", smallest=F.min("neighbor"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbor", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    is_unconverged = (F.min("neighbor") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
    )
    return nodes.filter("is_unsettled").count() == 0
