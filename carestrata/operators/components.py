"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. The edge set
never grows, and a node's neighbours are only aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.operators.joins import lookup_join
from carestrata.sources.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected `node` to its `component` root (the smallest node), omitting the roots themselves."""
    oriented_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = _materialize_distinct_edges(oriented_edges)
    while not _is_forest_of_stars(edges):
        edges = _materialize_distinct_edges(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("high != low").distinct())


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS busy"))
        .filter("busy")
        .isEmpty()
    )
