"""Connected components using alternating large-star and small-star operations (Kiveris et al., SoCC 2014).

A long chain converges in a logarithmic number of iterations rather than one per edge, the edge count never
grows, and each node's neighbours are aggregated to their minimum without collecting an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch


def connected_components(
    input_edges: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to `root`, the smallest node in its component. Roots are omitted.

    The result is materialized in `scratch`, where each iteration replaces the previous one.
    """
    scratch = scratch or Scratch(input_edges.sparkSession)
    directed_edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = scratch.materialize(directed_edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = scratch.materialize(_small_star(_large_star(edges)), replacing=edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return (
        lookup_join(edges, min_neighbours, "root", "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    neighbours = lookup_join(edges, min_neighbours, "node")
    return neighbours.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    nodes = endpoints.groupBy("id").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_inner")
    )
    return nodes.where("is_inner").isEmpty()
