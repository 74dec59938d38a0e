"""Distributed connected components using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the smallest reachable node.

    Isolated nodes and the smallest node of each component are omitted, as each is its own
    component id. Self-loops, duplicate edges and edges with a null endpoint are ignored.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so a chain converges in a logarithmic number of iterations. Neighbours are
    reduced by partial aggregation and never collected into a list, and each iteration starts from
    a materialized table.
    """
    oriented_edges = stored(_orient_edges(edges), "links")
    while not _is_star_forest(oriented_edges):
        oriented_edges = stored(_small_star(_large_star(oriented_edges)), "links")
    return oriented_edges.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter("a != b")
    return valid_edges.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum ``low`` per ``high``, materialized so Spark can split skewed join keys."""
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return stored(min_neighbours, "lowest-neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges, "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum of those neighbours."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return _orient_edges(joined.selectExpr("if(low = lowest, high, low)", "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return degrees.filter("leaf AND degree > 1").isEmpty()
