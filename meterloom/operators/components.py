"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.joins import salted_join
from meterloom.operators.skew import detect_skew
from meterloom.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Contract edges ``(node, parent)``, where ``parent < node``, until each parent is its component's minimum node.

    The result has exactly one row for every node other than those roots.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_contract_edges(edges))
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    # Large-star: reattach each node's children to its minimum parent.
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    large_star_edges = salted_join(
        edges, grandparents, detect_skew(edges, ["parent"]), "left"
    )
    large_star_edges = large_star_edges.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()
    # Small-star: keep each node's minimum parent and attach its other parents to that one.
    with_min_parent = salted_join(
        large_star_edges,
        _get_min_parents(large_star_edges),
        detect_skew(edges, ["node"]),
        "left",
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min_parent.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "name").groupBy("name")
    degrees = endpoints.agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("role") == "node").alias("has_parent"),
    )
    return degrees.filter(F.col("has_parent") & (F.col("edges") > 1)).isEmpty()
