"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges are rows of ``child, parent`` with ``child > parent``. Both steps aggregate a minimum per node
and join it back, so no task has to hold a node's adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import MaterializedLookup


def star_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    edges = MaterializedLookup(edges.distinct()).rows
    while not _is_star_forest(edges):
        edges = MaterializedLookup(
            _small_star(MaterializedLookup(_large_star(edges)).rows)
        ).rows
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = MaterializedLookup(_min_parents(edges).toDF("parent", "least")).join_to(
        edges, "parent", "left"
    )
    return joined.select("child", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = MaterializedLookup(_min_parents(edges)).join_to(edges, "child")
    return joined.select(
        child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    has_extra_edge = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(has_extra_edge.alias("tangled"))
        .filter("tangled")
        .count()
    )
