"""Connected components of a graph given as ``child, parent`` edges with ``child > parent``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.arrays import distinct, to_numpy
from reelrank.operators.skew import salted_join
from reelrank.scratch import materialize

EDGES_SCHEMA = "child BIGINT, parent BIGINT"

# Number of edges a task buffers before merging them.
MAX_LOCAL_MERGE_EDGES = 2_000_000


class UnionFind:
    """Task-local union-find over the indices of sorted ``ids``; each root is its set's minimum."""

    def __init__(self, ids: np.ndarray):
        self.ids = distinct(ids)
        self._parent = np.arange(len(self.ids))

    def nodes(self, ids: np.ndarray) -> np.ndarray:
        """Return the node index of each id."""
        return np.searchsorted(self.ids, ids)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Find the root of each node, using path halving."""
        while not np.array_equal(
            grandparents := self._parent[self._parent[nodes]], nodes
        ):
            self._parent[nodes] = grandparents
            nodes = grandparents
        return nodes

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of nodes."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def edges(self) -> pa.Table:
        """Return an edge from each non-root id to its root."""
        roots = self.ids[self.roots(np.arange(len(self.ids)))]
        is_child = roots != self.ids
        return pa.table({"child": self.ids[is_child], "parent": roots[is_child]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each node to the smallest node in its component, omitting self-loops.

    Edges are first merged within each partition. Large-star and small-star steps (Kiveris et
    al., 2014) then merge across partitions, in a number of passes logarithmic in the chain length.
    """
    edges = _merge_within_partitions(edges)
    while not _has_converged(edges):
        symmetric_edges = edges.union(edges.select("parent", "child"))
        large_star = _join_min_neighbour(symmetric_edges).filter(
            F.col("parent") > F.col("child")
        )
        edges = materialize(
            large_star.select("parent", "least").distinct().toDF("child", "parent")
        )
        endpoints = F.explode(F.array("child", "parent")).alias("child")
        small_star = _join_min_neighbour(edges).select(
            endpoints, F.col("least").alias("parent")
        )
        edges = _merge_within_partitions(small_star)
    return edges


def _join_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("child").agg(
        F.least(F.min("parent"), "child").alias("least")
    )
    return salted_join(edges, min_neighbours, "child")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.expr("stack(2, child, true, parent, false) AS (node, is_child)")
    )
    needs_merge = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(needs_merge.alias("unfinished"))
        .filter("unfinished")
        .isEmpty()
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    def merge_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        child, parent = map(to_numpy, pa.Table.from_batches(batches).columns)
        forest = UnionFind(np.concatenate([child, parent]))
        forest.join(forest.nodes(child), forest.nodes(parent))
        return forest.edges().to_batches()

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= MAX_LOCAL_MERGE_EDGES:
                yield from merge_batches(buffer)
                buffer = []
        if buffer:
            yield from merge_batches(buffer)

    # A retried task may produce a different but equally valid forest. Materialize each task's edges
    # before the next shuffle so that output from different attempts is never mixed.
    return materialize(
        edges.distinct().mapInArrow(merge_partition, EDGES_SCHEMA)
    ).distinct()
