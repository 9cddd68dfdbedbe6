"""Cluster users and group near-duplicate movies by vector similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.operators.arrays import to_matrix, to_numpy
from reelrank.operators.components import EDGES_SCHEMA, UnionFind, connected_components
from reelrank.operators.skew import salted_join
from reelrank.operators.vector_search import COSINE, build_index
from reelrank.operators.vector_search.block import NO_TAG, ItemBlock, iter_query_batches
from reelrank.operators.vector_search.geometry import round_scores, l2_normalize
from reelrank.scratch import materialize

SEGMENT_ITERATIONS = 20

# Number of queries for which a task holds all tile bounds in memory at once.
QUERY_BATCH_SIZE = 4096


def cluster_users(users: DataFrame, n_segments: int, seed: int = 12) -> DataFrame:
    """Cluster user vectors with k-means and return ``user_id, segment``, numbered from 0."""
    if not users.agg(F.min("vector") != F.max("vector")).first()[0]:
        # K-means needs at least two distinct points.
        return users.select("user_id", F.lit(0).alias("segment"))
    vectors = users.select("user_id", array_to_vector("vector").alias("vector"))
    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=SEGMENT_ITERATIONS,
        featuresCol="vector",
        predictionCol="segment",
    )
    return kmeans.fit(vectors).transform(vectors).select("user_id", "segment")


def near_duplicate_groups(movies: DataFrame, min_cosine: float) -> DataFrame:
    """Find connected components of movies linked by a cosine of at least ``min_cosine``.

    Returns ``movie_id, group_id, group_size``, where ``group_id`` is the group's smallest movie
    id. Tasks emit a spanning forest instead of all similar pairs, so huge groups stay cheap.
    """
    if min_cosine <= 0:
        raise ValueError("min_cosine must be positive")
    items = materialize(movies.select(F.col("movie_id").alias("item_id"), "vector"))
    queries = items.withColumns({"floor": F.lit(float(min_cosine)), "k": F.lit(1)})
    index = build_index(items, COSINE, useful_copies=1)
    edges = index.scan(
        queries, ["item_id"], _build_spanning_forest, StructType.fromDDL(EDGES_SCHEMA)
    )
    components = connected_components(materialize(edges))
    members = materialize(
        items.join(components, F.col("item_id") == F.col("child"), "left").select(
            F.col("item_id").alias("movie_id"),
            F.coalesce("parent", "item_id").alias("group_id"),
        )
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return salted_join(members, group_sizes, "group_id").select(
        "movie_id", "group_id", "group_size"
    )


def _build_spanning_forest(queries: pa.Table, block: ItemBlock) -> Iterator[pa.Table]:
    """Yield a spanning forest of query-item pairs whose cosine meets the query's ``floor``."""
    forest = UnionFind(np.concatenate([to_numpy(queries["item_id"]), block.ids]))
    for offset in range(0, len(queries), QUERY_BATCH_SIZE):
        _union_similar_pairs(forest, queries.slice(offset, QUERY_BATCH_SIZE), block)
    yield forest.edges()


def _union_similar_pairs(
    forest: UnionFind, queries: pa.Table, block: ItemBlock
) -> None:
    query_ids = to_numpy(queries["item_id"])
    thresholds = to_numpy(queries["floor"])[:, None]
    query_vectors = l2_normalize(to_matrix(queries["vector"]))
    query_nodes = forest.nodes(query_ids)
    item_nodes = forest.nodes(block.ids)
    tiles, bounds, _ = block.tiles(NO_TAG, query_vectors, np.ones(len(query_ids)))
    for item_rows, candidate_mask in zip(tiles, (round_scores(bounds) >= thresholds).T):
        tile_vectors = block.vectors[item_rows].T.copy()
        tile_nodes = item_nodes[item_rows]
        for query_rows in iter_query_batches(np.flatnonzero(candidate_mask)):
            roots = forest.roots(tile_nodes)
            if (roots == roots[0]).all():
                query_rows = query_rows[
                    forest.roots(query_nodes[query_rows]) != roots[0]
                ]
            scores = query_vectors[query_rows] @ tile_vectors
            has_match = (
                round_scores(scores.max(axis=1, keepdims=True))
                >= thresholds[query_rows]
            )
            query_rows = query_rows[has_match[:, 0]]
            scores = scores[has_match[:, 0]]
            query_idx, item_idx = np.nonzero(
                round_scores(scores) >= thresholds[query_rows]
            )
            forest.join(query_nodes[query_rows[query_idx]], tile_nodes[item_idx])
