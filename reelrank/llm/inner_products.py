"""Exact top-k inner product search with norm-based pruning (after Li et al., FEXIPRO, 2017).

Queries and items are hash-partitioned into blocks of bounded size, and each task processes one
block of each. Items are scanned by descending norm, and a query terminates early once no remaining
item can enter its top k. Other scores are bounded by a partial inner product over the leading
singular directions plus a Cauchy-Schwarz bound on the residual. Only pairs that survive pruning
are scored, using integer arithmetic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank.llm.batches import offsets, local_indices, run_offsets
from reelrank.operators.arrays import to_numpy
from reelrank.operators.ranking import top_k_per_group
from reelrank.scratch import materialize

# Target number of vector components per block.
BLOCK_VALUES = 2_000_000

# Batch sizes for queries, item panels (slices of an item block) and exactly scored pairs.
# Panels start small because nothing can be pruned until a query has k results.
QUERY_BATCH_SIZE = 512
FIRST_PANEL, LAST_PANEL = 32, 2048
SCORED_PAIRS = 8192

# Fraction of the items' total squared norm captured by the leading singular directions.
HEAD_ENERGY = 0.85

# Bounds are padded by this fraction of the product of the norms, so rounding cannot prune a tie.
TOLERANCE = 1e-9

HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, steps: int = 256) -> Column:
    """Quantize each component x to ``floor(steps * x)``, or null if it is not finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * steps)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < math.inf, F.floor(x)))


def top_inner_products(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and
    items with the query's id are excluded. Shorter vectors are zero-padded. Rows are deduplicated,
    and queries with the same id share one ranking. A row is dropped if its id, its vector or any
    component is null, or if its norm is 2**31 or more, since scores must fit in 64 bits.
    """
    queries = materialize(_filter_valid_vectors(queries))
    items = materialize(_filter_valid_vectors(items))
    query_blocks = _block_count(queries)
    cores = items.sparkSession.sparkContext.defaultParallelism
    item_blocks = max(_block_count(items), math.ceil(cores / query_blocks))

    def group_by_blocks(
        rows: DataFrame, key: str, n_blocks: int, other_key: str, n_other: int
    ) -> GroupedData:
        other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        rows = rows.withColumn(key, F.pmod(F.hash("vec_id", "vector"), n_blocks))
        return rows.withColumn(other_key, other_block_ids).groupBy(
            "query_block", "item_block"
        )

    def search(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        batches = (
            _search_block(query_table, item_table, k)
            if len(query_table) and len(item_table) and k > 0
            else []
        )
        return pa.Table.from_batches(batches, HITS_SCHEMA)

    query_groups = group_by_blocks(
        queries, "query_block", query_blocks, "item_block", item_blocks
    )
    item_groups = group_by_blocks(
        items, "item_block", item_blocks, "query_block", query_blocks
    )
    hits = query_groups.cogroup(item_groups).applyInArrow(
        search, "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    top_hits = top_k_per_group(
        hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    ).distinct()


def _block_count(rows: DataFrame) -> int:
    n_values = rows.agg(F.count("*") * F.max(F.size("vector") + 1)).first()[0]
    return math.ceil((n_values or 1) / BLOCK_VALUES)


class _ItemBlock:
    """A block of items sorted by descending norm and projected onto its singular directions."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        vector_hashes = vectors @ np.random.RandomState(0).randint(
            2**62, size=vectors.shape[1]
        )
        order = np.lexsort((ids, vector_hashes, -sq_norms))
        # Keep k + 1 copies of a duplicate vector: only k can rank, but one may be the query itself.
        differs = (np.diff(vectors[order], axis=0) != 0).any(axis=1)
        order = order[local_indices(np.diff(run_offsets(offsets(differs)))) <= k]
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.lengths = np.sqrt(sq_norms[order])
        float_vectors = self.vectors.astype(np.float64)
        self._axes, energy, _ = np.linalg.svd(float_vectors.T @ float_vectors)
        self._head = np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum()) + 1
        self.outlines = self.outline(self.vectors)

    def outline(self, vectors: np.ndarray) -> np.ndarray:
        """Return low-dimensional vectors whose inner products upper-bound the exact ones."""
        rotated = vectors @ self._axes
        residual_norms = np.linalg.norm(rotated[:, self._head :], axis=1)
        margin = math.sqrt(TOLERANCE) * np.linalg.norm(rotated, axis=1)
        return np.column_stack([rotated[:, : self._head], residual_norms, margin])


def _search_block(
    queries: pa.Table, items: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    width = max(
        1,
        *(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, items)),
    )
    block = _ItemBlock(
        to_numpy(items["vec_id"]), _to_padded_matrix(items["vector"], width), k
    )
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[start : start + QUERY_BATCH_SIZE]
        ids = to_numpy(batch["vec_id"])
        query_idx, vec_id, score = _scan_top_k(
            ids, _to_padded_matrix(batch["vector"], width), block, k
        )
        yield pa.record_batch([ids[query_idx], vec_id, score], schema=HITS_SCHEMA)


def _scan_top_k(
    ids: np.ndarray, vectors: np.ndarray, items: _ItemBlock, k: int
) -> np.ndarray:
    """Return the top ``k`` hits per query as three rows: query index, item id and score."""
    projected = items.outline(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    top_hits = np.empty((3, 0), dtype=np.int64)
    thresholds = np.full(len(ids), -np.inf)
    start, size = 0, FIRST_PANEL
    while start < len(items.ids):
        active = np.flatnonzero(
            norms * items.lengths[start] * (1 + TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        upper_bounds = projected[active] @ items.outlines[start : start + size].T
        candidates = np.argwhere(upper_bounds >= thresholds[active, None])
        for offset in range(0, len(candidates), SCORED_PAIRS):
            rows, columns = candidates[offset : offset + SCORED_PAIRS].T
            query_idx = active[rows]
            item_idx = start + columns
            scores = np.einsum("ij,ij->i", vectors[query_idx], items.vectors[item_idx])
            hits = np.stack([query_idx, items.ids[item_idx], scores])
            top_hits = np.hstack([top_hits, hits[:, hits[1] != ids[query_idx]]])
            top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
            ranks = local_indices(np.diff(run_offsets(top_hits[0])))
            thresholds[top_hits[0, ranks == k - 1]] = top_hits[2, ranks == k - 1]
            top_hits = top_hits[:, ranks < k]
        start = start + size
        size = min(2 * size, LAST_PANEL)
    return top_hits


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    mask = np.arange(width) < to_numpy(pc.list_value_length(vectors))[:, None]
    matrix[mask] = to_numpy(pc.list_flatten(vectors))
    return matrix
