"""Task-level top-k search of one item block for a batch of queries."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelrank.functions.vectors import SCORE_DECIMALS
from reelrank.operators.arrays import (
    group_indices,
    column_or_default,
    to_matrix,
    to_numpy,
    extend_schema,
)
from reelrank.operators.vector_search.block import (
    ABSENT_TAG,
    QUERY_BATCH_SIZE,
    ItemBlock,
    iter_query_batches,
)
from reelrank.operators.vector_search.geometry import (
    outranks_threshold,
    normalize_for_metric,
    round_scores,
)

# Queries are processed in chunks that request about this many hits, to bound task memory.
HITS_PER_CHUNK = 200_000
MIN_HITS_PER_QUERY = 40

# If a filter matches at most this many items or this fraction of the shelf, score the matches
# directly. Bounds would cost more than they save, and prune nothing until a query has k hits.
SMALL_SHELF = 512
FLOAT32_FRACTION_THRESHOLD = 0.1

# Maximum number of items scored at a time.
SCORING_BATCH_SIZE = 4096


def build_hit_schema(queries_df: DataFrame, keys: Sequence[str]) -> StructType:
    """Return the output schema of :func:`find_top_k_matches`."""
    hit_ddl = "rank INT, item_id BIGINT, score DOUBLE, rounded DOUBLE"
    return extend_schema(queries_df.select(*keys), hit_ddl)


def find_top_k_matches(
    queries: pa.Table, block: ItemBlock, keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield each query's top ``k`` items in the block, one row per hit.

    If set, ``floor`` and ``floor_id`` are the rounded score and id of the query's k-th hit from
    other blocks. Only items that outrank this threshold are returned.
    """
    shelves = block.tag_codes(queries, "shelf")
    effective_k = np.minimum(to_numpy(queries["k"]), len(block.ids))
    shelf_order = np.argsort(shelves)[np.count_nonzero(shelves == ABSENT_TAG) :]
    for _, chunk in group_indices(
        np.maximum(effective_k[shelf_order], MIN_HITS_PER_QUERY).cumsum()
        // HITS_PER_CHUNK
    ):
        rows = shelf_order[chunk]
        chunk_queries = queries.take(rows)
        top_k = _TopKBuffer(chunk_queries, effective_k[rows], block)
        for shelf, shelf_rows in group_indices(shelves[rows]):
            top_k.search(shelf, shelf_rows)
        yield top_k.finish(chunk_queries.select(keys))


class _TopKBuffer:
    """Running top-k hits for a chunk of queries, with the thresholds that new hits must beat."""

    def __init__(self, queries: pa.Table, k: np.ndarray, block: ItemBlock):
        self._k = k
        self._block = block
        self._tests = list(block.restrictions(queries))
        self._vectors = normalize_for_metric(to_matrix(queries["vector"]), block.metric)
        self._scales = np.abs(self._vectors).max(axis=1)
        self._narrow = _scale_to_float32(self._vectors, self._scales[:, None])
        self._filters = block.filters(queries)
        self._effort = column_or_default(queries, "effort", 1.0)
        self._floor = column_or_default(queries, "floor", -np.inf).copy()
        self._floor_id = column_or_default(
            queries, "floor_id", np.iinfo(np.int64).max
        ).copy()
        self._hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._n_offered = 0

    def search(self, shelf: int, rows: np.ndarray) -> None:
        """Search a shelf for the given queries, applying each distinct filter once before scoring."""
        brute_force_limit = max(
            SMALL_SHELF, FLOAT32_FRACTION_THRESHOLD * len(self._block.members(shelf))
        )
        tile_search_rows = []
        filters, filter_ids = np.unique(
            self._filters[rows], axis=0, return_inverse=True
        )
        for filter_id, group in group_indices(filter_ids):
            candidates = self._block.passing(*filters[filter_id])
            if len(candidates) > brute_force_limit:
                tile_search_rows.append(rows[group])
                continue
            for start in range(0, len(candidates), SCORING_BATCH_SIZE):
                self._visit(rows[group], candidates[start : start + SCORING_BATCH_SIZE])
        if tile_search_rows:
            rows = np.concatenate(tile_search_rows)
            is_full_and_exact = np.isfinite(self._floor[rows]) & (
                self._effort[rows] == 1
            )
            for use_single_pass, group in group_indices(is_full_and_exact):
                (self._sweep_tiles if use_single_pass else self._search_tiles)(
                    shelf, rows[group]
                )

    def _sweep_tiles(self, shelf: int, rows: np.ndarray) -> None:
        """Scan tiles in one pass. Thresholds from other blocks rarely rise, so sorting gains little."""
        tiles, boxes = self._block.tiling(shelf)
        min_ids = self._block.ids[[tile[0] for tile in tiles]]
        scan_masks = []
        for batch in iter_query_batches(rows):
            bounds, _ = boxes.bounds(self._vectors[batch], self._effort[batch])
            scan_masks.append(
                self._beats(round_scores(bounds), min_ids, batch[:, None])
            )
        self._visit_tiles(rows, tiles, np.vstack(scan_masks).T)

    def _search_tiles(self, shelf: int, rows: np.ndarray) -> None:
        """Scan tiles best-first in rounds of increasing size, raising the thresholds after each."""
        tiles, boxes = self._block.tiling(shelf)
        min_ids = self._block.ids[[tile[0] for tile in tiles]]
        # Only the tile order and bounds are kept in memory for all queries at once.
        tile_rankings = []
        for batch in iter_query_batches(np.arange(len(rows))):
            bounds, estimates = boxes.bounds(
                self._vectors[rows[batch]], self._effort[rows[batch]]
            )
            order = np.argsort(-estimates, axis=1).astype(
                np.min_scalar_type(len(tiles))
            )
            tile_rankings.append(
                (
                    batch[:, None],
                    order,
                    round_scores(np.take_along_axis(bounds, order, axis=1)),
                )
            )
        round_ends = [4**n for n in range(math.ceil(math.log2(len(tiles)) / 2))]
        for start, end in pairwise([0, *round_ends, len(tiles)]):
            scan_mask = np.zeros((len(tiles), len(rows)), dtype=bool)
            for batch, order, bounds in tile_rankings:
                tile_idx = order[:, start:end]
                scan_mask[tile_idx, batch] = self._beats(
                    bounds[:, start:end], min_ids[tile_idx], rows[batch]
                )
            self._visit_tiles(rows, tiles, scan_mask)

    def _visit_tiles(
        self, rows: np.ndarray, tiles: list[np.ndarray], scan_mask: np.ndarray
    ) -> None:
        """Score each tile against the queries in ``rows`` selected by its row of ``scan_mask``."""
        for tile_idx in np.flatnonzero(scan_mask.any(axis=1)):
            self._visit(rows[scan_mask[tile_idx]], tiles[tile_idx])
            if self._n_offered > HITS_PER_CHUNK:
                self._settle()
        self._settle()

    def finish(self, keys: pa.Table) -> pa.Table:
        """Return the final top-k results, one row per hit."""
        rank = self._settle()
        query_idx, item_idx, score = self._hits[0]
        hit_columns = {
            "rank": rank.astype(np.int32),
            "item_id": self._block.ids[item_idx],
            "score": score,
        }
        key_columns = {name: keys[name].take(query_idx) for name in keys.column_names}
        return pa.table({**key_columns, **hit_columns, "rounded": round_scores(score)})

    def _beats(
        self, level: np.ndarray, item_id: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        return outranks_threshold(
            level, item_id, self._floor[query_idx], self._floor_id[query_idx]
        )

    def _visit(self, query_idx: np.ndarray, item_idx: np.ndarray) -> None:
        item_vectors = self._block.vectors.take(item_idx, axis=0)
        may_qualify = self._ceilings(query_idx, item_vectors) >= _get_tie_lower_bound(
            self._floor[query_idx]
        )
        for rows in iter_query_batches(query_idx[may_qualify]):
            scores = self._vectors[rows] @ item_vectors.T
            has_candidates = scores.max(axis=1) >= _get_tie_lower_bound(
                self._floor[rows]
            )
            if has_candidates.any():
                self._offer(scores[has_candidates], rows[has_candidates], item_idx)

    def _ceilings(self, query_idx: np.ndarray, item_vectors: np.ndarray) -> np.ndarray:
        """Return a tight upper bound on each query's best score, computed in float32 for speed.

        Both operands are scaled to magnitudes of at most 1, which bounds the rounding error.
        """
        scale = np.abs(item_vectors).max()
        dim = item_vectors.shape[1]
        items_f32 = _scale_to_float32(item_vectors, scale)
        max_scores = []
        buffer = np.empty(
            len(item_vectors) * min(len(query_idx), QUERY_BATCH_SIZE), np.float32
        )
        for rows in iter_query_batches(query_idx):
            scores = buffer[: len(item_vectors) * len(rows)].reshape(
                len(item_vectors), len(rows)
            )
            np.matmul(items_f32, self._narrow.take(rows, axis=0).T, out=scores)
            max_scores.append(scores.max(axis=0))
        error_bound = dim * (dim + 2) * float(np.finfo(np.float32).eps)
        return (
            (np.concatenate(max_scores, dtype=np.float64) + error_bound)
            * scale
            * self._scales[query_idx]
        )

    def _offer(
        self, scores: np.ndarray, rows: np.ndarray, scored_item_idx: np.ndarray
    ) -> None:
        """Buffer scores that pass the filters and thresholds, about a small multiple of k per query."""
        num_items = len(scored_item_idx)
        flat_scores = scores.ravel()
        flat_idx = np.flatnonzero(
            scores >= _get_tie_lower_bound(self._floor[rows, None])
        )
        if self._tests:
            query_idx = rows.repeat(num_items)[flat_idx]
            item_idx = np.tile(scored_item_idx, len(rows))[flat_idx]
            for predicate in self._tests:
                is_allowed = predicate(query_idx, item_idx)
                if not is_allowed.all():
                    flat_scores[flat_idx[~is_allowed]] = -np.inf
                    flat_idx = flat_idx[is_allowed]
                    query_idx = query_idx[is_allowed]
                    item_idx = item_idx[is_allowed]
        k = np.minimum(self._k[rows, None], num_items)
        if len(flat_idx) > 3 * k.sum():
            flat_idx = flat_idx[_get_top_k_candidate_mask(scores, k).ravel()[flat_idx]]
        query_idx = rows[flat_idx // num_items]
        item_idx = scored_item_idx[flat_idx % num_items]
        score = flat_scores[flat_idx]
        qualifies = self._beats(
            round_scores(score), self._block.ids[item_idx], query_idx
        )
        self._hits.append((query_idx[qualifies], item_idx[qualifies], score[qualifies]))
        self._n_offered += np.count_nonzero(qualifies)

    def _settle(self) -> np.ndarray:
        """Sort and truncate to the top k, update thresholds of queries with k hits, return ranks."""
        query_idx, item_idx, score = map(np.concatenate, zip(*self._hits))
        distinct_scores, dense_rank = np.unique(
            -round_scores(score), return_inverse=True
        )
        order = np.argsort(
            (query_idx * len(distinct_scores) + dense_rank) * len(self._block.ids)
            + item_idx
        )
        hit_counts = np.bincount(query_idx, minlength=len(self._k))
        rank = np.arange(1, len(order) + 1) - np.repeat(
            hit_counts.cumsum() - hit_counts, hit_counts
        )
        limit = np.repeat(self._k, hit_counts)
        top_k_idx = order[rank <= limit]
        kth_idx = order[rank == limit]
        self._hits, self._n_offered = [
            (query_idx[top_k_idx], item_idx[top_k_idx], score[top_k_idx])
        ], 0
        self._floor[query_idx[kth_idx]] = round_scores(score[kth_idx])
        self._floor_id[query_idx[kth_idx]] = self._block.ids[item_idx[kth_idx]]
        return rank[rank <= limit]


def _scale_to_float32(vectors: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return (vectors / np.where(scale > 0, scale, 1)).astype(np.float32)


def _get_tie_lower_bound(score: np.ndarray) -> np.ndarray:
    """Return a lower bound on the scores that could tie with ``score`` after rounding."""
    tolerance = 10.0**-SCORE_DECIMALS
    return score * (1 - np.copysign(tolerance, score)) - tolerance


def _get_top_k_candidate_mask(scores: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Return a mask of each row's top-k candidates, limiting large ties to their first ``k``."""
    kth_score = np.take_along_axis(np.sort(scores, axis=1), -k, axis=1)
    is_candidate = scores >= _get_tie_lower_bound(kth_score)
    has_many_ties = np.count_nonzero(is_candidate, axis=1) > 2 * k[:, 0]
    rounded = round_scores(scores[has_many_ties])
    kth_score = round_scores(kth_score[has_many_ties])
    is_tied = rounded == kth_score
    is_candidate[has_many_ties] = (rounded > kth_score) | (
        is_tied & (is_tied.cumsum(axis=1) <= k[has_many_ties])
    )
    return is_candidate
