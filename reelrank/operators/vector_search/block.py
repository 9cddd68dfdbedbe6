"""A task's size-bounded, in-memory item block, indexed by tag and tiled by vector similarity."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.operators.arrays import (
    distinct,
    isin_sorted,
    column_or_default,
    to_matrix,
    to_numpy,
)
from reelrank.operators.vector_search.geometry import (
    BoundingBoxes,
    Frame,
    Splits,
    normalize_for_metric,
)

# Maximum items and queries per matrix multiplication, sized to fit in the CPU cache.
TILE_ITEMS = 512
QUERY_BATCH_SIZE = 256

# Approximate number of items sampled from a shelf to fit its coordinate frame.
BASIS_SAMPLE_SIZE = 4096

# Vectors are converted in batches of this size to avoid a full intermediate copy.
CONVERSION_BATCH_SIZE = 8192

# Sentinel codes for a query without a tag, and for a tag that no item in the block has.
NO_TAG, ABSENT_TAG = -1, -2

# Filter columns whose values many queries share, and the default bounds of the year filter.
FILTER_COLUMNS = ("shelf", "with_tag", "without_tag", "year_from", "year_to")
FIRST_YEAR, LAST_YEAR = -(2**31), 2**31 - 1

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def iter_query_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Split query indices into batches sized for one matrix multiplication."""
    return (
        rows[start : start + QUERY_BATCH_SIZE]
        for start in range(0, len(rows), QUERY_BATCH_SIZE)
    )


def _convert_in_batches(
    convert: Callable, rows: np.ndarray | pa.ChunkedArray
) -> np.ndarray:
    """Build a matrix by applying ``convert`` to batches of ``rows``, which must not be empty."""
    matrix = np.empty((len(rows), convert(rows[:1]).shape[1]))
    for start in range(0, len(rows), CONVERSION_BATCH_SIZE):
        matrix[start : start + CONVERSION_BATCH_SIZE] = convert(
            rows[start : start + CONVERSION_BATCH_SIZE]
        )
    return matrix


class ItemBlock:
    """Items sorted by id. Each shelf (the items with a given tag) is tiled lazily on first search.

    ``askers`` is a sample of representative query vectors used to optimize the tiling.
    """

    def __init__(self, items: pa.Table, metric: str, askers: np.ndarray | None = None):
        items = items.sort_by("item_id")
        self.metric, self._askers = metric, askers
        self.ids = to_numpy(items["item_id"])
        self.vectors = _convert_in_batches(
            lambda batch: normalize_for_metric(to_matrix(batch), metric),
            items["vector"],
        )
        self._tiles: dict[int, tuple[list[np.ndarray], BoundingBoxes]] = {}
        if "year" in items.column_names:
            self._years = to_numpy(items["year"])
        if "tags" in items.column_names:
            tags = items["tags"].combine_chunks()
            encoded_tags = pc.dictionary_encode(tags.flatten())
            item_idx = to_numpy(pc.list_parent_indices(tags))
            self._tags = encoded_tags.dictionary
            self._tagged = distinct(
                self._pair(to_numpy(encoded_tags.indices), item_idx)
            )

    def tag_codes(self, queries: pa.Table, column: str) -> np.ndarray:
        """Encode a query tag column with this block's tag dictionary."""
        if column not in queries.column_names:
            return np.full(len(queries), NO_TAG)
        codes = to_numpy(
            pc.fill_null(pc.index_in(queries[column], self._tags), ABSENT_TAG)
        )
        return np.where(to_numpy(queries[column].is_null()), NO_TAG, codes)

    def members(self, shelf: int) -> np.ndarray:
        """Return the indices of a shelf's items."""
        num_items = len(self.ids)
        if shelf == NO_TAG:
            return np.arange(num_items)
        start, end = np.searchsorted(
            self._tagged, [shelf * num_items, (shelf + 1) * num_items]
        )
        return self._tagged[start:end] - shelf * num_items

    def filters(self, queries: pa.Table) -> np.ndarray:
        """Encode each query's :data:`FILTER_COLUMNS` as a numeric row."""
        year_bounds = column_or_default(
            queries, "year_from", FIRST_YEAR
        ), column_or_default(queries, "year_to", LAST_YEAR)
        return np.column_stack(
            [
                *(self.tag_codes(queries, column) for column in FILTER_COLUMNS[:3]),
                *year_bounds,
            ]
        )

    def passing(
        self,
        shelf: int,
        required_tag: int,
        excluded_tag: int,
        year_from: int,
        year_to: int,
    ) -> np.ndarray:
        """Return the indices of the items that match one row of :meth:`filters`."""
        item_idx = self.members(shelf)
        if (year_from, year_to) != (FIRST_YEAR, LAST_YEAR):
            years = self._years[item_idx]
            item_idx = item_idx[(years >= year_from) & (years <= year_to)]
        for tag, is_excluded in ((required_tag, False), (excluded_tag, True)):
            if tag != NO_TAG:
                item_idx = item_idx[
                    np.isin(
                        item_idx, self.members(tag), invert=is_excluded, kind="table"
                    )
                ]
        return item_idx

    def tiling(self, shelf: int) -> tuple[list[np.ndarray], BoundingBoxes]:
        """Return a shelf's tiles as item indices and their bounding boxes, cached per shelf."""
        if shelf not in self._tiles:
            self._tiles[shelf] = self._cut(self.members(shelf))
        return self._tiles[shelf]

    def tiles(
        self, shelf: int, queries: np.ndarray, effort: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return a shelf's tiles as item indices, with each query's :meth:`BoundingBoxes.bounds`."""
        tiles, boxes = self.tiling(shelf)
        batch_bounds = (
            boxes.bounds(queries[batch], effort[batch])
            for batch in iter_query_batches(np.arange(len(queries)))
        )
        return tiles, *map(np.vstack, zip(*batch_bounds))

    def restrictions(self, queries: pa.Table) -> Iterator[PairPredicate]:
        """Yield predicates over (query indices, item indices) for the columns that filter hits."""
        active_columns = [
            column
            for column in queries.column_names
            if queries[column].null_count < len(queries)
        ]
        if "not_id" in active_columns:
            excluded_idx = self._positions(queries["not_id"])
            yield lambda query_idx, item_idx: item_idx != excluded_idx[query_idx]
        if "year_from" in active_columns:
            year_from = column_or_default(queries, "year_from", FIRST_YEAR)
            yield lambda query_idx, item_idx: self._years[item_idx] >= year_from[
                query_idx
            ]
        if "year_to" in active_columns:
            year_to = column_or_default(queries, "year_to", LAST_YEAR)
            yield lambda query_idx, item_idx: self._years[item_idx] <= year_to[
                query_idx
            ]
        if "with_tag" in active_columns:
            required_tags = self.tag_codes(queries, "with_tag")
            yield lambda query_idx, item_idx: (
                required_tags[query_idx] == NO_TAG
            ) | self._has(required_tags[query_idx], item_idx)
        if "without_tag" in active_columns:
            excluded_tags = self.tag_codes(queries, "without_tag")
            yield lambda query_idx, item_idx: ~self._has(
                excluded_tags[query_idx], item_idx
            )
        if "seen" in active_columns:
            seen_lists = queries["seen"].combine_chunks()
            seen_idx = self._positions(seen_lists.flatten())
            seen_pairs = np.sort(
                self._pair(to_numpy(pc.list_parent_indices(seen_lists)), seen_idx)[
                    seen_idx >= 0
                ]
            )
            yield lambda query_idx, item_idx: ~isin_sorted(
                self._pair(query_idx, item_idx), seen_pairs
            )

    def _pair(self, label: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        """Pack a label and an item index into one composite key that sorts by label first."""
        return label.astype(np.int64) * len(self.ids) + item_idx

    def _has(self, tags: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        has_tag = tags >= 0
        has_tag[has_tag] = isin_sorted(
            self._pair(tags[has_tag], item_idx[has_tag]), self._tagged
        )
        return has_tag

    def _positions(self, ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the index of each id in the block, or -1 for null and unknown ids."""
        id_values = to_numpy(pc.fill_null(ids, 0))
        is_known = isin_sorted(id_values, self.ids) & to_numpy(ids.is_valid())
        return np.where(is_known, np.searchsorted(self.ids, id_values), -1)

    def _cut(self, item_idx: np.ndarray) -> tuple[list[np.ndarray], BoundingBoxes]:
        vectors = self.vectors
        sample_idx = item_idx[:: len(item_idx) // BASIS_SAMPLE_SIZE + 1]
        frame = Frame.fit(vectors[sample_idx], self._askers, self.metric)
        points = _convert_in_batches(
            lambda batch: frame.points(vectors[batch]), item_idx
        )
        _, leaves = Splits.fit(
            points, math.ceil(math.log2(max(len(item_idx) / TILE_ITEMS, 1)))
        )
        extents = (
            (points[leaf].min(0), points[leaf].max(0), vectors[item_idx[leaf]].mean(0))
            for leaf in leaves
        )
        return [np.sort(item_idx[leaf]) for leaf in leaves], BoundingBoxes(
            frame, *map(np.array, zip(*extents))
        )


Kernel = Callable[[pa.Table, ItemBlock], Iterator[pa.Table]]
