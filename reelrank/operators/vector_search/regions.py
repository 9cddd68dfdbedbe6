"""Partitioning of items into regions of similar vectors, and routing of queries to regions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.arrays import (
    column_or_default,
    to_lists,
    to_matrix,
    to_numpy,
    extend_schema,
)
from reelrank.operators.vector_search.block import iter_query_batches
from reelrank.operators.vector_search.geometry import (
    BoundingBoxes,
    Frame,
    Splits,
    outranks_threshold,
    normalize_for_metric,
    round_scores,
)
from reelrank.scratch import materialize

# Fit at most 2**MAX_DEPTH regions from SAMPLES_PER_REGION items each, to limit the data collected
# and broadcast. The sample only sets the region boundaries; score bounds come from all items.
MAX_DEPTH = 14
SAMPLES_PER_REGION = 16
MIN_SAMPLE_SIZE = 8192

Batches = Iterator[pa.RecordBatch]


class RegionRouter:
    """Routes queries to regions on the executors, using the regions' broadcast bounding boxes."""

    def __init__(self, frame: Frame, boxes: Broadcast, metric: str):
        self._frame = frame
        self._boxes = boxes
        self._metric = metric

    def with_home(self, queries_df: DataFrame) -> DataFrame:
        """Add ``home``, the region with the highest estimated score."""
        return queries_df.mapInArrow(
            self._add_home, extend_schema(queries_df, "home INT")
        )

    def with_regions(self, queries_df: DataFrame) -> DataFrame:
        """Add ``regions``: those other than ``home`` whose bound beats the ``floor`` threshold."""
        return queries_df.mapInArrow(
            self._add_regions, extend_schema(queries_df, "regions ARRAY<INT>")
        )

    def _add_home(self, batches: Batches) -> Batches:
        regions = to_numpy(self._boxes.value["region"])
        for queries, _, estimates in self._bounds(batches):
            yield queries.append_column(
                "home", pa.array(regions[estimates.argmax(axis=1)])
            )

    def _add_regions(self, batches: Batches) -> Batches:
        regions, min_ids = (
            to_numpy(self._boxes.value[name]) for name in ("region", "first_id")
        )
        for queries, bounds, _ in self._bounds(batches):
            threshold = column_or_default(queries, "floor", -np.inf)[:, None]
            threshold_id = column_or_default(
                queries, "floor_id", np.iinfo(np.int64).max
            )[:, None]
            is_unvisited = regions != column_or_default(queries, "home", -1)[:, None]
            is_candidate = (
                outranks_threshold(
                    round_scores(bounds), min_ids, threshold, threshold_id
                )
                & is_unvisited
            )
            offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()]).astype(
                np.int32
            )
            candidate_regions = pa.ListArray.from_arrays(
                offsets, regions[np.nonzero(is_candidate)[1]]
            )
            yield queries.append_column("regions", candidate_regions)

    def _bounds(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        extents = (
            to_matrix(self._boxes.value[name]) for name in ("low", "high", "mean")
        )
        boxes = BoundingBoxes(self._frame, *extents)
        for batch in batches:
            for rows in iter_query_batches(np.arange(len(batch))):
                queries = batch.slice(rows[0], len(rows))
                vectors = normalize_for_metric(
                    to_matrix(queries["vector"]), self._metric
                )
                yield queries, *boxes.bounds(
                    vectors, column_or_default(queries, "effort", 1.0)
                )


def fit_regions(
    items_df: DataFrame,
    query_sample: np.ndarray | None,
    metric: str,
    num_regions: int,
    num_items: int,
) -> tuple[DataFrame, RegionRouter]:
    """Fit about ``num_regions`` regions; return the items with a ``region`` column and a router."""
    depth = min((num_regions - 1).bit_length(), MAX_DEPTH)
    sample_size = max(MIN_SAMPLE_SIZE, SAMPLES_PER_REGION << depth)
    downsampled_df = items_df.filter(
        F.xxhash64("item_id") % max(num_items // (2 * sample_size), 1) == 0
    )
    item_sample = normalize_for_metric(
        sample_vectors(downsampled_df, sample_size), metric
    )
    frame = Frame.fit(item_sample, query_sample, metric)
    splits, _ = Splits.fit(
        frame.points(item_sample), min(depth, len(item_sample).bit_length() - 1)
    )

    def assign_regions(batches: Batches) -> Batches:
        for batch in batches:
            vectors = normalize_for_metric(to_matrix(batch["vector"]), metric)
            points = frame.points(vectors)
            yield (
                batch.append_column("region", pa.array(splits.leaf_of(points)))
                .append_column("scaled", to_lists(vectors))
                .append_column("point", to_lists(points))
            )

    extra_ddl = "region INT, scaled ARRAY<DOUBLE>, point ARRAY<DOUBLE>"
    assigned_df = items_df.mapInArrow(
        assign_regions, extend_schema(items_df, extra_ddl)
    )
    dim = item_sample.shape[1]
    boxes_df = assigned_df.groupBy("region").agg(
        _aggregate_per_axis("min", "point", dim + 1).alias("low"),
        _aggregate_per_axis("max", "point", dim + 1).alias("high"),
        _aggregate_per_axis("avg", "scaled", dim).alias("mean"),
        F.min("item_id").alias("first_id"),
    )
    broadcast_boxes = items_df.sparkSession.sparkContext.broadcast(
        boxes_df.toArrow().sort_by("first_id")
    )
    return materialize(assigned_df.drop("scaled", "point")), RegionRouter(
        frame, broadcast_boxes, metric
    )


def sample_vectors(df: DataFrame, sample_size: int) -> np.ndarray | None:
    """Return the vectors of the ``sample_size`` lowest-hash rows, independent of partitioning."""
    sample = (
        df.orderBy(F.xxhash64(*df.columns))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    return to_matrix(sample["vector"]) if len(sample) else None


def _aggregate_per_axis(agg_func: str, column: str, width: int) -> Column:
    return F.array(*(F.expr(f"{agg_func}({column}[{axis}])") for axis in range(width)))
