"""Vector index construction, choosing a broadcast or sharded index by the size of the items."""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.vector_search.block import ItemBlock, Kernel
from reelrank.operators.vector_search.geometry import COSINE, DOT
from reelrank.operators.vector_search.matching import (
    find_top_k_matches,
    build_hit_schema,
)
from reelrank.operators.vector_search.regions import sample_vectors
from reelrank.operators.vector_search.sharded import ShardedIndex
from reelrank.schemas import create_empty_df
from reelrank.scratch import materialize_with_metrics

# Item sets whose in-memory size exceeds this threshold are sharded instead of broadcast.
BROADCAST_BYTES = 64 << 20

# Number of query vectors sampled to tune a dot-product index.
QUERY_SAMPLE_SIZE = 512


class BroadcastIndex:
    """An index that broadcasts all items, so results need no merging across tasks."""

    def __init__(self, items: "PreparedItems", metric: str, askers: np.ndarray | None):
        self._ids = items.rows.select("item_id")
        self._is_empty = not items.count
        self._shared = items.shared
        self._metric = metric
        self._askers = askers

    def top_k(
        self, queries_df: DataFrame, keys: Sequence[str], seen: DataFrame | None = None
    ) -> DataFrame:
        """Return each query's top ``k`` items as ``keys``, ``rank``, ``item_id`` and ``score``.

        ``keys`` must be non-null and uniquely identify a query. Hits are ranked by score rounded to
        six decimals, then by id. ``seen`` has a subset of the key columns and an ``item_id`` to
        exclude for the matching queries; a query may have any number of such rows.
        """
        queries_df = queries_df.filter(F.col("k") > 0)
        if seen is not None:
            # Collect only indexed ids, so no list can outgrow the size-checked item set.
            indexed_seen_df = seen.join(
                F.broadcast(self._ids), "item_id", "left_semi"
            ).distinct()
            join_keys = seen.drop("item_id").columns
            seen_lists_df = indexed_seen_df.groupBy(*join_keys).agg(
                F.collect_list("item_id").alias("seen")
            )
            queries_df = queries_df.join(seen_lists_df, join_keys, "left")
        kernel = partial(find_top_k_matches, keys=keys)
        return self.scan(
            queries_df, keys, kernel, build_hit_schema(queries_df, keys)
        ).drop("rounded")

    def scan(
        self,
        queries_df: DataFrame,
        keys: Sequence[str],
        kernel: Kernel,
        schema: StructType,
    ) -> DataFrame:
        """Apply ``kernel`` to each query batch and the broadcast items."""
        broadcast_items = self._shared
        metric = self._metric
        query_sample = self._askers
        if self._is_empty:
            return create_empty_df(queries_df.sparkSession, schema.toDDL())

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = ItemBlock(broadcast_items.value, metric, query_sample)
            for batch in batches:
                for table in kernel(pa.table(batch), block):
                    yield from table.to_batches()

        # Queries are small but expensive to process, so file size is a poor basis for partitioning.
        partitioned_df = queries_df.repartition(
            _busy_tasks(queries_df.sparkSession), F.xxhash64(*keys)
        )
        if "shelf" in queries_df.columns:
            partitioned_df = partitioned_df.sortWithinPartitions("shelf")
        return partitioned_df.mapInArrow(scan_partition, schema)


VectorIndex = BroadcastIndex | ShardedIndex


class PreparedItems:
    """Items materialized and sized once, for reuse by indexes under either metric.

    Ids must be unique, and all vectors must have the same dimension and only finite values.
    """

    def __init__(self, items_df: DataFrame):
        sized_df = items_df.withColumn("bytes", _estimate_item_bytes(items_df))
        total_bytes = F.sum("bytes")
        self.rows, self.count, self._size = materialize_with_metrics(
            sized_df, F.count("*"), total_bytes
        )
        self.are_few = (self._size or 0) <= BROADCAST_BYTES

    def index(self, metric: str, askers: DataFrame | None = None) -> VectorIndex:
        """Build a DOT or COSINE index. Representative query vectors in ``askers`` speed up DOT."""
        query_sample = (
            sample_vectors(askers, QUERY_SAMPLE_SIZE)
            if askers and metric == DOT
            else None
        )
        if self.are_few:
            return BroadcastIndex(self, metric, query_sample)
        return ShardedIndex(self.rows, metric, query_sample, self.count, self._size)

    @cached_property
    def shared(self) -> Broadcast:
        """The items as a broadcast Arrow table. Use only when :attr:`are_few` is true."""
        return self.rows.sparkSession.sparkContext.broadcast(
            self.rows.drop("bytes").toArrow()
        )


def build_index(
    items_df: DataFrame,
    metric: str,
    useful_copies: int | None = None,
    askers: DataFrame | None = None,
) -> VectorIndex:
    """Build a reusable search index for one metric; see :class:`PreparedItems`.

    Items that differ only by id always tie, so only the k smallest of those ids can be in a top k.
    Pass that limit as ``useful_copies`` to drop excess duplicates before sharding.
    """
    if metric not in (DOT, COSINE):
        raise ValueError(f"unknown metric {metric!r}")
    prepared = PreparedItems(items_df)
    if not prepared.are_few and useful_copies is not None:
        content_cols = items_df.drop("item_id").columns
        hashed_df = prepared.rows.withColumn("_hash", F.xxhash64(*content_cols))
        capped_df = top_k_per_group(
            hashed_df, ["_hash", *content_cols], [F.asc("item_id")], useful_copies
        )
        prepared = PreparedItems(capped_df.select("item_id", *content_cols))
    return prepared.index(metric, askers)


def _busy_tasks(spark: SparkSession) -> int:
    """Return a task count that uses all cores but stays low, as each task re-tiles the items."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return num_tasks if uses_dynamic_allocation else min(num_tasks, 4 * num_cores)


def _estimate_item_bytes(items_df: DataFrame) -> Column:
    """Estimate an item's in-memory size: id, year, vector, and tags with their indices."""
    size_bytes = 16 + 8 * F.size("vector")
    if "tags" in items_df.columns:
        size_bytes += 12 * F.size("tags") + F.octet_length(F.array_join("tags", ""))
    return size_bytes
