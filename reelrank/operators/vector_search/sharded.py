"""Sharded vector search for item sets that are too large to broadcast.

Items are partitioned into regions. Each query first probes its most promising region, and the k-th
score found there is used as a threshold to prune most other regions. A query for a small category
(``shelf``) bypasses the regions and scans all items of that category in one hash bucket. To handle
skew in regions and buckets, both items and queries are split further, so that every task processes
blocks of bounded size. If a filter yields fewer than k results, it is evaluated once per region,
and its queries are routed only to regions with matching items.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.operators.arrays import empty_table, to_numpy, extend_schema
from reelrank.operators.ranking import by_score, rank_rows
from reelrank.operators.skew import salted_join
from reelrank.operators.vector_search import parcels
from reelrank.operators.vector_search.block import FILTER_COLUMNS, ItemBlock, Kernel
from reelrank.operators.vector_search.matching import find_top_k_matches
from reelrank.operators.vector_search.regions import MAX_DEPTH, fit_regions
from reelrank.scratch import materialize, materialize_with_metrics
from reelrank.session import get_max_tasks

# Bytes of item data a task holds in memory at a time, and the hits or seen ids per query slice.
BLOCK_BYTES = 24 << 20
HITS_PER_BLOCK = 2_000_000
MIN_HITS_PER_PROBE = 20

# Caps the broadcast list of large categories. The rest fall back to exact search in hash buckets.
MAX_LARGE_CATEGORIES = 100_000

# Broadcast up to this many small categories, so their items can be found without a shuffle.
MAX_BROADCAST_CATEGORIES = 100_000

# A query's hits in one block in rank order, and the rounded score of the last hit (``floor``).
TOP_K_LIST_SCHEMA = "item_id ARRAY<BIGINT>, score ARRAY<DOUBLE>, floor DOUBLE"

# The kinds of input a block receives, in the order it must process them.
ITEMS, SEEN, VISITS = range(3)


class ShardedIndex:
    """An index of items partitioned into regions, fitted once and reused for all queries."""

    def __init__(
        self,
        items: DataFrame,
        metric: str,
        askers: np.ndarray | None,
        n_items: int,
        size: int,
    ):
        self._metric = metric
        self._askers = askers
        self._count = n_items
        self._n_regions = min(math.ceil(size / BLOCK_BYTES), 2**MAX_DEPTH)
        self._items, self._router = fit_regions(
            items, askers, metric, self._n_regions, n_items
        )

    def top_k(
        self, queries: DataFrame, keys: Sequence[str], seen: DataFrame | None = None
    ) -> DataFrame:
        """See :meth:`BroadcastIndex.top_k`."""
        query_cols = list(dict.fromkeys([*keys, "k"]))
        kernel = partial(_find_top_k_lists, keys=query_cols)
        schema = extend_schema(queries.select(*query_cols), TOP_K_LIST_SCHEMA)
        queries = self._with_home(queries.where(F.col("k") > 0))
        items = self._with_buckets(queries)
        seen = (
            None
            if seen is None
            else _group_seen_by_partition(seen, items, queries.schema)
        )
        initial_probes = queries.withColumn("regions", F.array("home"))
        first_pass = materialize(
            self._visit(items, initial_probes, keys, kernel, schema, seen)
        )
        # The k-th hit from any shard of the first region is a valid threshold; use the tightest.
        kth_hit = F.struct("floor", F.element_at("item_id", -1).alias("floor_id"))
        full_lists = first_pass.where(F.size("item_id") == F.col("k"))
        thresholds = (
            full_lists.groupBy(*keys)
            .agg(F.max(kth_hit).alias("end"))
            .select(*keys, "end.*")
        )
        pending_queries = queries.where(F.col("home") >= 0).join(
            thresholds, list(keys), "left"
        )
        second_pass = self.scan(pending_queries, keys, kernel, schema, seen)
        hit_lists = first_pass.unionByName(second_pass).drop("floor")
        repartitioned = hit_lists.repartition(
            get_max_tasks(hit_lists.sparkSession), *keys
        )
        hits = repartitioned.select(
            *query_cols, F.inline(F.arrays_zip("item_id", "score"))
        )
        top_hits = rank_rows(hits, keys, by_score("item_id"), F.col("k"))
        return top_hits.select(*keys, "rank", "item_id", "score")

    def scan(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        kernel: Kernel,
        schema: StructType,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to each query and every block that can meet its ``floor`` threshold."""
        routed = self._router.with_regions(queries).where(F.size("regions") > 0)
        return self._visit(
            self._items, self._where_stocked(routed), keys, kernel, schema, seen
        )

    def _where_stocked(self, routed: DataFrame) -> DataFrame:
        """For queries without a threshold, prune regions where no item matches their filters."""
        filter_cols = [name for name in FILTER_COLUMNS if name in routed.columns]
        if not filter_cols:
            return materialize(routed)
        is_unbounded = F.isnull("floor")
        filters = F.struct(*filter_cols).alias("filters")
        routed, n_unbounded = materialize_with_metrics(routed, F.count_if(is_unbounded))
        if not n_unbounded:
            return routed
        all_regions = F.explode(F.sequence(F.lit(0), F.lit(2 * self._n_regions)))
        probes = (
            routed.where(is_unbounded)
            .select(filter_cols)
            .distinct()
            .withColumn("tried", all_regions)
        )
        routed_probes = probes.withColumns({"regions": F.array("tried"), "k": F.lit(1)})
        matched = self._visit(
            self._items,
            routed_probes,
            filter_cols,
            _filter_probes_with_candidates,
            probes.schema,
            None,
        )
        regions_by_filter = matched.groupBy(filters).agg(
            F.collect_set("tried").alias("stocked")
        )
        regions = F.when(
            is_unbounded, F.array_intersect("regions", F.coalesce("stocked", F.array()))
        )
        joined = salted_join(
            routed.select("*", filters), regions_by_filter, "filters", "left"
        )
        pruned = joined.withColumn("regions", regions.otherwise(F.col("regions")))
        return materialize(pruned.drop("filters", "stocked"))

    def _with_home(self, queries: DataFrame) -> DataFrame:
        """Add ``home``: the region to probe first, or the hash bucket for a small category."""
        assigned = self._router.with_home(queries)
        if "shelf" not in queries.columns:
            return materialize(assigned)
        large_categories = (
            self._items.select(F.explode("tags").alias("tag"), "bytes")
            .groupBy(F.xxhash64("tag").alias("_large"))
            .agg(F.sum("bytes").alias("bytes"))
            .where(F.col("bytes") > BLOCK_BYTES)
            .orderBy(F.desc("bytes"), "_large")
            .limit(MAX_LARGE_CATEGORIES)
            .select("_large")
        )
        is_small = F.col("shelf").isNotNull() & F.col("_large").isNull()
        return materialize(
            assigned.join(
                F.broadcast(large_categories),
                F.xxhash64("shelf") == F.col("_large"),
                "left",
            )
            .withColumn(
                "home", F.when(is_small, self._bucket()).otherwise(F.col("home"))
            )
            .drop("_large")
        )

    def _bucket(self) -> Column:
        """Return a category's hash bucket id, which is negative to distinguish it from regions."""
        return -1 - F.pmod(F.hash("shelf"), F.lit(self._n_regions))

    def _with_buckets(self, queries: DataFrame) -> DataFrame:
        """Return the indexed items plus replicas in the bucket of each queried small category."""
        if "shelf" not in queries.columns:
            return self._items
        categories = queries.where(F.col("home") < 0).select("shelf", "home").distinct()
        items = self._items.drop("region")
        collected = categories.limit(MAX_BROADCAST_CATEGORIES + 1).toArrow()
        if not len(collected):
            return self._items
        if len(collected) <= MAX_BROADCAST_CATEGORIES:
            replicate = partial(
                _replicate_to_buckets,
                shelves=items.sparkSession.sparkContext.broadcast(collected),
            )
            replicas = items.mapInArrow(replicate, extend_schema(items, "region INT"))
        else:
            item_categories = items.select("item_id", F.explode("tags").alias("shelf"))
            matched = salted_join(item_categories, categories, "shelf", "left_semi")
            buckets = matched.select(
                "item_id", self._bucket().alias("region")
            ).distinct()
            replicas = items.join(buckets, "item_id")
        return self._items.unionByName(materialize(replicas))

    def _visit(
        self,
        items: DataFrame,
        routed: DataFrame,
        keys: Sequence[str],
        kernel: Kernel,
        schema: StructType,
        seen: DataFrame | None,
    ) -> DataFrame:
        """Split each region into item shards and query slices, and run ``kernel`` on every pair."""
        probes = routed.withColumn("region", F.explode("regions")).drop("regions")
        grid, n_blocks = self._grid(items, probes, seen)
        slice_id = _hash_to_bucket(
            "slices", *(keys if seen is None else _get_owner_columns(seen.columns))
        )
        items = items.join(grid, "region").withColumn(
            "part", _hash_to_bucket("parts", "item_id")
        )
        probes = probes.join(grid, "region").withColumn("slice", slice_id)
        inputs = {
            ITEMS: items.withColumn("slice", _explode_bucket_ids("slices")).drop(
                "bytes"
            ),
            VISITS: probes.withColumn("part", _explode_bucket_ids("parts")),
        }
        if seen is not None:
            inputs[SEEN] = seen.join(grid, "region").withColumn("slice", slice_id)

        block_id = (
            F.col("first_block") + F.col("part") * F.col("slices") + F.col("slice")
        )
        n_tasks = min(max(n_blocks, 1), get_max_tasks(items.sparkSession))
        keyed_inputs = {
            kind: df.withColumn("block", block_id.cast("int")).drop(
                *grid.columns, "part", "slice"
            )
            for kind, df in inputs.items()
        }
        metric = self._metric
        askers = self._askers
        arrow_schema = empty_table(schema).schema

        def search_partition(batches: parcels.Batches) -> parcels.Batches:
            for block_inputs in parcels.read_shuffled_tables(batches):
                for table in _search_block(block_inputs, kernel, metric, askers):
                    yield from table.cast(arrow_schema).to_batches()

        return parcels.shuffle_tables(keyed_inputs, n_tasks).mapInArrow(
            search_partition, schema
        )

    def _grid(
        self, items: DataFrame, probes: DataFrame, seen: DataFrame | None
    ) -> tuple[DataFrame, int]:
        """Return shard and slice counts per probed region or bucket, and the total block count.

        Items are replicated once per slice. Queries are streamed, so they are split only enough to
        keep all tasks busy; seen ids are held in memory, so their slice size stays bounded.
        """
        hits = F.greatest(F.least("k", F.lit(self._count)), F.lit(MIN_HITS_PER_PROBE))
        loads = probes.select("region", hits.alias("hits"), F.lit(0).alias("held"))
        if seen is not None:
            loads = loads.union(seen.select("region", F.lit(0), F.size("seen")))
        totals = loads.groupBy("region").agg(
            *(F.sum(c).alias(c) for c in ("hits", "held"))
        )
        sizes = _parts(items).join(totals.where("hits > 0"), "region").toArrow()
        hit_counts = to_numpy(sizes["hits"])
        seen_counts = to_numpy(sizes["held"])
        hits_per_slice = max(
            HITS_PER_BLOCK, hit_counts.sum() / get_max_tasks(items.sparkSession)
        )
        n_slices = np.ceil(
            np.maximum(hit_counts / hits_per_slice, seen_counts / HITS_PER_BLOCK)
        ).astype(np.int64)
        sizes = sizes.select(["region", "parts"]).append_column(
            "slices", pa.array(n_slices)
        )
        n_blocks = to_numpy(sizes["parts"]) * to_numpy(sizes["slices"])
        sizes = sizes.append_column(
            "first_block", pa.array(n_blocks.cumsum() - n_blocks)
        )
        return F.broadcast(items.sparkSession.createDataFrame(sizes)), int(
            n_blocks.sum()
        )


def _parts(items: DataFrame) -> DataFrame:
    return items.groupBy("region").agg(
        F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("parts")
    )


def _replicate_to_buckets(
    batches: parcels.Batches, shelves: Broadcast
) -> parcels.Batches:
    """Yield each item once per distinct bucket that its tags map to in the ``shelves`` lookup."""
    categories, bucket_ids = (
        shelves.value[name].combine_chunks() for name in ("shelf", "home")
    )
    for items in batches:
        tag_buckets = bucket_ids.take(pc.index_in(items["tags"].flatten(), categories))
        pairs = pa.table(
            {"row": pc.list_parent_indices(items["tags"]), "region": tag_buckets}
        )
        deduped = (
            pairs.drop_null()
            .group_by(["row", "region"], use_threads=False)
            .aggregate([])
        )
        replicas = (
            pa.table(items)
            .take(deduped["row"])
            .append_column("region", deduped["region"])
        )
        yield from replicas.to_batches()


def _group_seen_by_partition(
    seen: DataFrame, items: DataFrame, query_schema: StructType
) -> DataFrame:
    """Group ``seen`` ids by owner, region and item shard, materialized once for all probes.

    A block receives only the ids in its own shard, regardless of how many the query has in total.
    """
    # Equal keys of different types hash differently, so cast owner columns to the query types.
    casts = {
        name: F.col(name).try_cast(query_schema[name].dataType)
        for name in _get_owner_columns(seen.columns)
    }
    seen = seen.withColumns(casts).dropna()
    with_counts = items.select("item_id", "region").join(
        F.broadcast(_parts(items)), "region"
    )
    item_shards = with_counts.select(
        "item_id", "region", _hash_to_bucket("parts", "item_id").alias("part")
    )
    sharded_seen = salted_join(seen, item_shards, "item_id")
    group_cols = sharded_seen.drop("item_id").columns
    grouped = sharded_seen.repartition(*group_cols).groupBy(*group_cols)
    return materialize(grouped.agg(F.collect_set("item_id").alias("seen")))


def _search_block(
    block_inputs: Iterator[tuple[int, Iterator[pa.Table]]],
    kernel: Kernel,
    metric: str,
    askers: np.ndarray | None,
) -> Iterator[pa.Table]:
    """Load a block's items and seen ids into memory, then stream its queries through ``kernel``."""
    block = seen = None
    for kind, tables in block_inputs:
        if kind == ITEMS:
            block = ItemBlock(pa.concat_tables(tables), metric, askers)
        elif kind == SEEN:
            seen = pa.concat_tables(tables)
        elif block:
            for queries in tables:
                yield from kernel(
                    queries if seen is None else _attach_seen_ids(queries, seen), block
                )


def _get_owner_columns(seen_columns: Sequence[str]) -> list[str]:
    return [
        name
        for name in seen_columns
        if name not in ("item_id", "region", "part", "seen")
    ]


def _attach_seen_ids(queries: pa.Table, seen: pa.Table) -> pa.Table:
    """Add each query's list of ``seen`` ids, which is null if its owner has none."""
    seen_keys, query_keys = (
        pd.MultiIndex.from_arrays(
            [to_numpy(table[name]) for name in _get_owner_columns(seen.column_names)]
        )
        for table in (seen, queries)
    )
    indices = seen_keys.get_indexer(query_keys)
    return queries.append_column(
        "seen", seen["seen"].take(pa.array(indices, mask=indices < 0))
    )


def _find_top_k_lists(
    queries: pa.Table, block: ItemBlock, keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Group :func:`find_top_k_matches` into one row per query to avoid shuffling keys per hit."""
    for hits in filter(len, find_top_k_matches(queries, block, keys)):
        starts = np.flatnonzero(to_numpy(hits["rank"]) == 1)
        offsets = np.append(starts, len(hits)).astype(np.int32)
        hit_lists = hits.select(keys).take(starts)
        for name in ("item_id", "score"):
            values = pa.ListArray.from_arrays(offsets, to_numpy(hits[name]))
            hit_lists = hit_lists.append_column(name, values)
        yield hit_lists.append_column("floor", hits["rounded"].take(offsets[1:] - 1))


def _filter_probes_with_candidates(
    probes: pa.Table, block: ItemBlock
) -> Iterator[pa.Table]:
    has_candidates = [
        len(block.passing(*filters)) > 0 for filters in block.filters(probes)
    ]
    yield probes.filter(has_candidates).drop_columns("k")


def _hash_to_bucket(count_col: str, *key_cols: str) -> Column:
    return F.pmod(F.xxhash64(*key_cols), count_col)


def _explode_bucket_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
