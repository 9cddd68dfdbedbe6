"""Shuffling of rows by ``block`` as compressed Arrow payloads.

Each query is replicated to many blocks. Columnar payloads are much smaller than Spark rows, and
a task can deserialize them incrementally.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.arrays import (
    serialize_table,
    group_indices,
    deserialize_table,
    to_numpy,
)

# Rows are coalesced into tables of about this size before serializing and after deserializing.
TARGET_TABLE_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]


def shuffle_tables(
    dfs_by_kind: Mapping[int, DataFrame], num_partitions: int
) -> DataFrame:
    """Serialize the DataFrames into payloads, partitioned by block and sorted by block and kind."""
    payload_dfs = (
        df.mapInArrow(_serialize_batches, "block INT, rows BINARY").withColumn(
            "kind", F.lit(kind)
        )
        for kind, df in dfs_by_kind.items()
    )
    partitioned_df = reduce(DataFrame.union, payload_dfs).repartitionById(
        num_partitions, "block"
    )
    return partitioned_df.sortWithinPartitions("block", "kind")


def read_shuffled_tables(
    batches: Batches,
) -> Iterator[Iterator[tuple[int, Iterator[pa.Table]]]]:
    """Yield an iterator of (kind, deserialized tables) pairs for each block in the partition."""
    records = (
        [value.as_py() for value in record]
        for batch in batches
        for record in zip(batch["block"], batch["kind"], batch["rows"])
    )
    for _, block_records in groupby(records, itemgetter(0)):
        records_by_kind = groupby(block_records, itemgetter(1))
        yield (
            (
                kind,
                _coalesce_tables(deserialize_table(payload) for *_, payload in group),
            )
            for kind, group in records_by_kind
        )


def _serialize_batches(batches: Batches) -> Batches:
    for table in _coalesce_tables(map(pa.table, filter(len, batches))):
        block_ids, indices_per_block = zip(*group_indices(to_numpy(table["block"])))
        payloads = [
            serialize_table(table.drop_columns("block").take(indices))
            for indices in indices_per_block
        ]
        yield pa.record_batch(
            {"block": pa.array(block_ids, pa.int32()), "rows": payloads}
        )


def _coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        if (buffered_bytes := buffered_bytes + table.nbytes) >= TARGET_TABLE_BYTES:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()
