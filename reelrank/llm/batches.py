"""Process Arrow batches on executors in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.operators.arrays import to_numpy

# Target bytes of text that a task processes per chunk. A longer text is never split.
PIECE_BYTES = 4 << 20

ROWS_PER_BATCH = 1_000


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of these lengths, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def local_indices(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(count)`` for each count."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the :func:`offsets` of the runs of consecutive equal keys."""
    if not len(keys):
        return np.zeros(1, dtype=np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding each one's last row, is below ``limit``."""
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(offsets(sizes)[:-1] // limit).tolist())
    )


def text_batch_slices(texts: pa.Array, limit: int | None = None) -> Iterator[slice]:
    """Apply :func:`batch_slices` to the byte lengths of ``texts``, which must not contain nulls."""
    return batch_slices(to_numpy(pc.binary_length(texts)), limit or PIECE_BYTES)


def map_texts(
    text: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    return_type: str,
    limit: int | None = None,
) -> Column:
    """Apply ``func`` to a task's chunks to produce one value per text. Null is treated as empty."""

    @F.arrow_udf(return_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[row_slice]
            for texts in batches
            for row_slice in text_batch_slices(texts, limit)
        )

    return run(F.coalesce(text, F.lit("")))


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to tables of complete groups, sorted by ``key``. Group sizes must be bounded.

    Unlike ``applyInArrow``, this passes many small groups in a single call.
    """

    def iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered = []
        for batch in batches:
            if last_group_start := run_offsets(to_numpy(batch[key]))[-2]:
                yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield pa.Table.from_batches(buffered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches):
            for result in func(table):
                yield from result.to_batches()

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
