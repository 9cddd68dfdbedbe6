"""Moving vectors between Arrow batches and NumPy inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def extend_schema(rows: DataFrame, added: str) -> StructType:
    """The schema of a task that adds the columns in a DDL string to those of ``rows``."""
    return StructType(rows.schema.fields + StructType.fromDDL(added).fields)


def empty_table(schema: StructType) -> pa.Table:
    """What a task with this schema returns when it has no rows."""
    return to_arrow_schema(schema).empty_table()


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of plain values as an array."""
    return column.to_numpy(zero_copy_only=False)


def column_or_default(
    rows: pa.Table | pa.RecordBatch, name: str, default: float
) -> np.ndarray:
    """A column with ``default`` for its nulls, or everywhere if the rows lack that column."""
    if name not in rows.column_names:
        return np.full(len(rows), default)
    return to_numpy(pc.fill_null(rows[name], default))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles, one row per list."""
    return to_numpy(pc.list_flatten(column)).astype(np.float64).reshape(len(column), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The inverse of :func:`to_matrix`."""
    count, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(count + 1, dtype=np.int32) * width, matrix.ravel()
    )


def serialize_table(rows: pa.Table) -> bytes:
    """A table as one value, with each column compressed."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(buffer, rows.schema, options=options) as stream:
        stream.write_table(rows)
    return buffer.getvalue().to_pybytes()


def deserialize_table(packed: bytes) -> pa.Table:
    """The inverse of :func:`compressed`."""
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in rising order, each once. Sorting is far quicker here than ``np.unique``."""
    ordered = np.sort(values)
    return np.delete(ordered, np.flatnonzero(ordered[1:] == ordered[:-1]))


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct label in rising order, with the positions at which it stands."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Whether each value occurs in an array that is already sorted."""
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
