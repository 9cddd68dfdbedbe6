"""Candidate generation: find the spans of earlier documents to compare each document against.

Streaming every document through every reference shard would take quadratic time. Instead, word
windows are grouped by hash, and each window gets a *candidate match* in an earlier document with
the same hash. Candidates only narrow the search; nothing is removed based on a hash alone.

Windows are shuffled in packed blocks, at about nine bytes per window. Each stage emits at most two
windows per hash, so a passage repeated in billions of documents does not cause skew. Candidates, at
most one per repeated window, are merged per document pair and also shuffled in packed blocks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    PIECE_BYTES,
    map_groups,
    local_indices,
    run_offsets,
    text_batch_slices,
)
from reelrank.llm.windows import HASH_MULTIPLIER, window_hashes
from reelrank.operators.arrays import to_numpy
from reelrank.session import get_max_tasks

# Each shuffle partitions windows by at most this many additional hash bits, to keep blocks large.
FAN_OUT_BITS = 13

# Window blocks store hashes, with document ids and positions as columns. Candidate blocks have null
# hashes and store CANDIDATE_COLUMNS, whose end values are still the positions of the last windows.
PACKED_BLOCK_SCHEMA = "cell BIGINT, hashes BINARY, columns BINARY"
CANDIDATE_COLUMNS = [
    "doc_id",
    "source_id",
    "start",
    "source_start",
    "end",
    "source_end",
]


def find_candidate_matches(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per candidate pair of a document and an earlier ``source_id``.

    ``start, end`` is the word span covering the matched windows in the document, and
    ``source_start, source_end`` is the span in the source. Ids and texts must not be null, and a
    retried task must read its rows in the same order, as it does from files and checkpoints.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_cells = max(total_bytes / PIECE_BYTES, get_max_tasks(docs.sparkSession))
    cell_bits = math.ceil(math.log2(n_cells))
    first_bits, *later_bits = *range(FAN_OUT_BITS, cell_bits, FAN_OUT_BITS), cell_bits

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_batch_slices(batch["text"]):
                hashes, counts = window_hashes(batch["text"][rows], width)
                if len(hashes):
                    ids = np.repeat(to_numpy(batch["doc_id"][rows]), counts)
                    cell = int(hashes.sum()) >> (64 - cell_bits)
                    candidates, sources = _match_windows(
                        hashes, np.stack([ids, local_indices(counts)])
                    )
                    yield from _pack_candidates([candidates], cell_bits).to_batches()
                    yield from _pack_windows(
                        *sources, cell, first_bits, cell_bits
                    ).to_batches()

    blocks = docs.mapInArrow(hash_partition, PACKED_BLOCK_SCHEMA)
    for bits in [*later_bits, None]:
        blocks = map_groups(
            blocks,
            "cell",
            partial(_match_and_repartition, bits, cell_bits),
            PACKED_BLOCK_SCHEMA,
        )
    candidates = map_groups(
        blocks,
        "cell",
        _merge_candidate_blocks,
        ", ".join(f"{name} BIGINT" for name in CANDIDATE_COLUMNS),
    )
    return candidates.withColumns(
        {name: F.col(name) + width for name in ("end", "source_end")}
    )


def _match_and_repartition(
    bits: int | None, cell_bits: int, blocks: pa.Table
) -> Iterator[pa.Table]:
    """Match windows within each cell, then repartition the earliest by ``bits`` hash bits."""
    yield blocks.filter(blocks["hashes"].is_null())
    candidate_batches = []
    for cell, group in _group_by_cell(blocks.drop_null()):
        hashes = np.concatenate(
            [_byte_unshuffle(data) for data in to_numpy(group["hashes"])]
        )
        candidates, sources = _match_windows(
            hashes.view(np.uint64), _unpack(group, n_columns=2)
        )
        candidate_batches.append(candidates)
        if bits:
            yield _pack_windows(*sources, cell, bits, cell_bits)
    if candidate_batches:
        yield _pack_candidates(candidate_batches, cell_bits)


def _merge_candidate_blocks(blocks: pa.Table) -> Iterator[pa.Table]:
    for _, group in _group_by_cell(blocks):
        yield pa.table(
            list(_merged(_unpack(group, len(CANDIDATE_COLUMNS)))), CANDIDATE_COLUMNS
        )


def _match_windows(
    hashes: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Return candidate matches to the earliest document per hash, and that document's windows."""
    order = np.argsort(locations[0], kind="stable")
    hashes, (ids, positions) = hashes[order], locations.take(order, axis=1)
    codes = to_numpy(pa.array(hashes).dictionary_encode().indices)
    first_idx = run_offsets(np.maximum.accumulate(codes))[:-1]
    duplicate_idx = np.delete(np.arange(len(codes)), first_idx)
    is_later = ids[first_idx[codes[duplicate_idx]]] < ids[duplicate_idx]
    later_doc_idx = duplicate_idx[is_later]
    same_doc_idx = duplicate_idx[~is_later]
    pairs = np.stack([later_doc_idx, first_idx[codes[later_doc_idx]]])
    candidates = _merged(np.vstack([ids[pairs], positions[pairs], positions[pairs]]))

    # If the earliest document repeats a window, keep the first and last occurrences so that a
    # candidate found in a later stage spans all of them.
    min_pos = positions[first_idx]
    max_pos = positions[first_idx]
    np.minimum.at(min_pos, codes[same_doc_idx], positions[same_doc_idx])
    np.maximum.at(max_pos, codes[same_doc_idx], positions[same_doc_idx])
    repeated = np.flatnonzero(min_pos < max_pos)
    first_idx = np.insert(first_idx, repeated, first_idx[repeated])
    positions = np.insert(max_pos, repeated, min_pos[repeated])
    return candidates, (hashes[first_idx], np.stack([ids[first_idx], positions]))


def _merged(candidates: np.ndarray) -> np.ndarray:
    """Merge the candidates for each document pair into one that covers all of their spans."""
    candidates = candidates.take(np.lexsort(candidates[1::-1]), axis=1)
    starts = np.union1d(run_offsets(candidates[0]), run_offsets(candidates[1]))[:-1]
    minimums = np.minimum.reduceat(candidates[:4], starts, axis=1)
    return np.vstack([minimums, np.maximum.reduceat(candidates[4:], starts, axis=1)])


def _pack_windows(
    hashes: np.ndarray,
    locations: np.ndarray,
    input_cell: int,
    bits: int,
    cell_bits: int,
) -> pa.Table:
    """Pack windows by cell id: the top ``bits`` hash bits, then the low bits of ``input_cell``."""
    prefixes = (hashes >> np.uint64(64 - bits)).view(np.int64)
    suffix_bits = cell_bits - bits
    order = np.argsort(prefixes.astype(np.uint16), kind="stable")
    cells = prefixes[order] << suffix_bits | input_cell % (1 << suffix_bits)
    return _pack(cells, locations.take(order, axis=1), hashes[order])


def _pack_candidates(candidate_batches: list[np.ndarray], cell_bits: int) -> pa.Table:
    candidates = _merged(np.hstack(candidate_batches))
    cells = (
        candidates[0].astype(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - cell_bits)
    ).view(np.int64)
    order = np.argsort(cells, kind="stable")
    return _pack(cells[order], candidates.take(order, axis=1))


def _pack(
    cells: np.ndarray, columns: np.ndarray, hashes: np.ndarray | None = None
) -> pa.Table:
    """Pack each run of equal cell ids into one block, delta-encoding the sorted document ids."""
    bounds = run_offsets(cells)
    compress = zstandard.ZstdCompressor(level=1).compress
    encoded = np.vstack([np.diff(columns[0], prepend=0), columns[1:]])
    encoded[0, bounds[:-1]] = columns[0, bounds[:-1]]
    runs = [slice(*span) for span in pairwise(bounds)]
    packed = {
        "hashes": [
            None if hashes is None else _byte_shuffle(hashes[run]) for run in runs
        ],
        "columns": [compress(_byte_shuffle(encoded[:, run])) for run in runs],
    }
    arrays = {name: pa.array(values, pa.binary()) for name, values in packed.items()}
    return pa.table({"cell": cells[bounds[:-1]], **arrays})


def _unpack(blocks: pa.Table, n_columns: int) -> np.ndarray:
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, to_numpy(blocks["columns"])
    )
    parts = [_byte_unshuffle(data).reshape(n_columns, -1) for data in decompressed]
    for columns in parts:
        columns[0] = columns[0].cumsum()
    return np.hstack(parts)


def _group_by_cell(blocks: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    cells = to_numpy(blocks["cell"])
    return (
        (int(cells[start]), blocks[start:end])
        for start, end in pairwise(run_offsets(cells))
    )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Group the bytes of 64-bit values by byte position to improve compression."""
    return values.ravel().view(np.uint8).reshape(-1, 8).T.tobytes()


def _byte_unshuffle(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.ravel().view(np.int64)
