"""Byte-level BPE encoding and decoding with a given vocabulary, compatible with tiktoken.

Each task collects the unique words in a batch of documents and applies the merges to all of them
in a single pass. No shuffle is required.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import map_texts, offsets, batch_slices
from reelrank.llm.merge_replay import MergeReplay, Vocabulary
from reelrank.operators.arrays import to_numpy

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per merge pass, and number of words or tokens per lookup batch.
ENCODE_BATCH_BYTES = 16 << 20
LOOKUP_SIZE = 100_000


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids``, encoding each match of ``pattern`` separately, without special tokens.

    Null or empty text yields no tokens. Rows are independent, so ids may be null or duplicated.
    """
    encode_fn = partial(_encode_batches, vocabulary=vocabulary, pattern=pattern)
    token_ids = map_texts(
        F.make_valid_utf8("text"), encode_fn, "ARRAY<INT>", ENCODE_BATCH_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes in ``decoded``, which is null if any id is null or unknown."""
    tokens = _build_token_table(vocabulary)

    @F.arrow_udf("BINARY")
    def decode_udf(batch: pa.Array) -> pa.Array:
        slices = batch_slices(to_numpy(batch.value_lengths().fill_null(0)), LOOKUP_SIZE)
        decoded = pa.concat_arrays(
            [_decode_token_ids(batch[part], tokens) for part in slices]
        )
        return pc.if_else(batch.is_valid(), decoded, None)

    return rows.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two.

    Also adds ``packed_ids``, the ids serialized as little-endian 32-bit integers for training.
    """

    def encode_decode(shares: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _build_token_table(vocabulary)
        for ids in _encode_batches(shares, vocabulary, pattern):
            packed = pa.array(
                [row_ids.astype("<u4").tobytes() for row_ids in to_numpy(ids)]
            )
            yield pa.StructArray.from_arrays(
                [ids, packed, _decode_token_ids(ids, tokens)], names
            )

    names = ["token_ids", "packed_ids", "decoded"]
    schema = "token_ids ARRAY<INT>, packed_ids BINARY, decoded BINARY"
    results = map_texts(
        F.make_valid_utf8("text"), encode_decode, schema, ENCODE_BATCH_BYTES
    )
    return docs.withColumns({name: results[name] for name in names})


def _encode_batches(
    shares: Iterator[pa.Array], vocabulary: Vocabulary, pattern: str
) -> Iterator[pa.Array]:
    for texts in shares:
        yield from _expand_to_token_ids(
            *_encode_unique_words(texts, vocabulary, pattern)
        )


def _encode_unique_words(
    texts: pa.Array, vocabulary: Vocabulary, pattern: str
) -> tuple[pa.Array, pa.Array]:
    """Return the word indices of each text and the token ids of each unique word."""
    words, word_indices = _pretokenize(texts, pattern)
    # Workers are reused, so release memory freed by earlier work to limit peak usage when merging.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return word_indices, MergeReplay(words, vocabulary).run()


def _expand_to_token_ids(
    word_indices: pa.ListArray, word_tokens: pa.ListArray
) -> Iterator[pa.Array]:
    for rows in batch_slices(to_numpy(word_indices.value_lengths()), LOOKUP_SIZE):
        nested = _lookup_list_values(word_indices[rows], word_tokens)
        token_offsets = nested.values.offsets.take(nested.offsets)
        yield pa.ListArray.from_arrays(token_offsets, nested.values.values)


def _decode_token_ids(token_ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    return pc.binary_join(
        _lookup_list_values(token_ids, tokens, default=len(tokens) - 1), b""
    )


def _build_token_table(vocabulary: Vocabulary) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing null entry for unknown ids."""
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[list[bytes], pa.ListArray]:
    """Return the unique matches of ``pattern``, and each text as a list of indices into them."""
    split = regex.compile(pattern).findall
    word_to_index = defaultdict(count().__next__)
    indices = array("i")
    bounds = [0]
    for text in texts:
        indices.extend(
            map(word_to_index.__getitem__, split(text.as_py(), concurrent=False))
        )
        bounds.append(len(indices))
    words = [word.encode() for word in word_to_index]
    return words, pa.ListArray.from_arrays(bounds, np.asarray(indices))


def _lookup_list_values(
    lists: pa.ListArray, table: pa.Array, default: int = 0
) -> pa.ListArray:
    """Look up each index in ``table``, using index ``default`` for null or out-of-range values."""
    indices = to_numpy(lists.flatten().fill_null(default))
    indices = np.where((indices < 0) | (indices >= len(table)), default, indices)
    bounds = offsets(to_numpy(lists.value_lengths().fill_null(0))).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, table.take(indices))
