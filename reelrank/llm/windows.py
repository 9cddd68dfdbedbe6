"""Task-local hashing of sliding word windows. Words are defined in :mod:`reelrank.llm.words`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelrank.llm.batches import offsets
from reelrank.operators.arrays import to_numpy

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(
    texts: pa.Array, width: int, pad: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word windows in order, and the window count per text.

    With ``pad``, a text with at least one but fewer than ``width`` words yields a single window.
    """
    hashes, counts = _word_hashes(texts)
    if pad:
        padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
        hashes = np.insert(hashes, np.repeat(np.cumsum(counts), padding), 0)
        counts = counts + padding
    n_starts = max(len(hashes) - width + 1, 0)
    rolling_hashes = np.zeros(n_starts, dtype=np.uint64)
    for shift in range(width):
        rolling_hashes += hashes[shift : shift + n_starts]
        rolling_hashes *= HASH_MULTIPLIER
    n_windows = np.maximum(counts - width + 1, 0)
    run_lengths = np.column_stack([n_windows, counts - n_windows]).ravel()
    within_text = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    return rolling_hashes[within_text[:n_starts]], n_windows


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(encoded.dictionary)), np.uint64
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = to_numpy(pc.binary_length(tokens.flatten())) > 0
    bounds = offsets(to_numpy(tokens.value_lengths()))
    bounds -= np.searchsorted(np.flatnonzero(~is_word), bounds)
    return vocab_hashes[to_numpy(encoded.indices)[is_word]], np.diff(bounds)
