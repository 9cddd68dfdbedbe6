"""Vectorized byte-level BPE merges over a batch of words."""

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelrank.llm.batches import offsets, local_indices, run_offsets
from reelrank.operators.arrays import distinct

# Marks word boundaries and tokens removed by a merge. Also the rank of pairs that cannot merge.
SENTINEL = 2**31 - 1

# Pairs per batch when building the initial index, which bounds the memory used for sorting.
INDEX_BATCH_PAIRS = 250_000


class Vocabulary:
    """Tokens with their ranks, which are also their ids. Every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], dtype=np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, self._merged = np.array(
            [*sorted(merges), (SENTINEL, SENTINEL, SENTINEL)]
        ).T
        self._pairs = left << 32 | right
        # Tokens that can merge into a token with a lower rank than their own.
        parts = np.stack([left, right])
        self.outranked = set(parts[parts > self._merged].tolist())

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``SENTINEL`` if it cannot merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], SENTINEL)


class MergeReplay:
    """Batch BPE encoder using one linked list of tokens and an index of positions by merge rank.

    Merges are applied in rank order, each at all its positions at once, and only the two pairs
    adjacent to each position are reindexed. The result matches encoding each word separately: the
    lowest-rank pair merges first, with ties broken from left to right.
    """

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        word_ranks = np.array(
            [vocabulary.ranks.get(word, SENTINEL) for word in words], dtype=np.int32
        )
        # A word that is already a token needs no merges, so it gets a one-byte placeholder.
        word_bytes = [
            b"." if is_token else word
            for word, is_token in zip(words, word_ranks != SENTINEL)
        ]
        self._gaps = offsets(np.fromiter(map(len, word_bytes), dtype=np.int64) + 1)
        self._token = vocabulary.byte_ids[
            np.frombuffer(b" ".join([b"", *word_bytes, b""]), np.uint8)
        ]
        self._token[self._gaps] = SENTINEL
        self._token[self._gaps[:-1][word_ranks != SENTINEL] + 1] = word_ranks[
            word_ranks != SENTINEL
        ]
        positions = np.arange(len(self._token), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._pair_rank = np.full_like(self._token, SENTINEL)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for batch in np.array_split(
            positions[:-1], len(positions) // INDEX_BATCH_PAIRS + 1
        ):
            self._post(batch)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self._due:
            rank = heapq.heappop(self._due)
            candidates = np.concatenate(self._index.pop(rank))
            if len(positions := candidates[self._pair_rank[candidates] == rank]):
                self._merge(self._choose(distinct(positions), rank), rank)
        is_token = self._token != SENTINEL
        bounds = np.cumsum(is_token, dtype=np.int32)[self._gaps]
        return pa.ListArray.from_arrays(bounds, self._token[is_token])

    def _choose(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the positions that can merge now without changing any word's merge order."""
        if rank in self._vocabulary.outranked and self._opens_earlier_merge(
            positions, rank
        ):
            self._post(positions)
            return positions[run_offsets(self._gaps.searchsorted(positions))[:-1]]
        is_disjoint = self._after[positions[:-1]] != positions[1:]
        if is_disjoint.all():
            return positions
        overlap_run_lengths = np.diff(run_offsets(offsets(is_disjoint)))
        return positions[local_indices(overlap_run_lengths) % 2 == 0]

    def _opens_earlier_merge(self, positions: np.ndarray, rank: int) -> bool:
        new_token = np.array([rank])
        prev_tokens = self._token[self._before[positions]]
        next_tokens = self._token[self._after[self._after[positions]]]
        pairs = [
            (prev_tokens, new_token),
            (new_token, next_tokens),
            (new_token, new_token),
        ]
        return any((self._vocabulary.merged(*pair) < rank).any() for pair in pairs)

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        removed = self._after[positions]
        successors = self._after[removed]
        self._token[positions] = rank
        self._token[removed] = self._pair_rank[removed] = SENTINEL
        self._after[positions], self._before[successors] = successors, positions
        self._post(np.concatenate([self._before[positions], positions]))

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank, and enqueue any new ranks."""
        ranks = self._vocabulary.merged(
            self._token[positions], self._token[self._after[positions]]
        )
        self._pair_rank[positions] = ranks
        order = np.argsort(ranks)[: np.count_nonzero(ranks != SENTINEL)]
        positions, ranks = positions[order], ranks[order]
        bounds = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self._index:
                heapq.heappush(self._due, rank)
            self._index.setdefault(rank, []).append(positions[start:end])
