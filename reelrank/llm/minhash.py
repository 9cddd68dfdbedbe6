"""Shingling, MinHash signatures and similarity checks within groups of bounded size."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelrank.llm.batches import offsets, run_offsets, text_batch_slices
from reelrank.llm.windows import window_hashes
from reelrank.operators.arrays import isin_sorted, to_numpy
from reelrank.operators.components import UnionFind

SKETCH_SCHEMA = "n_shingles BIGINT, set_key BINARY, signature BINARY"

# Standard deviations by which signature matches may fall below the count expected at the threshold.
SIGNATURE_SLACK = 5

# Block size for the matrix multiplications that count shared shingles.
PANEL = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    A pair with similarity s is missed by all bands with probability (1 - s**rows)**bands, by
    default 2e-6 at the threshold and 5e-9 at 80%. A lower threshold needs fewer rows or more bands.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    seed: int = 1

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, set digest and signature (one byte per MinHash)."""
        shingle_sets = self._sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = offsets(sizes)[non_empty]
        hashes = np.empty_like(shingles)
        shape = (self.bands * self.rows, 2)
        hash_params = np.random.RandomState(self.seed).randint(
            2**32, size=shape, dtype=np.uint32
        )
        signatures = np.zeros((len(shingle_sets), len(hash_params)), dtype=np.uint8)
        for column, (multiplier, increment) in enumerate(hash_params):
            np.add(
                np.multiply(shingles, multiplier | 1, out=hashes), increment, out=hashes
            )
            signatures[non_empty, column] = np.minimum.reduceat(hashes, starts) & 0xFF
        set_keys = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets]
        columns = [sizes, set_keys, [row.tobytes() for row in signatures]]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "set_key", "signature"]
        )

    def suspects(self, tiles: pa.Table) -> Iterator[pa.Table]:
        """Cluster each ``tile`` by signature into candidate groups, identified by ``leader``.

        Documents in the same ``component`` are known to be connected. Pairs that are already
        connected are skipped, so a tile of near-duplicates takes one comparison per document.
        """
        bounds = run_offsets(to_numpy(tiles["tile"]))
        starts, sizes = bounds[:-1], np.diff(bounds)
        ends = np.repeat(bounds[1:], sizes)
        tiles = tiles.take(np.lexsort((to_numpy(tiles["component"]), ends)))
        components = to_numpy(tiles["component"])
        signatures = np.frombuffer(
            b"".join(to_numpy(tiles["signature"])), dtype=np.uint8
        )
        signatures = signatures.reshape(len(tiles), -1)
        nodes = np.arange(len(tiles))
        forest = UnionFind(nodes)
        roots = nodes
        left = nodes
        gap = 1
        while len(left := left[left + gap < ends[left]]):
            pending = left[roots[left] != roots[left + gap]]
            n_matches = (signatures[pending] == signatures[pending + gap]).sum(
                axis=1, dtype=np.uint16
            )
            matched = pending[
                (n_matches >= self._least_agreement)
                | (components[pending] == components[pending + gap])
            ]
            if len(matched):
                forest.join(matched, matched + gap)
                roots = forest.roots(nodes)
                has_multiple_roots = np.maximum.reduceat(roots, starts) > starts
                left = left[np.repeat(has_multiple_roots, sizes)[left]]
            gap += 1
        spans_components = np.isin(roots, roots[components != components[roots]])
        candidates = tiles.select(["doc_id", "part"]).append_column(
            "leader", pa.array(components[roots])
        )
        yield candidates.filter(spans_components)

    def links(self, candidates: pa.Table) -> Iterator[pa.Table]:
        """Yield a spanning forest of pairs verified by exact Jaccard within each ``circle``."""
        doc_ids = to_numpy(candidates["doc_id"])
        batches = (
            texts[rows]
            for texts in candidates["text"].chunks
            for rows in text_batch_slices(texts)
        )
        shingle_sets = [
            shingle_set for texts in batches for shingle_set in self._sets(texts)
        ]
        forest = UnionFind(doc_ids)
        for start, end in pairwise(run_offsets(to_numpy(candidates["circle"]))):
            nodes = forest.nodes(doc_ids[start:end])
            for left, right in self._alike_pairs(shingle_sets[start:end]):
                forest.join(nodes[left], nodes[right])
        yield forest.edges()

    @property
    def _least_agreement(self) -> float:
        n_hashes = self.bands * self.rows
        threshold = self.percent / 100
        return n_hashes * threshold - SIGNATURE_SLACK * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        hashes, counts = window_hashes(
            pc.ascii_lower(texts), self.shingle_words, pad=True
        )
        bounds = offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        duplicates = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, bounds)
        hashes, bounds = np.delete(hashes, duplicates), bounds - np.searchsorted(
            duplicates, bounds
        )
        return [hashes[start:end] for start, end in pairwise(bounds.tolist())]

    def _alike_pairs(
        self, shingle_sets: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield enough pairs to connect all similar sets.

        The first set is compared with every set, then so is each set that did not match it.
        """
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
        shared_with_first = np.bincount(
            set_ids[isin_sorted(shingles, shingle_sets[0])], minlength=len(shingle_sets)
        )
        matches_first = self._are_alike(shared_with_first, sizes[0] + sizes)
        yield np.zeros(matches_first.sum(), dtype=int), np.flatnonzero(matches_first)
        unmatched = np.flatnonzero(~matches_first) if len(shingle_sets) > 2 else []
        for start in range(0, len(unmatched), PANEL):
            rows = unmatched[start : start + PANEL]
            n_shared = _count_shared_shingles(shingles, set_ids, rows)
            left, right = np.nonzero(
                self._are_alike(n_shared, sizes[rows, None] + sizes)
            )
            yield rows[left], right

    def _are_alike(self, n_shared: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * n_shared >= self.percent * (size_sums - n_shared)


def _count_shared_shingles(
    shingles: np.ndarray, set_ids: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in ``rows`` with every other set."""
    n_sets = set_ids[-1] + 1
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    set_ids = set_ids[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    n_shared = np.zeros((len(rows), n_sets), dtype=np.int64)
    bounds = offsets(doc_freqs)
    for start in range(0, len(doc_freqs), PANEL):
        counts = doc_freqs[start : start + PANEL]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((n_sets, len(counts)), dtype=np.float32)
        incidence[set_ids[bounds[start] :][: len(columns)], columns] = 1
        n_shared += (incidence[rows] @ incidence.T).astype(np.int32)
    return n_shared
