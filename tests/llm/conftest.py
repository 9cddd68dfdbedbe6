"""Fixtures for the corpus operator tests."""

import pytest

from reelrank.llm import (
    batches,
    corpus,
    inner_products,
    leads,
    minhash,
    near_duplicates,
    substrings,
)

LIMIT_OVERRIDES = [
    (batches, "PIECE_BYTES", 2_000),
    (corpus, "BROADCAST_BYTES", 0),
    (near_duplicates, "SHARE_LOAD", 4),
    (minhash, "PANEL", 16),
    (leads, "FAN_OUT_BITS", 2),
    (substrings, "BROADCAST_WORDS", 60),
    (substrings, "SHARD_WORDS", 30),
    (inner_products, "BLOCK_VALUES", 200),
]
