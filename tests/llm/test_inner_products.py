"""Test pruned top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from reelrank.llm import inner_products, queries, queries_sql
from reelrank.llm.inner_products import quantize, top_inner_products
from tests.llm.support import assert_matches_sql, table, add_conflicting_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
VECTOR_GENERATORS = {
    "ties": lambda rng: rng.integers(-1, 2, (300, 3)),
    "any_length": lambda rng: rng.integers(-99, 99, (300, 6))
    << rng.integers(0, 20, (300, 1)),
    "close": lambda rng: rng.integers(0, 2, (300, 4)) + 10**9,
}


def brute_force_top_k(query_vectors, item_vectors, k):
    for query_id, query in sorted(query_vectors):
        neg_scores = [
            (-sum(map(math.prod, zip(query, vector))), item_id)
            for item_id, vector in item_vectors
            if item_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_nearest_embeddings_match_sql(spark, sample_tables):
    result_df = queries.nearest_embeddings(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries_sql.NEAREST_EMBEDDINGS)


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [1.0]),
        (5, [0.25, 1.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e30, 0.0],
    ]
    rows = (
        valid_rows
        + valid_rows[:1]
        + list(enumerate(invalid_vectors, 6))
        + [(None, [1.0, 1.0])]
    )
    embeddings_df = add_conflicting_columns(
        table(spark, rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    )
    items_df = embeddings_df.withColumn("vector", quantize("embedding"))
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert collect_sorted_rows(top_inner_products(items_df, items_df, 9)) == list(
        brute_force_top_k(quantized, quantized, 9)
    )


def test_empty_tables(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1])], VECTOR_SCHEMA)
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(*inputs, 5).collect() == []


def test_bounds_prune_most_pairs_before_scoring(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(20_000, 32)) * np.linspace(99, 9, 32)).astype(np.int64)
    item_block = inner_products._ItemBlock(np.arange(20_000), vectors, 5)
    pair_counts = []
    original_einsum = np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda *args: pair_counts.append(len(args[1])) or original_einsum(*args),
    )
    inner_products._scan_top_k(np.arange(100), vectors[:100], item_block, 5)
    assert 0 < sum(pair_counts) < 0.05 * 100 * 20_000
