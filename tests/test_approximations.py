"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators.arrays import to_lists
from reelrank.operators.vector_search import (
    COSINE,
    DEFAULT_EFFORT,
    DOT,
    build_index,
    index,
    sharded,
)
from reelrank.operators.vector_search.geometry import normalize_for_metric
from reelrank.plans import evaluation, ratings
from reelrank.plans.evaluation_sql import SORTED_ABSOLUTE_ERRORS
from reelrank.plans.ratings_sql import EXACT_DISTINCT_RATERS
from reelrank.plans.similarity_sql import SIMILAR_MOVIES
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_high_recall(approx, exact):
    """Assert matching result counts, correct ordering and a tie-aware mean recall of at least 90%."""
    approx_hits = defaultdict(list)
    exact_hits = defaultdict(list)
    for rows, hits_by_query in ((approx, approx_hits), (exact, exact_hits)):
        for query_id, _, item_id, score in sorted(map(tuple, rows)):
            hits_by_query[query_id].append((-round(score, 6), item_id))
    assert sorted(row[:2] for row in approx) == sorted(row[:2] for row in exact)
    assert all(hits == sorted(set(hits)) for hits in approx_hits.values())
    exact_scores = {(query_id, item_id): score for query_id, _, item_id, score in exact}
    assert all(
        abs(exact_scores.get((row[0], row[2]), row[3]) - row[3]) < 1e-6
        for row in approx
    )
    cutoffs = {query_id: hits[-1][0] + 1e-6 for query_id, hits in exact_hits.items()}
    recalls = [
        np.mean([neg_score <= cutoffs[query_id] for neg_score, _ in hits])
        for query_id, hits in approx_hits.items()
    ]
    assert not recalls or np.mean(recalls) >= 0.9


@pytest.mark.parametrize("metric", [DOT, COSINE])
@pytest.mark.parametrize("broadcast_bytes", [2**30, 0])
def test_approx_search_returns_exact_scores_and_is_independent_of_partitioning(
    spark, monkeypatch, metric, broadcast_bytes
):
    monkeypatch.setattr(index, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sharded, "BLOCK_BYTES", 1_000_000)
    vectors = (
        np.random.default_rng(2).normal(size=(32_000, 12)) * np.linspace(1, 0.2, 12)
        + 0.5
    )
    vectors_df = spark.createDataFrame(
        pa.table({"id": np.arange(32_000), "vector": to_lists(vectors)})
    )

    def search(effort, n_partitions):
        repartitioned_df = vectors_df.repartition(n_partitions)
        items_df = repartitioned_df.filter("id < 30000").withColumnRenamed(
            "id", "item_id"
        )
        queries_df = repartitioned_df.filter("id >= 30000").selectExpr(
            "*", "10 AS k", f"{effort}D AS effort"
        )
        with monkeypatch.context() as patch:
            patch.setattr(index, "_busy_tasks", lambda _: n_partitions)
            return collect_sorted_rows(
                build_index(items_df, metric, askers=queries_df).top_k(
                    queries_df, ["id"]
                )
            )

    approx = search(DEFAULT_EFFORT, 2)
    exact = search(1, 2)
    assert [row[:3] for row in approx] != [row[:3] for row in exact]
    assert_high_recall(approx, exact)
    assert_same_rows(search(DEFAULT_EFFORT, 7), approx)
    normalized = normalize_for_metric(vectors, metric)
    assert all(
        abs(normalized[query_id] @ normalized[item_id] - score) < 1e-9
        for query_id, _, item_id, score in approx
    )


def test_distinct_raters(spark, folder):
    approx = collect_sorted_rows(ratings.approx_distinct_raters(spark, folder))
    exact = sorted(run_sql(folder, EXACT_DISTINCT_RATERS).fetchall())
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(abs(a[3] - b[3]) <= max(2, 0.05 * b[3]) for a, b in zip(approx, exact))


def test_error_quantiles(spark, folder):
    errors = [error for (error,) in run_sql(folder, SORTED_ABSOLUTE_ERRORS).fetchall()]
    approx = collect_sorted_rows(evaluation.approx_error_quantiles(spark, folder))
    assert [row[0] for row in approx] == (list(range(1, 100)) if errors else [])
    for pct, n, estimate in approx:
        min_rank = max(math.floor((pct - 0.5) * n / 100), 1)
        max_rank = math.ceil((pct + 0.5) * n / 100)
        assert n == len(errors)
        assert errors[min_rank - 1] - 1e-9 <= estimate <= errors[max_rank - 1] + 1e-9
