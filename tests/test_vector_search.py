"""Compare vector search with brute-force results across a range of vector distributions."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators.arrays import to_lists
from reelrank.operators.ranking import by_score
from reelrank.operators.recommend import recommend, find_similar
from reelrank.operators.vector_search import COSINE, DOT, block, build_index, matching
from reelrank.operators.vector_search.block import NO_TAG, ItemBlock
from reelrank.operators.vector_search.geometry import normalize_for_metric, round_scores
from reelrank.operators.vector_search.index import BroadcastIndex
from reelrank.operators.vector_search.matching import find_top_k_matches
from tests.support import assert_same_rows, collect_sorted_rows

VECTOR_GENERATORS = {
    "gaussian": lambda rng, n: rng.normal(size=(n, 6)),
    "off_centre": lambda rng, n: rng.normal(size=(n, 6)) * [1, 1, 0.1, 0.1, 0, 0] + 3,
    "ties": lambda rng, n: rng.integers(-1, 2, size=(n, 6)).astype(float),
    "mostly_zero": lambda rng, n: rng.normal(size=(n, 6)) * (rng.random((n, 1)) < 0.3),
    "all_equal": lambda rng, n: np.ones((n, 6)),
    "tiny": lambda rng, n: rng.normal(size=(n, 6)) * 1e-3,
    "any_length": lambda rng, n: rng.normal(size=(n, 6))
    * 10.0 ** rng.integers(-30, 30, (n, 1)),
}


def make_case(distribution, n_items=700, n_queries=90):
    rng = np.random.default_rng(3)
    ids = rng.permutation(n_items) * 3 - 50

    def sample_with_nulls(values):
        return [
            values[i] if i < len(values) else None
            for i in rng.integers(0, 9, n_queries)
        ]

    items = {
        "item_id": ids,
        "vector": to_lists(VECTOR_GENERATORS[distribution](rng, n_items)),
        "year": rng.integers(0, 9, n_items, dtype=np.int32),
        "tags": [
            [t for t, p in zip("abc", (0.8, 0.4, 0.02)) if rng.random() < p]
            for _ in ids
        ],
    }
    queries = {
        "query_id": np.arange(n_queries),
        "vector": to_lists(VECTOR_GENERATORS[distribution](rng, n_queries)),
        "k": rng.choice([1, 3, 10, 40, 5000], n_queries).astype(np.int32),
        "shelf": sample_with_nulls("aabcz"),
        "with_tag": sample_with_nulls("bz"),
        "without_tag": sample_with_nulls("bcz"),
        "year_from": pa.array(sample_with_nulls([2, 7]), pa.int32()),
        "year_to": pa.array(sample_with_nulls([5]), pa.int32()),
        "not_id": sample_with_nulls([-50, -47, 0, 1]),
    }
    return pa.table(items), pa.table(queries)


def brute_force_top_k(items, queries, metric, seen=()):
    def passes_filters(query, item):
        return (
            all(query[name] in (None, *item["tags"]) for name in ("shelf", "with_tag"))
            and query["without_tag"] not in item["tags"]
            and (query["year_from"] or 0) <= item["year"] <= (query["year_to"] or 99)
            and query["not_id"] != item["item_id"]
            and (query["query_id"], item["item_id"]) not in seen
        )

    def score(a, b):
        scale = np.linalg.norm(a) * np.linalg.norm(b) if metric == COSINE else 1
        return float(np.dot(a, b) / scale) if scale else 0.0

    catalog = items.to_pylist()
    for query in queries.to_pylist():
        candidates = [item for item in catalog if passes_filters(query, item)]
        hits = [
            (item["item_id"], score(query["vector"], item["vector"]))
            for item in candidates
        ]
        hits.sort(key=lambda hit: (-round(hit[1], 6), hit[0]))
        for rank, hit in enumerate(hits[: query["k"]], 1):
            yield query["query_id"], rank, *hit


@pytest.mark.parametrize("metric", [DOT, COSINE])
@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_single_block_search_matches_brute_force(monkeypatch, shape, metric):
    monkeypatch.setattr(block, "TILE_ITEMS", 16)
    monkeypatch.setattr(matching, "SMALL_SHELF", 16)
    items, queries = make_case(shape)
    matches = pa.concat_tables(
        find_top_k_matches(queries, ItemBlock(items, metric), ["query_id"])
    )
    hits = zip(*matches.drop_columns("rounded").to_pydict().values())
    assert_same_rows(hits, brute_force_top_k(items, queries, metric))


@pytest.mark.parametrize("metric", [DOT, COSINE])
def test_score_bounds_prune_most_tiles_in_large_block(metric):
    rng = np.random.default_rng(1)
    vectors, query_vectors = (rng.normal(size=(n, 5)) + 1 for n in (100_000, 50))
    items = ItemBlock(
        pa.table({"item_id": np.arange(100_000), "vector": to_lists(vectors)}), metric
    )
    query_vectors = normalize_for_metric(query_vectors, metric)
    _, bounds, _ = items.tiles(NO_TAG, query_vectors, np.ones(50))
    tenth_best = np.sort(query_vectors @ items.vectors.T, axis=1)[:, -10:-9]
    assert (round_scores(bounds) >= round_scores(tenth_best)).mean() < 0.2


@pytest.mark.parametrize(
    "filters, share",
    [
        ({"year_from": 3000}, 0),
        ({"shelf": "all", "without_tag": "all"}, 0),
        ({"shelf": "odd", "with_tag": "even"}, 0),
        ({"year_from": 1950, "year_to": 1950}, 0.01),
    ],
)
def test_selective_filters_are_applied_before_scoring(monkeypatch, filters, share):
    ids = np.arange(20_000)
    vectors = np.random.default_rng(1).normal(size=(20_000, 8))
    tags = [["all", "odd" if n % 2 else "even"] for n in ids]
    items = {
        "item_id": ids,
        "vector": to_lists(vectors),
        "year": 1900 + ids % 100,
        "tags": tags,
    }
    queries = [{"id": n, "vector": vectors[n], "k": 10, **filters} for n in range(50)]
    pair_counts = []
    monkeypatch.setattr(
        matching._TopKBuffer,
        "_visit",
        lambda _, a, b: pair_counts.append(len(a) * len(b)),
    )
    list(
        find_top_k_matches(
            pa.Table.from_pylist(queries), ItemBlock(pa.table(items), DOT), ["id"]
        )
    )
    assert sum(pair_counts) == share * 50 * 20_000


def test_large_scores_are_ranked_by_value(spark):
    scores = [3e300, 3e14, 2e14, 1e14, 1.0000004, 1.0000001, 0.0, -1e14, -2e14]
    df = spark.createDataFrame(
        zip([9, 8, 7, 6, 4, 5, 3, 2, 1], scores), "id long, score double"
    )
    assert [row.score for row in df.orderBy(*by_score("id")).collect()] == scores


def test_excludes_seeds_by_id_and_breaks_ties_by_lowest_id(spark):
    vectors = [[1.0, 0.0], [4.0, 3.0], [0.0, 2.0], [2.0, 0.0], [-1.0, 0.0], [0.0, 0.0]]
    movies = spark.createDataFrame(
        enumerate(vectors, 1), "movie_id long, vector array<float>"
    )
    user = spark.createDataFrame([(1, [1.0, 1.0])], "user_id long, vector array<float>")

    def collect_movie_ids(hits):
        return [row[2] for row in collect_sorted_rows(hits)]

    movie_1, movie_4 = (movies.filter(movies.movie_id == n) for n in (1, 4))
    assert collect_movie_ids(recommend(user, movies, 3)) == [2, 3, 4]
    assert collect_movie_ids(find_similar(movie_1, movies, "movie_id", 9)) == [
        4,
        2,
        3,
        6,
        5,
    ]
    assert collect_movie_ids(
        find_similar(movie_1, movies.filter("movie_id IN (2, 3)"), "movie_id", 3)
    ) == [2, 3]
    assert collect_movie_ids(find_similar(movie_4, movies, "movie_id", 1)) == [1]


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark, monkeypatch):
    monkeypatch.setattr("reelrank.operators.vector_search.index.BROADCAST_BYTES", 1000)
    duplicates = spark.range(5000).selectExpr(
        "id AS movie_id", "array(1F, 2F) AS vector"
    )
    items = duplicates.withColumnRenamed("movie_id", "item_id")
    assert isinstance(build_index(items, COSINE, useful_copies=3), BroadcastIndex)
    hits = collect_sorted_rows(find_similar(duplicates, duplicates, "movie_id", 2))
    expected = [
        [neighbor for neighbor in range(3) if neighbor != seed][:2]
        for seed in range(5000)
    ]
    assert [row[2] for row in hits] == [
        neighbor for pair in expected for neighbor in pair
    ]


def test_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="metric"):
        build_index(spark.range(1), "manhattan")
