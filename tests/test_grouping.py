"""Tests for connected components, near-duplicate grouping and user clustering."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import components, grouping
from reelrank.operators.arrays import to_lists
from reelrank.plans.dataset import Dataset
from reelrank.plans.similarity import taste_segments
from tests.support import collect_sorted_rows


def test_near_duplicate_grouping_is_transitive(spark):
    rng = np.random.default_rng(0)
    angles = np.arange(0, 3, 0.15)
    arc = np.column_stack([np.cos(angles), np.sin(angles), np.zeros(20)])
    near_duplicates = [0, 0, 1] + rng.normal(size=(6000, 3)) * 0.01
    vectors = np.vstack([arc, np.zeros((2, 3)), near_duplicates])
    movies = pa.table(
        {"movie_id": np.arange(len(vectors)), "vector": to_lists(vectors)}
    )
    groups_df = grouping.near_duplicate_groups(spark.createDataFrame(movies), 0.985)
    sizes = collect_sorted_rows(groups_df.groupBy("group_id", "group_size").count())
    assert sizes == [(0, 20, 20), (20, 1, 1), (21, 1, 1), (22, 6000, 6000)]


@pytest.mark.parametrize("tables", ["small_tables", "sample_tables", "odd_tables"])
def test_users_are_assigned_to_nearest_centroid(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    vectors_by_user = dict(
        Dataset(spark, input_dir).user_vectors().select("user_id", "vector").collect()
    )
    user_ids, segments = map(
        np.array, zip(*collect_sorted_rows(taste_segments(spark, input_dir)))
    )
    assert user_ids.tolist() == sorted(vectors_by_user) and set(segments) <= set(
        range(16)
    )
    vectors = np.array([vectors_by_user[user_id] for user_id in user_ids.tolist()])
    labels, assignments = np.unique(segments, return_inverse=True)
    centroids = np.array([vectors[segments == label].mean(axis=0) for label in labels])
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert distances[
        np.arange(len(assignments)), assignments
    ].sum() <= 0.7 * vectors.var(axis=0).sum() * len(assignments)


def test_empty_input_returns_no_segments(spark, empty_tables):
    assert taste_segments(spark, empty_tables).collect() == []


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_fewer_distinct_vectors_than_segments(spark, kinds):
    users_df = spark.range(6).selectExpr(
        "id AS user_id", f"array(float(id % {kinds})) AS vector"
    )
    segments = [
        segment
        for _, segment in collect_sorted_rows(grouping.cluster_users(users_df, 16))
    ]
    assert len(set(segments)) == kinds and segments[kinds:] == segments[:-kinds]
