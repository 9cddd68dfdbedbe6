"""Tests for physical plan properties that keep queries efficient on large inputs."""

import re

import pytest

from reelrank.plans import catalog, evaluation, ratings, search
from reelrank.scratch import CHECKPOINT_SETTING, new_scratch_path, get_scratch_dir


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain(query):
        query(spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        catalog.attach_poster_urls,
        ratings.infer_file_schemas,
        evaluation.predict_ratings,
    ],
)
def test_cleaning_and_pair_scoring_avoid_python_udfs(plan_of, query):
    assert not re.search("Python|Arrow|Pandas", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        search.search_title,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query))


def test_time_range_filter_is_pushed_down(plan_of):
    pushed_filters = re.search(
        "PushedFilters: .*", plan_of(ratings.ratings_in_period)
    ).group()
    assert "GreaterThanOrEqual(rated_at,1451606400)" in pushed_filters
    assert "LessThan(rated_at,1454284800)" in pushed_filters


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<rated_at:bigint>" in plan_of(
        ratings.count_ratings_by_month
    )


def test_top_rated_limit_is_applied_before_shuffle(plan_of):
    def query_top_rated(spark, input_dir):
        return ratings.get_top_rated(
            ratings.Dataset(spark, input_dir).read("ratings"), 10
        )

    assert re.search(r"row_number\(\), 10, Partial", plan_of(query_top_rated))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_dir(spark)
