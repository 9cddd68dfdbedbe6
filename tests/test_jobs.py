"""Tests for batch jobs on real files, including reruns and failures before commit."""

from datetime import datetime

import pytest

from reelrank.jobs import models, ratings
from reelrank.jobs.counts import CountMismatchError, reconcile_counts, verify_row_count
from reelrank.plans.dataset import Dataset
from reelrank.plans.ratings import preview_ratings
from reelrank.schemas import (
    MOVIES,
    RATINGS,
    REJECTED_RATINGS,
    USERS,
)
from tests.support import assert_same_rows, collect_sorted_rows

HEADER = "userId,movieId,rating,timestamp\n"


def test_csv_load_casts_types_quarantines_invalid_rows_and_is_idempotent(
    spark, store, tmp_path
):
    input_dir = tmp_path / "new ratings"
    input_dir.mkdir()
    # The invalid rows are synthetic test data.
    invalid_lines = [
        "x,2,3,4",
        "1,,3,4",
        "1,2,NaN,4",
        "1,2,3,1548320581000",
        "1,2,3,5,100",
    ]
    valid_lines = ["4294967297,2,-1.0,1451606400"] * 2
    (input_dir / "a.csv").write_text(HEADER + "\n".join(valid_lines + invalid_lines))
    counts = ratings.load_rating_csv(store, str(input_dir))
    assert reconcile_counts(store.snapshot(), {RATINGS: counts}).collect() == [
        ("ratings", 7, 2, 2, True)
    ]
    stored = [row[:4] for row in collect_sorted_rows(store.read(RATINGS))]
    assert stored == [(4294967297, 2, -1.0, datetime(2016, 1, 1))] * 2
    quarantined = dict(
        store.read(REJECTED_RATINGS).select("line_text", "reason").collect()
    )
    reasons = ["user_id", "movie_id", "rating", "timestamp", "field_count"]
    assert quarantined == dict(zip(invalid_lines, reasons))

    assert ratings.load_rating_csv(store, str(input_dir)) == (0, 0)
    (input_dir / "b[1]*{x} 5%.csv").write_text(HEADER + valid_lines[0])
    assert ratings.load_rating_csv(store, str(input_dir)) == (1, 1)
    assert store.read(RATINGS).count() == 3


@pytest.mark.parametrize("load", [ratings.load_rating_csv, ratings.load_rating_files])
def test_rejects_file_appended_to_after_load(store, tmp_path, load):
    csv_path = tmp_path / "ratings.csv"
    csv_path.write_text(HEADER + "1,2,3,4\n")
    assert [load(store, str(csv_path)) for _ in range(2)] == [(1, 1), (0, 0)]
    csv_path.write_text(HEADER + "1,2,3,4\n5,6,3,4\n")
    with pytest.raises(ratings.ChangedFileError, match="ratings.csv"):
        load(store, str(csv_path))
    assert store.snapshot().number == 1


def test_row_count_mismatch_raises(spark):
    with pytest.raises(CountMismatchError, match="wrote 3 rows but read back 2"):
        verify_row_count(RATINGS, spark.range(2), 3)


@pytest.mark.parametrize("ids", [[1, 1], [None], [999, 999]])
def test_rejects_models_with_duplicate_or_null_ids(spark, odd_tables, ids):
    store = Dataset(spark, odd_tables).new_store(spark.range(3).toDF("movie_id"))
    updates_df = spark.createDataFrame([(n,) for n in ids], "movie_id long")
    with pytest.raises(ValueError, match="unique"), store.transaction() as transaction:
        models.attach_movie_models(transaction, updates_df)
    assert store.snapshot().number == 1


def test_fold_in_updates_only_models_of_fitted_ids(spark, odd_tables):
    dataset = Dataset(spark, odd_tables)
    store = dataset.store_in_service()
    ratings_df = dataset.ratings_with_deliveries()
    old_snapshot = store.snapshot()
    with store.transaction() as transaction:
        new_users_df = models.fold_in_users(
            transaction, ratings_df, dataset.movie_vectors()
        )
        new_movies_df = models.fold_in_movies(
            transaction, ratings_df, dataset.user_vectors()
        )
    for table, fitted_df in ((USERS, new_users_df), (MOVIES, new_movies_df)):
        old_df, new_df, join_keys = (
            old_snapshot.read(table),
            store.read(table),
            list(table.key),
        )
        assert_same_rows(
            *(
                df.join(fitted_df, join_keys, "left_anti").collect()
                for df in (old_df, new_df)
            )
        )
        stored_df = new_df.join(fitted_df, join_keys).filter(
            "model.factor = CAST(factor AS ARRAY<FLOAT>)"
        )
        assert stored_df.count() == fitted_df.count()
        assert (
            stored_df.select("model.version_id")
            .subtract(old_df.select("model.version_id"))
            .isEmpty()
        )
    assert_same_rows(
        *(state.read(MOVIES).drop("model").collect() for state in (old_snapshot, store))
    )


def test_preview_returns_three_source_rows(spark, small_tables):
    preview_df = preview_ratings(spark, small_tables)
    assert preview_df.count() == 3
    assert preview_df.exceptAll(Dataset(spark, small_tables).read("ratings")).isEmpty()
