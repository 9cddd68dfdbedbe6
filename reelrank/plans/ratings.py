"""Queries on the rating log and incoming rating files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.filters import logged_during
from reelrank.jobs.counts import verify_row_count
from reelrank.jobs.layout import partition_ratings, read_ratings
from reelrank.jobs.ratings import load_rating_lines, merge_current_ratings
from reelrank.operators.catalog import join_catalog_single_pass
from reelrank.operators.rating_lines import validate_lines, infer_field_types
from reelrank.operators.ratings import (
    validate_ratings,
    count_by_month,
    estimate_raters,
    summarize_movies,
    get_top_rated,
    parse_rating_timestamps,
)
from reelrank.operators.requests import USER_RECS
from reelrank.operators.skew import salted_join
from reelrank.plans.dataset import Dataset
from reelrank.schemas import CURRENT_RATINGS, RATINGS, REJECTED_RATINGS


def preview_ratings(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Return ``n`` arbitrary rating events as a spot check."""
    return Dataset(spark, folder).read("ratings").limit(n)


def ratings_with_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events with epoch seconds converted to UTC timestamps, or null if out of range."""
    return parse_rating_timestamps(Dataset(spark, folder).read("ratings"))


def ratings_in_period(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2016, 1, 1),
    end: datetime = datetime(2016, 2, 1),
) -> DataFrame:
    """Return the events from ``start`` (inclusive) to ``end`` (exclusive), in UTC."""
    return parse_rating_timestamps(
        Dataset(spark, folder).read("ratings").filter(logged_during(start, end))
    )


def ratings_of_requested_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rating events for users with a recommendation request."""
    dataset = Dataset(spark, folder)
    user_ids = (
        dataset.read("rec_requests")
        .filter(F.col("kind") == USER_RECS)
        .select("user_id")
    )
    user_ratings = salted_join(
        dataset.read("ratings"), user_ids.distinct(), "user_id", "left_semi"
    )
    return parse_rating_timestamps(user_ratings)


def count_ratings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per UTC month, plus those without a valid timestamp and the grand total."""
    return count_by_month(ratings_with_times(spark, folder))


def user_top_rated(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` ratings with movie titles.

    Movies missing from the catalog are dropped after ranking, leaving gaps in the ranks.
    """
    dataset = Dataset(spark, folder)
    return join_catalog_single_pass(
        get_top_rated(dataset.read("ratings"), k), dataset.catalog(), "title", "tmdb_id"
    )


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rating statistics per catalog movie, showing how much data supports its vector."""
    dataset = Dataset(spark, folder)
    movies = dataset.catalog().select("movie_id")
    stats = movies.join(summarize_movies(dataset.read("ratings")), "movie_id", "left")
    return stats.fillna(0, ["n_ratings", "n_users"])


def unpublishable_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return rated movies whose vectors cannot be published because they are not in the catalog.

    ``reason`` indicates whether the movie is missing from ``movies``, ``links`` or both.
    """
    dataset = Dataset(spark, folder)
    rated_movies = summarize_movies(dataset.read("ratings"))
    for table in ("movies", "links"):
        present_ids = dataset.read(table).select("movie_id", F.lit(True).alias(table))
        rated_movies = rated_movies.join(present_ids, "movie_id", "left")
    reason = F.when(F.col("movies"), "no_link").when(F.col("links"), "no_movie")
    reason = reason.otherwise("neither")
    unmatched = rated_movies.filter(F.col("movies").isNull() | F.col("links").isNull())
    return unmatched.select("movie_id", reason.alias("reason"), "n_ratings", "n_users")


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who rated movies of each genre and release year."""
    dataset = Dataset(spark, folder)
    return estimate_raters(dataset.read("ratings"), dataset.catalog())


def infer_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the field types of each incoming file and check them against the expected schema."""
    return infer_field_types(Dataset(spark, folder).read("rating_lines"))


def rejected_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid lines from the incoming files and return them with rejection reasons."""
    dataset = Dataset(spark, folder)
    rejected = validate_lines(dataset.read("rating_lines")).filter(
        F.col("reason").isNotNull()
    )
    with dataset.new_store().transaction() as transaction:
        return transaction.append(REJECTED_RATINGS, rejected).drop("delivery")


def append_rating_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log, append valid lines from the incoming files, and return the stored ratings."""
    dataset = Dataset(spark, folder)
    store = dataset.with_rating_log(dataset.new_store())
    load_rating_lines(store, dataset.read("rating_lines"))
    return store.read(RATINGS).drop("line_id")


def organize_stored_ratings(
    spark: SparkSession,
    folder: str,
    user_id: int = 12,
    during: tuple[datetime, datetime] = (datetime(2016, 1, 1), datetime(2016, 2, 1)),
) -> DataFrame:
    """Partition the stored ratings by user and time, and return each row with its data file.

    As a spot check before committing, verify that the row counts for one user and for one time
    range are unchanged.
    """
    dataset = Dataset(spark, folder)
    store = dataset.with_rating_log(dataset.new_store())
    load_rating_lines(store, dataset.read("rating_lines"))
    before = store.snapshot()
    with store.transaction() as transaction:
        partition_ratings(transaction)
        for filters in ({"user_ids": [user_id]}, {"during": during}):
            expected_count = read_ratings(before, **filters).count()
            verify_row_count(
                RATINGS, read_ratings(transaction, **filters), expected_count
            )
    ratings_with_file = store.read(RATINGS).withColumn("data_file", F.input_file_name())
    return ratings_with_file.drop("file_name", "line_id")


def merge_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log, then the incoming files, and return the latest rating per user and movie."""
    dataset = Dataset(spark, folder)
    store = dataset.new_store()
    for validated in (
        validate_ratings(dataset.read("ratings")),
        validate_lines(dataset.read("rating_lines")),
    ):
        with store.transaction() as transaction:
            merge_current_ratings(transaction, validated)
    return store.read(CURRENT_RATINGS)
