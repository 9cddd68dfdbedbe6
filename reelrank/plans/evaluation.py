"""Queries that evaluate the production model."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import list_quality, scoring
from reelrank.operators.keyed import latest_per_key
from reelrank.operators.models import (
    select_valid_exports,
    validate_exports,
    select_side,
    select_valid_vectors,
)
from reelrank.operators.recommend import recommend, find_similar
from reelrank.plans.dataset import Dataset
from reelrank.scratch import materialize


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Score each rated user-movie pair by dot product and cosine; null if a vector is missing."""
    dataset = Dataset(spark, folder)
    return scoring.score_pairs(
        dataset.read("ratings"), dataset.user_vectors(), dataset.movie_vectors()
    )


def stored_model_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute prediction error metrics for each pair of user and movie model versions."""
    dataset = Dataset(spark, folder)
    return scoring.error_by_version(
        dataset.read("ratings"), dataset.user_vectors(), dataset.movie_vectors()
    )


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the absolute prediction error over all ratings."""
    dataset = Dataset(spark, folder)
    users = dataset.user_vectors()
    movies = dataset.movie_vectors()
    return scoring.error_percentiles(dataset.read("ratings"), users, movies)


def ranking_quality(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Evaluate each user's top-k recommendations against movies they liked after model training."""
    dataset = Dataset(spark, folder)
    users = dataset.user_vectors()
    movies = dataset.candidates()
    relevant = materialize(
        list_quality.liked_since_training(dataset.read("ratings"), users, movies)
    )
    eval_users = users.join(relevant.select("user_id").distinct(), "user_id")
    return list_quality.compute_ranking_metrics(
        recommend(eval_users, movies, k), relevant, k
    )


def recommendation_exposure(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Count the users each movie is recommended to, revealing coverage gaps and overexposure."""
    dataset = Dataset(spark, folder)
    movies = dataset.candidates()
    return list_quality.compute_exposure(
        recommend(dataset.user_vectors(), movies, k), movies
    )


def recommendation_churn(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Measure how each user's recommendations would change using only the exported model."""
    dataset = Dataset(spark, folder)
    exports = select_valid_exports(validate_exports(dataset.read("factor_exports")))
    latest = latest_per_key(exports, ["side", "id"], ["export_id"]).select(
        "side", "id", "model"
    )
    new_vectors = select_valid_vectors(materialize(latest))
    new_users = select_side(new_vectors, "user")
    new_movies = select_side(new_vectors, "movie").join(
        dataset.catalog(), "movie_id", "left_semi"
    )
    old_users = dataset.user_vectors()
    common_users = old_users.join(new_users, "user_id").select("user_id")
    old_recs = recommend(
        old_users.join(common_users, "user_id"), dataset.candidates(), k
    )
    new_recs = recommend(new_users.join(common_users, "user_id"), new_movies, k)
    return list_quality.compute_list_churn(common_users, old_recs, new_recs, new_movies)


def similar_movie_evidence(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Pair movies with their nearest neighbors and count users who liked each movie and both."""
    dataset = Dataset(spark, folder)
    movies = dataset.candidates()
    return list_quality.count_co_likes(
        find_similar(movies, movies, "movie_id", k), dataset.read("ratings")
    )
