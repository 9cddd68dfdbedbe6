"""Vector similarity queries for movies and users."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.filters import in_genre, title_lacks
from reelrank.operators import grouping
from reelrank.operators.recommend import find_similar
from reelrank.operators.vector_search import DEFAULT_EFFORT
from reelrank.plans.dataset import Dataset


def similar_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return each movie's ``k`` nearest neighbors by cosine similarity, excluding itself."""
    movies = Dataset(spark, folder).candidates()
    return find_similar(movies, movies, "movie_id", k)


def approx_similar_movies(
    spark: SparkSession, folder: str, k: int = 10, effort: float = DEFAULT_EFFORT
) -> DataFrame:
    """Return approximate nearest neighbors per movie, for catalogs too large for exact search."""
    movies = Dataset(spark, folder).candidates()
    return find_similar(movies, movies, "movie_id", k, effort)


def similar_within_genre(
    spark: SparkSession, folder: str, k: int = 5, genre: str = "children"
) -> DataFrame:
    """Return the most similar movies in ``genre`` for each movie, regardless of its own genres."""
    movies = Dataset(spark, folder).candidates()
    return find_similar(movies, movies.filter(in_genre(genre)), "movie_id", k)


def similar_without_term(
    spark: SparkSession, folder: str, k: int = 5, word: str = "matrix"
) -> DataFrame:
    """Return each movie's nearest neighbors without ``word`` in the title, to exclude a series."""
    movies = Dataset(spark, folder).candidates()
    return find_similar(movies, movies.filter(title_lacks(word)), "movie_id", k)


def similar_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most similar other users for each user, by cosine similarity."""
    users = Dataset(spark, folder).user_vectors()
    return find_similar(users, users, "user_id", k).toDF(
        "user_id", "rank", "similar_user_id", "score"
    )


def similar_movie_groups(
    spark: SparkSession, folder: str, min_cosine: float = 0.985
) -> DataFrame:
    """Group movies with near-duplicate vectors, such as series and duplicate catalog entries."""
    return grouping.near_duplicate_groups(
        Dataset(spark, folder).candidates(), min_cosine
    )


def taste_segments(spark: SparkSession, folder: str, n_segments: int = 16) -> DataFrame:
    """Cluster users into segments that could share recommendations."""
    return grouping.cluster_users(Dataset(spark, folder).user_vectors(), n_segments)
