"""Text search queries for logged search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import text_search
from reelrank.operators.recommend import find_similar
from reelrank.operators.skew import salted_join
from reelrank.plans.dataset import Dataset
from reelrank.scratch import materialize_and_clean_shuffle


def search_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most relevant movies for each search, matching on title."""
    dataset = Dataset(spark, folder)
    return text_search.search(
        dataset.read("search_requests"), dataset.catalog(), F.col("title")
    )


def search_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most relevant movies for each search, matching on title, genres and year."""
    dataset = Dataset(spark, folder)
    searches = dataset.read("search_requests")
    return text_search.search(searches, dataset.catalog(), text_search.all_fields())


def search_then_similar(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the movies most similar to each search's top hit (``seed_id``), if it has a vector."""
    dataset = Dataset(spark, folder)
    searches = dataset.read("search_requests").withColumn("num", F.lit(1))
    top_hits = text_search.search(searches, dataset.catalog(), text_search.all_fields())
    search_seeds = materialize_and_clean_shuffle(
        top_hits.select("search_id", F.col("movie_id").alias("seed_id"))
    )
    movies = materialize_and_clean_shuffle(
        dataset.candidates().select("movie_id", "vector")
    )
    seed_vectors = movies.join(
        search_seeds.select(F.col("seed_id").alias("movie_id")).distinct(), "movie_id"
    )
    neighbors = salted_join(
        search_seeds, find_similar(seed_vectors, movies, "movie_id", k), "seed_id"
    )
    return neighbors.select("search_id", "rank", "seed_id", "movie_id", "score")


def personalized_search(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each search's title matches by the requesting user's predicted rating."""
    dataset = Dataset(spark, folder)
    searches = dataset.read("search_requests")
    return text_search.personalized_search(
        searches, dataset.user_vectors(), dataset.candidates()
    )
