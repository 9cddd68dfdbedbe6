"""Catalog queries: cleaning, filtering, lookups and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.filters import (
    has_model,
    in_genre,
    released_between,
    title_has,
    title_lacks,
)
from reelrank.jobs.catalog import apply_changes
from reelrank.operators.catalog import clean_movies, join_catalog
from reelrank.plans.dataset import Dataset
from reelrank.schemas import MOVIES


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the title, release year and genres of every raw movie, whether or not it has a link."""
    movies = clean_movies(Dataset(spark, folder).read("movies"))
    return movies.select("movie_id", "title", "release_year", "genres")


def linked_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog: cleaned movies that have a link, with their TMDB id."""
    return Dataset(spark, folder).catalog()


def movies_in_year_range(
    spark: SparkSession,
    folder: str,
    start_year: int | None = 2012,
    end_year: int | None = None,
) -> DataFrame:
    """Return catalog movies released from ``start_year`` to ``end_year``, inclusive."""
    movies = (
        Dataset(spark, folder).catalog().filter(released_between(start_year, end_year))
    )
    return movies.select("movie_id", "title", "release_year")


def movies_in_genre(
    spark: SparkSession, folder: str, genre: str = "children"
) -> DataFrame:
    """Return catalog movies in the given genre."""
    movies = Dataset(spark, folder).catalog().filter(in_genre(genre))
    return movies.select("movie_id", "title", "genres")


def movies_with_title_term(
    spark: SparkSession, folder: str, term: str = "matrix"
) -> DataFrame:
    """Return catalog movies whose title contains ``term`` as a whole word."""
    movies = Dataset(spark, folder).catalog().filter(title_has(term))
    return movies.select("movie_id", "title", "release_year")


def movies_without_title_term(
    spark: SparkSession, folder: str, term: str = "matrix"
) -> DataFrame:
    """Return catalog movies whose title is null or does not contain ``term`` as a whole word."""
    movies = Dataset(spark, folder).catalog().filter(title_lacks(term))
    return movies.select("movie_id", "title", "release_year")


def movies_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return catalog movies that have a factor vector, with its model version."""
    movies = Dataset(spark, folder).modelled_catalog().filter(has_model())
    return movies.select("movie_id", "title", "model.version_id")


def lookup_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Add the title and TMDB id to each lookup row. Unknown ids are dropped without renumbering."""
    dataset = Dataset(spark, folder)
    return join_catalog(
        dataset.read("lookup_requests"), dataset.catalog(), "title", "tmdb_id"
    )


def attach_poster_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the poster URL of every catalog movie, or an empty string if it has none."""
    return Dataset(spark, folder).cards().select("movie_id", "tmdb_id", "poster_url")


def upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the movie changes and label each stored movie 'inserted', 'replaced' or 'kept'."""
    dataset = Dataset(spark, folder)
    store = dataset.new_store(dataset.modelled_catalog())
    before = store.read(MOVIES).select("movie_id", F.lit(True).alias("was_stored"))
    with store.transaction() as transaction:
        apply_changes(transaction, dataset.read("movie_changes"))
    action = (
        F.when(F.col("change_id").isNull(), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    after = store.read(MOVIES).join(before, "movie_id", "left")
    return after.select(
        *dataset.catalog().columns, "model.version_id", action.alias("action")
    )
