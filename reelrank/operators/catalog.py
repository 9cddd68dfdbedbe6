"""The movie catalog: cleaning, external ids, poster URLs and lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import clean_title, parse_genres, extract_release_year
from reelrank.operators.skew import HotKeys, salted_join
from reelrank.scratch import materialize_with_metrics

# Base URL for the paths returned by the poster service.
POSTER_BASE_URL = "https://image.example.org/t/p/w500"


def clean_movies(raw_movies: DataFrame) -> DataFrame:
    """Split ``title`` into title and ``release_year``, and ``genres`` into a lowercase array."""
    return raw_movies.withColumns(
        {
            "title": clean_title("title"),
            "release_year": extract_release_year("title"),
            "genres": parse_genres("genres"),
        }
    )


def build_catalog(raw_movies: DataFrame, links: DataFrame) -> DataFrame:
    """Inner join the cleaned movies to ``links``, adding ``tmdb_id`` as a nullable string."""
    external_ids = links.select(
        "movie_id", F.col("tmdb_id").cast("string").alias("tmdb_id")
    )
    joined = clean_movies(raw_movies).join(external_ids, "movie_id")
    return joined.select("movie_id", "title", "release_year", "genres", "tmdb_id")


def with_poster_urls(
    catalog: DataFrame, posters: DataFrame, base_url: str = POSTER_BASE_URL
) -> DataFrame:
    """Add ``poster_url``, using an empty string for movies without a poster path."""
    paths = posters.select(
        F.col("tmdb_id").cast("string").alias("tmdb_id"), "poster_path"
    )
    url = F.coalesce(F.concat(F.lit(base_url), "poster_path"), F.lit(""))
    joined = salted_join(catalog, paths, "tmdb_id", "left")
    return joined.select(*catalog.columns, url.alias("poster_url"))


def join_catalog(
    df: DataFrame, catalog: DataFrame, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add catalog ``columns`` to ``df`` by joining on ``movie_id``; unmatched rows are dropped."""
    joined = salted_join(df, catalog.select("movie_id", *columns), "movie_id", hot=hot)
    return joined.select(*df.columns, *columns)


def join_catalog_single_pass(
    df: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Materialize ``df`` before :func:`join_catalog` so hot key detection does not recompute it."""
    df, n_rows = materialize_with_metrics(df, F.count("*"))
    return join_catalog(df, catalog, *columns, hot=HotKeys.of(df, "movie_id", n_rows))
