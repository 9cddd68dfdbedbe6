"""Batch and streaming readers for the service's Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.schemas import (
    FACTOR_EXPORT_SCHEMA,
    MODEL_TYPE,
    MOVIE_CHANGE_SCHEMA,
    RATING_LINE_SCHEMA,
)

INPUT_SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT",
    "rating_lines": RATING_LINE_SCHEMA,
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "links": "movie_id BIGINT, alt_code STRING, tmdb_id BIGINT",
    "posters": "tmdb_id BIGINT, poster_path STRING",
    "movie_changes": MOVIE_CHANGE_SCHEMA,
    "movie_models": f"movie_id BIGINT, model {MODEL_TYPE}",
    "user_models": f"user_id BIGINT, model {MODEL_TYPE}",
    "factor_exports": FACTOR_EXPORT_SCHEMA,
    "rec_requests": (
        "request_id BIGINT, kind STRING, movie_id BIGINT, user_id BIGINT, "
        "query_vec ARRAY<DOUBLE>, cosine BOOLEAN, genre STRING, title_has STRING, "
        "title_lacks STRING, year_from INT, year_to INT, num INT, num_last INT, "
        "requested_at TIMESTAMP_NTZ"
    ),
    "search_requests": (
        "search_id BIGINT, user_id BIGINT, query_text STRING, num INT, requested_at TIMESTAMP_NTZ"
    ),
    "lookup_requests": "lookup_id BIGINT, list_pos INT, movie_id BIGINT",
}


def read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the schema declared for ``table_name``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)


def read_table_stream(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` with the schema declared for ``table_name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)
