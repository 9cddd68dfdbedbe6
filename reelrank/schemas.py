"""Store table definitions and helpers for casting DataFrames to their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is the primary key; a table without one is an append-only log.

    Files are sorted by the SQL expressions in ``order`` to enable data skipping.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()


# Corrupt record column, where readers keep raw lines that do not match the file's schema.
MALFORMED = "malformed"

MODEL_TYPE = (
    "STRUCT<factor: ARRAY<FLOAT>, version_id: STRING, trained_at: TIMESTAMP_NTZ>"
)
RATING_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_time TIMESTAMP_NTZ"
)
RATING_LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"
MOVIE_CHANGE_SCHEMA = (
    "change_id BIGINT, movie_id BIGINT, title STRING, genres STRING, tmdb_id BIGINT, "
    "changed_at TIMESTAMP_NTZ"
)
FACTOR_EXPORT_SCHEMA = (
    "export_id BIGINT, movie_id BIGINT, user_id BIGINT, factor_text STRING, version_id STRING, "
    "trained_at STRING"
)

# Rating tables: the append-only log, its ingested files, and the latest rating per user and movie.
RATINGS = Table(
    "ratings",
    f"{RATING_SCHEMA}, file_name STRING, line_id BIGINT",
    order=("year(rated_time)", "user_id", "movie_id"),
)
LOADED_FILES = Table(
    "loaded_files",
    "file_name STRING, n_bytes BIGINT, modified_at TIMESTAMP, n_lines BIGINT",
)
CURRENT_RATINGS = Table("current_ratings", RATING_SCHEMA, ("user_id", "movie_id"))

# Serving model tables. change_id and changed_at identify the source change of a movie's metadata,
# and export_id identifies the source export of a model. They are used to detect late-arriving data.
MOVIES = Table(
    "movies",
    "movie_id BIGINT, title STRING, release_year INT, genres ARRAY<STRING>, tmdb_id STRING, "
    f"change_id BIGINT, changed_at TIMESTAMP_NTZ, model {MODEL_TYPE}, export_id BIGINT",
    ("movie_id",),
)
USERS = Table(
    "users", f"user_id BIGINT, model {MODEL_TYPE}, export_id BIGINT", ("user_id",)
)
IMPORTED_FACTORS = Table(
    "imported_factors",
    f"side STRING, id BIGINT, export_id BIGINT, model {MODEL_TYPE}",
    ("side", "id"),
)

# Serving output tables. model_commit is the model store commit used to compute a response.
ANSWER_SCHEMA = (
    "request_id BIGINT, status STRING, hit_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
)
ANSWERS = Table("answers", ANSWER_SCHEMA, ("request_id",))
LIVE_ANSWERS = Table("live_answers", f"{ANSWER_SCHEMA}, model_commit INT")
USER_HITS = Table(
    "user_hits", "request_id BIGINT, rank INT, movie_id BIGINT, score DOUBLE"
)

# Tables maintained by the streaming jobs.
DAILY_COUNTS = Table(
    "daily_counts",
    "rated_day DATE, n_ratings BIGINT, mean_rating DOUBLE",
    ("rated_day",),
)
MONTHLY_ERRORS = Table(
    "monthly_errors",
    "period STRING, n_ratings BIGINT, n_scored BIGINT, squared_error DOUBLE, rmse DOUBLE",
    ("period",),
)
TOP_RATED = Table(
    "top_rated",
    "user_id BIGINT, entries ARRAY<STRUCT<rank: INT, movie_id: BIGINT, rating: DOUBLE>>",
    ("user_id",),
)
USER_MOMENTS = Table(
    "user_moments", "id BIGINT, n BIGINT, moments ARRAY<DOUBLE>", ("id",)
)
USER_PAIRS = Table(
    "user_pairs",
    "id BIGINT, partners ARRAY<BIGINT>, targets ARRAY<DOUBLE>, counts ARRAY<BIGINT>",
    ("id",),
)
FOLDED_USERS = Table(
    "folded_users",
    "user_id BIGINT, n_ratings BIGINT, factor ARRAY<DOUBLE>",
    ("user_id",),
)

# Quarantine tables: rejected records retained for manual review. delivery identifies the batch
# merge input that a row came from.
REJECTED_RATINGS = Table(
    "rejected_ratings", f"{RATING_LINE_SCHEMA}, reason STRING, delivery STRING"
)
REJECTED_CHANGES = Table("rejected_changes", f"{MOVIE_CHANGE_SCHEMA}, delivery STRING")
REJECTED_EXPORTS = Table(
    "rejected_exports", f"{FACTOR_EXPORT_SCHEMA}, reason STRING, delivery STRING"
)
UNKNOWN_MOVIES = Table(
    "unknown_movies",
    f"movie_id BIGINT, model {MODEL_TYPE}, export_id BIGINT",
    ("movie_id",),
)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` exactly.

    Missing columns become typed nulls and extra columns are dropped. Strings that cannot be cast
    fail the job, whether or not the session runs in ANSI mode.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    fields = StructType.fromDDL(schema).fields
    return df.select(
        *(_cast_field(f, source_types.get(f.name)).alias(f.name) for f in fields)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def _cast_field(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return F.lit(None).cast(field.dataType)
    value = F.col(field.name)
    if source_type == field.dataType:
        return value
    if not isinstance(source_type, StringType):
        return value.cast(field.dataType)
    error_message = F.concat(
        F.lit(f"{field.name} is not a {field.dataType.simpleString()}: "), value
    )
    converted = value.try_cast(field.dataType)
    return F.when(
        value.isNotNull(), F.coalesce(converted, F.raise_error(error_message))
    )
