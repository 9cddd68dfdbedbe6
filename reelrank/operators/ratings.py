"""Validate and aggregate rating events, and build user rating histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import distinct_genres
from reelrank.functions.times import (
    is_valid_epoch_seconds,
    format_month,
    from_epoch_seconds,
)
from reelrank.functions.vectors import is_finite
from reelrank.operators.ranking import top_k_per_group
from reelrank.schemas import MALFORMED

# The lowest rating that counts as liking a movie.
MIN_LIKED_RATING = 4.0

# Distinct-count sketches have 2**SKETCH_BITS buckets, for a standard error of about 1.2%.
SKETCH_BITS = 13


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep events that have both ids and a finite rating. Duplicates are preserved."""
    has_ids = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    return ratings.filter(has_ids & is_finite(F.col("rating")))


def parse_rating_timestamps(raw_ratings: DataFrame) -> DataFrame:
    """Replace the ``rated_at`` epoch seconds with ``rated_time``, which is null if out of range."""
    return raw_ratings.withColumn(
        "rated_time", from_epoch_seconds(F.col("rated_at"))
    ).drop("rated_at")


def get_valid_timestamped_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return the valid events that have an in-range timestamp, parsed as ``rated_time``."""
    return parse_rating_timestamps(
        filter_valid_ratings(raw_ratings).filter(
            is_valid_epoch_seconds(F.col("rated_at"))
        )
    )


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs that have an event, regardless of its rating."""
    return ratings.select("user_id", "movie_id").dropna().distinct()


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with any valid rating of at least 4."""
    return get_rated_pairs(
        filter_valid_ratings(ratings).filter(F.col("rating") >= MIN_LIKED_RATING)
    )


def validate_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Cast raw events, typed or all-string, and add a rejection ``reason`` to invalid ones.

    The reason is 'field_count' or the first invalid field; ``line_text`` keeps the raw values.
    """
    fields = ["user_id", "movie_id", "rating", "rated_at"]
    typed_ratings = raw_ratings.withColumns(
        {
            "user_id": F.col("user_id").try_cast("bigint"),
            "movie_id": F.col("movie_id").try_cast("bigint"),
            "rating": F.col("rating").try_cast("double"),
            "rated_time": from_epoch_seconds(F.col("rated_at").try_cast("bigint")),
            "_given": F.array(*(F.col(name).cast("string") for name in fields)),
        }
    )
    malformed = F.col(MALFORMED) if MALFORMED in raw_ratings.columns else F.lit(None)
    reason = (
        F.when(malformed.isNotNull(), "field_count")
        .when(F.col("user_id").isNull(), "user_id")
        .when(F.col("movie_id").isNull(), "movie_id")
        .when(F.col("rating").isNull() | ~is_finite(F.col("rating")), "rating")
        .when(F.col("rated_time").isNull(), "timestamp")
    )
    raw_line = F.coalesce(malformed, F.array_join("_given", ",", ""))
    line_text = F.when(F.col("reason").isNotNull(), raw_line)
    validated_ratings = typed_ratings.withColumn("reason", reason).withColumn(
        "line_text", line_text
    )
    return validated_ratings.drop("_given", "rated_at", MALFORMED)


def get_rating_sort_order() -> list[Column]:
    """Return the sort order for a user's history: rating descending, then movie id ascending."""
    return [F.desc("rating"), F.asc("movie_id")]


def get_top_rated(ratings: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` highest valid ratings. A movie rated twice may appear twice."""
    events = filter_valid_ratings(ratings).select("user_id", "movie_id", "rating")
    return top_k_per_group(events, ["user_id"], get_rating_sort_order(), k).select(
        "user_id", "rank", "movie_id", "rating"
    )


def count_by_month(ratings: DataFrame) -> DataFrame:
    """Count events per month of ``rated_time`` ('unknown' if null), plus an 'all' total row."""
    daily_counts = ratings.groupBy(
        F.col("rated_time").cast("date").alias("day")
    ).count()
    period = F.coalesce(format_month(F.col("day")), F.lit("unknown")).alias("period")
    total = F.coalesce(F.sum("count"), F.lit(0)).alias("n_ratings")
    period_counts = daily_counts.select(
        F.explode(F.array(period, F.lit("all"))).alias("period"), "count"
    )
    zero_total_row = ratings.sparkSession.sql("SELECT 'all' AS period, 0L AS count")
    return period_counts.union(zero_total_row).groupBy("period").agg(total)


def summarize_movies(raw_ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings per movie: count, distinct users, mean and latest timestamp."""
    valid_rated_at = F.when(
        is_valid_epoch_seconds(F.col("rated_at")), F.col("rated_at")
    )
    return (
        filter_valid_ratings(raw_ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            from_epoch_seconds(F.max(valid_rated_at)).alias("last_rated"),
        )
    )


def estimate_raters(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count valid ratings (exact) and distinct users (approximate) per genre and release year.

    Ratings are pre-aggregated to one HyperLogLog sketch per movie before joining the catalog,
    which avoids exploding every rating by genre.
    """
    movie_sketches = (
        filter_valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    return (
        movie_sketches.join(catalog, "movie_id")
        .withColumn("genre", F.explode(distinct_genres("genres")))
        .groupBy("genre", "release_year")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        )
    )
