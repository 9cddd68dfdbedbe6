"""Evaluate recommendation lists: ranking metrics, exposure, churn between models and co-likes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.times import MAX_EPOCH_SECONDS, to_epoch_seconds
from reelrank.operators.ratings import (
    MIN_LIKED_RATING,
    get_liked_pairs,
    filter_valid_ratings,
)
from reelrank.operators.skew import HotKeys, salted_join
from reelrank.scratch import materialize


def liked_since_training(
    raw_ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the distinct ``movies`` that each of ``users`` liked after their model was trained."""
    training_times = users.select(
        "user_id", to_epoch_seconds(F.col("model.trained_at")).alias("trained_at")
    )
    min_trained_at = training_times.agg(F.min("trained_at")).first()[0]
    recent_likes = materialize(
        filter_valid_ratings(raw_ratings)
        .filter(F.col("rating") >= MIN_LIKED_RATING)
        .filter(F.col("rated_at").between(min_trained_at, MAX_EPOCH_SECONDS))
        .groupBy("user_id", "movie_id")
        .agg(F.max("rated_at").alias("rated_at"))
    )
    scorable_likes = salted_join(
        recent_likes, movies.select("movie_id"), "movie_id", "left_semi"
    )
    with_training_time = salted_join(
        scorable_likes,
        training_times,
        "user_id",
        hot=HotKeys.of(recent_likes, "user_id"),
    )
    return with_training_time.filter(F.col("rated_at") > F.col("trained_at")).select(
        "user_id", "movie_id"
    )


def compute_ranking_metrics(
    recommendations: DataFrame, relevant_pairs: DataFrame, k: int
) -> DataFrame:
    """Compute precision, recall and NDCG of top-``k`` lists for each user with a relevant movie."""

    def discounted_gain(rank: Column) -> Column:
        return 1 / F.log2(rank + 1)

    ideal_ranks = F.sequence(F.lit(1), F.least("n_relevant", F.lit(k)))
    ideal_dcg = F.aggregate(
        ideal_ranks, F.lit(0.0), lambda acc, rank: acc + discounted_gain(rank)
    )
    return (
        relevant_pairs.join(recommendations, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count("rank").alias("n_hits"),
            F.coalesce(F.sum(discounted_gain(F.col("rank"))), F.lit(0.0)).alias("gain"),
        )
        .select(
            "user_id",
            "n_relevant",
            "n_hits",
            (F.col("n_hits") / k).alias(f"precision_at_{k}"),
            (F.col("n_hits") / F.col("n_relevant")).alias(f"recall_at_{k}"),
            (F.col("gain") / ideal_dcg).alias("ndcg"),
        )
    )


def compute_exposure(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each movie's best rank and the number and fraction of lists that contain it."""
    counts = materialize(
        recommendations.groupBy("movie_id").agg(
            F.count("*").alias("n_users"),
            F.min("rank").alias("best_rank"),
            F.count_if(F.col("rank") == 1).alias("n_led"),
        )
    )
    n_lists = counts.agg(F.sum("n_led")).first()[0] or 1
    n_users = F.coalesce("n_users", F.lit(0))
    return movies.join(counts, "movie_id", "left").select(
        "movie_id",
        n_users.alias("n_users"),
        "best_rank",
        (n_users / n_lists).alias("user_share"),
    )


def compute_list_churn(
    user_ids: DataFrame,
    old_recommendations: DataFrame,
    new_recommendations: DataFrame,
    new_movies: DataFrame,
) -> DataFrame:
    """Compare each user's old and new recommendations.

    Returns the top movie of each list, the size of their overlap, and the number of previously
    recommended movies that no longer have a vector.
    """
    scorable_movies = new_movies.select("movie_id", F.lit(True).alias("scored"))
    old_ranks = materialize(
        old_recommendations.select(
            "user_id", "movie_id", F.col("rank").alias("old_rank")
        )
    )
    new_ranks = new_recommendations.select(
        "user_id", "movie_id", F.col("rank").alias("new_rank")
    )
    in_old = F.col("old_rank").isNotNull()
    in_new = F.col("new_rank").isNotNull()
    churn = (
        salted_join(old_ranks, scorable_movies, "movie_id", "left")
        .join(new_ranks, ["user_id", "movie_id"], "full")
        .groupBy("user_id")
        .agg(
            F.max(F.when(F.col("old_rank") == 1, F.col("movie_id"))).alias("old_first"),
            F.max(F.when(F.col("new_rank") == 1, F.col("movie_id"))).alias("new_first"),
            F.count_if(in_old & in_new).cast("int").alias("n_shared"),
            F.count_if(in_old & F.col("scored").isNull())
            .cast("int")
            .alias("n_unscored"),
        )
    )
    return user_ids.join(churn, "user_id", "left").fillna(0, ["n_shared", "n_unscored"])


def count_co_likes(neighbors: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count the users who like the seed, the movie and both, per ``seed_id, rank, movie_id`` row.

    Only the listed pairs are counted, so the cost is the number of likes times the list length.
    """
    pairs = materialize(neighbors.select("seed_id", "rank", "movie_id"))
    likes = materialize(get_liked_pairs(ratings))
    like_counts = likes.groupBy("movie_id").count()
    co_like_counts = (
        salted_join(likes.withColumnRenamed("movie_id", "seed_id"), pairs, "seed_id")
        .join(likes, ["user_id", "movie_id"], "left_semi")
        .groupBy("seed_id", "rank")
        .agg(F.count("*").alias("n_both"))
    )
    count_columns = ["n_seed_fans", "n_movie_fans", "n_both"]
    return (
        salted_join(
            pairs, like_counts.toDF("movie_id", "n_movie_fans"), "movie_id", "left"
        )
        .join(like_counts.toDF("seed_id", "n_seed_fans"), "seed_id", "left")
        .join(co_like_counts, ["seed_id", "rank"], "left")
        .select(*pairs.columns, *count_columns)
        .fillna(0, count_columns)
    )
