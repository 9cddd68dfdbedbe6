"""Streaming metrics over the raw rating log.

Ratings can arrive years late and must still update their daily or monthly aggregate, so no
watermark is set. State remains small because it holds only one row per day or month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.times import format_month
from reelrank.functions.vectors import VECTOR_DIM
from reelrank.operators.keyed import filter_by_batch_keys
from reelrank.operators.ratings import get_valid_timestamped_ratings
from reelrank.operators.scoring import error, predict
from reelrank.schemas import DAILY_COUNTS, MONTHLY_ERRORS
from reelrank.sources.store import Store, Transaction
from reelrank.streaming.sink import start_stream


def track_daily_counts(
    raw_ratings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the count and mean of valid ratings per UTC day."""
    daily_stats = (
        get_valid_timestamped_ratings(raw_ratings)
        .groupBy(F.col("rated_time").cast("date").alias("rated_day"))
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    )

    def process_batch(transaction: Transaction, updated_stats: DataFrame) -> None:
        transaction.upsert(DAILY_COUNTS, updated_stats)

    return start_stream(
        daily_stats,
        store,
        DAILY_COUNTS.name,
        process_batch,
        every,
        output_mode="update",
    )


def track_prediction_error(
    raw_ratings: DataFrame,
    store: Store,
    users: DataFrame,
    movies: DataFrame,
    every: str | None = None,
    width: int = VECTOR_DIM,
) -> StreamingQuery:
    """Maintain monthly prediction coverage and RMSE for the given user and movie vectors."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        batch_vectors = filter_by_batch_keys(
            batch, users, ["user_id"]
        ), filter_by_batch_keys(batch, movies, ["movie_id"])
        batch_metrics = predict(
            get_valid_timestamped_ratings(batch), *batch_vectors, width
        ).select(
            format_month(F.col("rated_time")).alias("period"),
            F.lit(1).alias("n_ratings"),
            F.col("prediction").isNotNull().cast("int").alias("n_scored"),
            (error() * error()).alias("squared_error"),
        )
        sum_exprs = (F.sum(name).alias(name) for name in batch_metrics.columns[1:])
        previous_totals = transaction.read(MONTHLY_ERRORS).select(
            *batch_metrics.columns
        )
        monthly_totals = (
            batch_metrics.union(previous_totals).groupBy("period").agg(*sum_exprs)
        )
        rmse = F.sqrt(F.try_divide("squared_error", "n_scored"))
        transaction.replace(MONTHLY_ERRORS, monthly_totals.withColumn("rmse", rmse))

    return start_stream(raw_ratings, store, MONTHLY_ERRORS.name, process_batch, every)
