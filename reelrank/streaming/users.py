"""Per-user tables updated incrementally from the ratings stream.

Each micro-batch is pre-aggregated across many tasks into a bounded-size summary per user, then
merged with the stored state for those users. This avoids the skew of keyed streaming state, which
would send every rating from a high-volume user to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.keyed import filter_by_batch_keys
from reelrank.operators.least_squares import (
    PairBlocks,
    Solver,
    add_moments,
    pair_terms,
    solve_moments,
)
from reelrank.operators.models import Stamp, stamp_factors
from reelrank.operators.ratings import get_top_rated, filter_valid_ratings
from reelrank.operators.training import Settings
from reelrank.schemas import FOLDED_USERS, TOP_RATED, USER_MOMENTS, USER_PAIRS, USERS
from reelrank.scratch import Scratch, cached
from reelrank.sources.store import Store, Transaction
from reelrank.streaming.sink import start_stream


def track_top_rated(
    ratings: DataFrame, store: Store, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's top ``k`` valid ratings. Read them with :func:`read_top_rated`."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_df = filter_valid_ratings(batch_df).select("user_id", "movie_id", "rating")
        stored_df = _explode_entries(
            filter_by_batch_keys(new_df, transaction.read(TOP_RATED), TOP_RATED.key)
        )
        entries = F.sort_array(F.collect_list(F.struct("rank", "movie_id", "rating")))
        top_by_user = get_top_rated(stored_df.drop("rank").union(new_df), k).groupBy(
            "user_id"
        )
        transaction.upsert(TOP_RATED, top_by_user.agg(entries.alias("entries")))

    return start_stream(ratings, store, TOP_RATED.name, process_batch, every)


def read_top_rated(store: Store) -> DataFrame:
    """Return each user's stored top ratings as ``user_id, rank, movie_id, rating`` rows."""
    return _explode_entries(store.read(TOP_RATED))


def _explode_entries(top_rated_df: DataFrame) -> DataFrame:
    return top_rated_df.select("user_id", F.inline("entries"))


def track_user_vectors(
    ratings: DataFrame,
    store: Store,
    movies: DataFrame,
    settings: Settings = Settings(),
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally fit each user's vector to all their ratings, holding ``movies`` fixed.

    Users with few ratings store their rated movies; the rest store running moments, so the rating
    log never needs to be re-read. Each updated vector is also upserted into the serving table,
    tagged with the version of the movie factors it was fitted against.
    """
    movie_factors = movies.select("movie_id", "vector").toDF("id", "factor")
    solver = Solver(settings.regularisation, settings.nonnegative)
    version_id = Stamp.matching(movies).version_id

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with Scratch() as scratch, cached(
            pair_terms(filter_valid_ratings(batch_df))
        ) as terms:
            user_ids = terms.select(F.col("user_id").alias("id"))
            stored_pairs, stored_moments = (
                scratch.save(
                    filter_by_batch_keys(user_ids, transaction.read(table), table.key)
                )
                for table in (USER_PAIRS, USER_MOMENTS)
            )
            blocks = PairBlocks(
                terms.union(_get_stored_pair_terms(stored_pairs, stored_moments)),
                "user",
                save=scratch.save,
            )
            required_factors = blocks.partners("user").join(movie_factors, "id")
            summaries = scratch.save(blocks.summaries("user", required_factors, solver))
            pair_summaries, moment_summaries = (
                summaries.filter(predicate("moments"))
                for predicate in (F.isnull, F.isnotnull)
            )
            moments = add_moments(
                stored_moments.union(moment_summaries.select(stored_moments.columns))
            )
            updated_moments = transaction.upsert(USER_MOMENTS, moments)
            # Clear the pair lists of users with moments to avoid double-counting ratings.
            updated_pairs = pair_summaries.unionByName(
                updated_moments.select("id"), allowMissingColumns=True
            )
            transaction.upsert(USER_PAIRS, updated_pairs)
            user_factors = pair_summaries.select("id", "n", "factor").union(
                solve_moments(updated_moments, solver)
            )
            updated_factors = transaction.upsert(
                FOLDED_USERS, user_factors.toDF("user_id", "n_ratings", "factor")
            )
        transaction.upsert(USERS, stamp_factors(updated_factors, Stamp(version_id)))

    return start_stream(ratings, store, FOLDED_USERS.name, process_batch, every)


def _get_stored_pair_terms(
    stored_pairs: DataFrame, stored_moments: DataFrame
) -> DataFrame:
    """Explode stored pair lists into terms, adding a zero-weight term per user with moments."""
    pairs = stored_pairs.select(
        "id", F.inline(F.arrays_zip("partners", "targets", "counts"))
    )
    terms = pairs.selectExpr(
        "id", "partners", "double(counts) AS weight", "targets", "counts"
    )
    return terms.union(stored_moments.selectExpr("id", "0L", "0D", "0D", "0L"))
