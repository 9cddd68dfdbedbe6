"""Publish factor vectors from training, text exports or fold-in.

Vectors from different training runs are not comparable. These jobs therefore run in a single
transaction, so the new user and movie vectors become visible to readers atomically.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelrank.functions.vectors import VECTOR_DIM
from reelrank.jobs.counts import verify_row_count
from reelrank.jobs.quarantine import quarantine_rows
from reelrank.operators.keyed import (
    latest_per_key,
    select_newer_rows,
    filter_by_batch_keys,
    patch_matching_rows,
)
from reelrank.operators.models import (
    SIDES,
    Stamp,
    select_valid_exports,
    validate_exports,
    select_side,
    stamp_factors,
    to_exports,
    select_valid_vectors,
)
from reelrank.operators.skew import salted_join
from reelrank.operators.training import Factors, Settings, fold_in, train
from reelrank.schemas import (
    IMPORTED_FACTORS,
    MOVIES,
    RATINGS,
    REJECTED_EXPORTS,
    UNKNOWN_MOVIES,
    USERS,
    Table,
    conform_to_schema,
)
from reelrank.scratch import Scratch, cached, materialize
from reelrank.sources.files import write_exports
from reelrank.sources.store import Transaction


def attach_movie_models(transaction: Transaction, models: DataFrame) -> DataFrame:
    """Update the ``model`` of stored movies, one row per ``movie_id``, preserving their metadata.

    Movies missing from the store are not inserted. They are recorded as unknown and returned.
    A null or duplicate id raises ``ValueError``.
    """
    existing = transaction.read(MOVIES)
    updates = conform_to_schema(models, UNKNOWN_MOVIES.schema)
    updated = transaction.upsert(
        MOVIES, patch_matching_rows(existing, updates, MOVIES.key)
    )
    return transaction.upsert(
        UNKNOWN_MOVIES, updates.join(updated, "movie_id", "left_anti")
    )


def publish_factors(
    transaction: Transaction, factors: Factors, stamp: Stamp | None = None
) -> Stamp:
    """Upsert the user factors and update the stored movies, with the same version stamp on both.

    This rewrites nearly all rows of both tables, so they are compacted to make reads plain scans.
    """
    stamp = stamp or Stamp()
    transaction.upsert(USERS, stamp_factors(factors.users, stamp))
    attach_movie_models(transaction, stamp_factors(factors.movies, stamp))
    for table in (USERS, MOVIES):
        transaction.compact(table)
    return stamp


def train_and_publish(
    transaction: Transaction, ratings: DataFrame, settings: Settings = Settings()
) -> Stamp:
    """Train on ``ratings`` and publish the factors. No copy is kept outside the store."""
    with Scratch() as scratch:
        return publish_factors(transaction, train(ratings, settings, scratch))


def retrain(transaction: Transaction, settings: Settings = Settings()) -> Stamp:
    """Train on the stored ratings and publish the factors. Ids without ratings are unchanged."""
    return train_and_publish(transaction, transaction.read(RATINGS), settings)


def save_factors(transaction: Transaction, factors: Factors) -> Factors:
    """Save factors to the ``user_factors`` and ``movie_factors`` tables without publishing them."""
    tables = (
        Table(f"{side}_factors", df.schema.toDDL()) for side, df in zip(SIDES, factors)
    )
    return Factors(*map(transaction.replace, tables, factors))


def fold_in_users(
    transaction: Transaction,
    ratings: DataFrame,
    movies: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Store and return vectors, fitted to ``movies``, for users with ratings but no valid vector."""
    users_with_vectors = select_valid_vectors(
        transaction.read(USERS), settings.width
    ).select("user_id")
    fold_in_ratings = salted_join(ratings, users_with_vectors, "user_id", "left_anti")
    fitted = fold_in(fold_in_ratings, "user", movies, settings)
    transaction.upsert(USERS, stamp_factors(fitted, Stamp.matching(movies)))
    return fitted


def fold_in_movies(
    transaction: Transaction,
    ratings: DataFrame,
    users: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Store and return vectors, fitted to ``users``, for stored movies with no valid vector."""
    existing = transaction.read(MOVIES)
    movies_without_vectors = existing.join(
        select_valid_vectors(existing, settings.width), "movie_id", "left_anti"
    )
    fold_in_ratings = salted_join(
        ratings, movies_without_vectors.select("movie_id"), "movie_id", "left_semi"
    )
    fitted = fold_in(fold_in_ratings, "movie", users, settings)
    attach_movie_models(transaction, stamp_factors(fitted, Stamp.matching(users)))
    return fitted


def fold_in_missing_factors(
    transaction: Transaction, settings: Settings = Settings()
) -> Factors:
    """Fold in the stored movies, then the users, so that users benefit from the new movie vectors."""
    ratings = transaction.read(RATINGS)

    def fold_in_side(
        job: Callable[..., DataFrame], target_table: Table, fixed_table: Table
    ) -> DataFrame:
        fixed_vectors = select_valid_vectors(
            transaction.read(fixed_table), settings.width
        )
        fitted = job(transaction, ratings, fixed_vectors, settings)
        verify_row_count(
            target_table, transaction.read_latest_part(target_table), fitted.count()
        )
        return fitted

    movies = fold_in_side(fold_in_movies, MOVIES, USERS)
    return Factors(fold_in_side(fold_in_users, USERS, MOVIES), movies)


def export_models(
    users: DataFrame,
    movies: DataFrame,
    output_dir: str,
    export_id: int = 1,
    width: int = VECTOR_DIM,
) -> None:
    """Write the valid vectors as text files to ``users`` and ``movies`` under ``output_dir``."""
    for name, models in (("users", users), ("movies", movies)):
        write_exports(to_exports(models, export_id, width), f"{output_dir}/{name}")


def import_exports(
    transaction: Transaction,
    exports: DataFrame,
    width: int = VECTOR_DIM,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert exported text rows into the imported factors table, and quarantine malformed rows.

    The table keeps the highest ``export_id`` seen per key. Returns this input's latest row per id.
    """
    with cached(validate_exports(exports, width)) as validated:
        quarantine_rows(
            transaction,
            REJECTED_EXPORTS,
            validated.filter("reason IS NOT NULL"),
            delivery,
        )
        incoming = conform_to_schema(
            select_valid_exports(validated), IMPORTED_FACTORS.schema
        )
        latest = materialize(
            latest_per_key(incoming, IMPORTED_FACTORS.key, ["export_id"])
        )
    existing = transaction.read(IMPORTED_FACTORS)
    updates = select_newer_rows(latest, existing, IMPORTED_FACTORS.key, ["export_id"])
    transaction.upsert(IMPORTED_FACTORS, updates)
    return latest


def publish_exports(
    transaction: Transaction,
    exports: DataFrame,
    width: int = VECTOR_DIM,
    delivery: str | None = None,
) -> None:
    """Import and publish exported vectors, regardless of which versions are currently published."""
    latest = import_exports(transaction, exports, width, delivery)
    transaction.upsert(USERS, select_side(latest, "user"))
    attach_movie_models(transaction, select_side(latest, "movie"))


def publish_newer_exports(
    transaction: Transaction, exports: DataFrame, width: int = VECTOR_DIM
) -> None:
    """Import possibly out-of-order exports and update their ids to the latest imported version."""
    incoming = import_exports(transaction, exports, width)
    latest = filter_by_batch_keys(
        incoming, transaction.read(IMPORTED_FACTORS), IMPORTED_FACTORS.key
    )
    users, movies = (
        select_newer_rows(
            select_side(latest, side), transaction.read(table), table.key, ["export_id"]
        )
        for side, table in zip(SIDES, (USERS, MOVIES))
    )
    transaction.upsert(USERS, users)
    attach_movie_models(transaction, materialize(movies))
