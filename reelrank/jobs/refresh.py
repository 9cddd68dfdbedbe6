"""Incrementally refresh a published store between training runs."""

from pyspark.sql import DataFrame

from reelrank.jobs.catalog import apply_changes
from reelrank.jobs.models import fold_in_missing_factors
from reelrank.jobs.ratings import load_rating_files, load_rating_lines
from reelrank.operators.training import Factors, Settings
from reelrank.sources.store import Store


def refresh(
    store: Store,
    ratings: DataFrame | str,
    changes: DataFrame,
    delivery: str,
    settings: Settings = Settings(),
) -> Factors:
    """Append new ratings, merge catalogue changes, and fold in the ids left without a vector.

    ``ratings`` is a DataFrame of raw lines or a path to rating files. ``delivery`` identifies the
    batch of changes in the quarantine table. Returns the vectors written by this run.

    Changing a movie clears its model, so the changes and new vectors are committed atomically and
    serving never sees the intermediate state. Idempotent, including after an interrupted run.
    """
    store.published()
    load_ratings = load_rating_files if isinstance(ratings, str) else load_rating_lines
    load_ratings(store, ratings)
    with store.transaction() as transaction:
        apply_changes(transaction, changes, delivery)
        return fold_in_missing_factors(transaction, settings)
