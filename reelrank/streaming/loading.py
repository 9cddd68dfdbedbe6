"""Streaming ingestion jobs. Rows are never dropped for arriving late."""

import threading
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.vectors import VECTOR_DIM
from reelrank.jobs.catalog import apply_changes, apply_changes_keeping_exports
from reelrank.jobs.models import publish_newer_exports
from reelrank.jobs.ratings import append_ratings
from reelrank.operators.rating_lines import validate_lines
from reelrank.sources.store import Store, Transaction
from reelrank.streaming.sink import start_stream

# How long to wait on each streaming query before polling the next.
POLL_INTERVAL_SECONDS = 1


def start_rating_ingestion(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append valid lines from incoming rating files and quarantine invalid ones.

    The stream tracks processed files independently, so no other load may use its input directory.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        append_ratings(transaction, validate_lines(batch))

    return start_stream(lines, store, "rating_lines", process_batch, every)


def start_movie_change_ingestion(
    changes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply changes to the catalog. Late or duplicate changes never overwrite newer ones."""
    return start_stream(changes, store, "movie_changes", apply_changes, every)


def start_factor_export_ingestion(
    exports: DataFrame, store: Store, every: str | None = None, width: int = VECTOR_DIM
) -> StreamingQuery:
    """Publish exported vectors for serving as they arrive, keeping the latest export per ID."""
    process_batch = partial(publish_newer_exports, width=width)
    return start_stream(exports, store, "factor_exports", process_batch, every)


def maintain_store(
    lines: DataFrame,
    changes: DataFrame,
    exports: DataFrame,
    store: Store,
    every: str | None = None,
    width: int = VECTOR_DIM,
) -> list[StreamingQuery]:
    """Start three concurrent streams that ingest ratings, catalog changes and vectors.

    Each stored movie gets its latest export regardless of arrival order, and ``unknown_movies``
    holds exports for movies not yet in the store, so the result does not depend on how the streams
    interleave. The catalog and vector streams both write the movies table and share a lock; ratings
    load in parallel. Use :func:`await_all` to wait for the streams.
    """
    start_with_lock = partial(start_stream, every=every, turn=threading.Lock())
    publish = partial(publish_newer_exports, width=width)
    start_fns = [
        partial(start_rating_ingestion, lines, store, every),
        partial(
            start_with_lock,
            changes,
            store,
            "movie_changes",
            apply_changes_keeping_exports,
        ),
        partial(start_with_lock, exports, store, "factor_exports", publish),
    ]
    queries = []
    with ExitStack() as on_failure:
        for start_fn in start_fns:
            queries.append(start_fn())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
