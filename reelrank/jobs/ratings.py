"""Load ratings into a store.

Each load atomically commits its ratings, quarantined rows and source file names, and skips files
recorded by earlier commits. A load can therefore be interrupted and rerun at any point without
losing or duplicating ratings. A file that has changed since it was loaded raises an error.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.jobs.counts import LoadCounts, verify_row_count
from reelrank.jobs.quarantine import quarantine_rows
from reelrank.operators.keyed import select_newer_rows
from reelrank.operators.ranking import number_rows
from reelrank.operators.rating_lines import validate_lines
from reelrank.operators.ratings import validate_ratings
from reelrank.operators.skew import HotKeys, salted_join
from reelrank.schemas import (
    CURRENT_RATINGS,
    LOADED_FILES,
    RATINGS,
    REJECTED_RATINGS,
    conform_to_schema,
)
from reelrank.scratch import cached, materialize, materialize_with_metrics
from reelrank.sources.files import (
    exact_paths,
    file_names,
    list_files,
    read_csv_text,
    read_lines,
)
from reelrank.sources.store import Snapshot, Store, Transaction

ACCEPTED = "reason IS NULL"
REJECTED = "reason IS NOT NULL"


class ChangedFileError(RuntimeError):
    """Raised when a previously loaded file has changed. Nothing is loaded."""


def append_ratings(
    transaction: Transaction, validated: DataFrame, source_files: Collection[str] = ()
) -> LoadCounts:
    """Append validated rows with a null ``reason`` to the ratings, and quarantine the rest.

    Passing the rows' ``source_files`` reduces memory use and does not change what is stored.
    """
    df = conform_to_schema(
        validated, f"{RATINGS.schema}, line_text STRING, reason STRING"
    )
    df = df.withColumn("line_text", F.when(F.expr(REJECTED), F.col("line_text")))
    table_name = F.when(F.expr(ACCEPTED), RATINGS.name).otherwise(REJECTED_RATINGS.name)
    n_accepted, n_rejected = transaction.append_to_each(
        [RATINGS, REJECTED_RATINGS], df, table_name, source_files
    )
    if n_accepted:
        verify_row_count(RATINGS, transaction.read_latest_part(RATINGS), n_accepted)
    return LoadCounts(n_accepted + n_rejected, n_accepted)


def load_rating_csv(store: Store, path: str, commits: int = 1) -> LoadCounts:
    """Load the CSV files (with headers) at ``path`` that have not been loaded yet.

    The files are split across ``commits`` commits, so that an interruption loses less work.
    """

    def read_and_validate(paths: list[str]) -> DataFrame:
        return validate_ratings(read_csv_text(store.spark, paths))

    return _load_path(store, path, read_and_validate, commits)


def load_rating_files(store: Store, path: str, commits: int = 1) -> LoadCounts:
    """Like :func:`load_rating_csv`, but with strict validation of every line."""

    def read_and_validate(paths: list[str]) -> DataFrame:
        return validate_lines(read_lines(store.spark, paths))

    return _load_path(store, path, read_and_validate, commits)


def load_rating_lines(store: Store, lines: DataFrame, commits: int = 1) -> LoadCounts:
    """Like :func:`load_rating_files`, but for a DataFrame of lines, which each commit rescans."""
    files = materialize(lines.groupBy("file_name").agg(F.count("*").alias("n_lines")))
    large_files = HotKeys.from_counts(files, "file_name", F.col("n_lines"))

    def append_batch(transaction: Transaction, pending_files: DataFrame) -> LoadCounts:
        pending_lines = salted_join(
            lines, pending_files, "file_name", "left_semi", large_files
        )
        return append_ratings(transaction, validate_lines(pending_lines))

    return _load_new_files(store, files, append_batch, commits)


def _load_path(
    store: Store,
    path: str,
    read_and_validate: Callable[[list[str]], DataFrame],
    commits: int,
) -> LoadCounts:
    def append_batch(transaction: Transaction, pending_files: DataFrame) -> LoadCounts:
        names = file_names(pending_files)
        return append_ratings(transaction, read_and_validate(exact_paths(names)), names)

    return _load_new_files(store, list_files(store.spark, path), append_batch, commits)


def _load_new_files(
    store: Store,
    files: DataFrame,
    append_batch: Callable[[Transaction, DataFrame], LoadCounts],
    commits: int,
) -> LoadCounts:
    load_counts = [LoadCounts()]
    for commits_left in range(commits, 0, -1):
        with store.transaction() as transaction:
            pending_files, n_files = _find_new_files(transaction, files)
            if not n_files:
                break
            if commits_left > 1:
                pending_files = number_rows(pending_files, "file_name")[0].filter(
                    F.col("number") % commits_left == 0
                )
            load_counts.append(
                append_batch(
                    transaction, transaction.append(LOADED_FILES, pending_files)
                )
            )
    return LoadCounts(*map(sum, zip(*load_counts)))


def _find_new_files(snapshot: Snapshot, files: DataFrame) -> tuple[DataFrame, int]:
    """Return the files that have not been loaded yet, and their count."""
    loaded = snapshot.read(LOADED_FILES).select(
        "file_name", F.struct("*").alias("loaded")
    )
    change_predicate = " OR ".join(
        f"{name} != loaded.{name}" for name in files.drop("file_name").columns
    )
    joined, n_new, changed_file = materialize_with_metrics(
        files.join(loaded, "file_name", "left"),
        F.count_if(F.isnull("loaded")),
        F.min(F.when(F.expr(change_predicate), F.col("file_name"))),
    )
    if changed_file:
        raise ChangedFileError(
            f"{changed_file} has changed; deliver new ratings in a new file"
        )
    return joined.filter(F.isnull("loaded")).drop("loaded"), n_new


def merge_current_ratings(
    transaction: Transaction, validated: DataFrame, delivery: str | None = None
) -> None:
    """Upsert the latest rating per user and movie (highest on ties). Quarantine invalid rows."""
    with cached(validated):
        incoming = conform_to_schema(validated.filter(ACCEPTED), CURRENT_RATINGS.schema)
        existing = transaction.read(CURRENT_RATINGS)
        updates = select_newer_rows(
            incoming, existing, CURRENT_RATINGS.key, ["rated_time", "rating"]
        )
        transaction.upsert(CURRENT_RATINGS, updates)
        quarantine_rows(
            transaction, REJECTED_RATINGS, validated.filter(REJECTED), delivery
        )
