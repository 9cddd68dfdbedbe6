"""Load, train, publish and serve movie recommendations."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.functions.filters import (
    in_genre,
    released_between,
    title_has,
    title_lacks,
)
from reelrank.jobs import build, catalog, layout, models, ratings, refresh, serving
from reelrank.operators.models import (
    union_sides,
    compute_coverage,
    select_valid_vectors,
)
from reelrank.operators.ranking import DEFAULT_LIST_SIZE
from reelrank.operators.records import RECORD
from reelrank.operators.scoring import error_by_version
from reelrank.operators.training import Settings
from reelrank.recommender import Recommender
from reelrank.scratch import materialize_with_metrics
from reelrank.session import build_session
from reelrank.sources.files import read_exports, read_line_stream
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table, read_table_stream
from reelrank.streaming.loading import await_all, start_rating_ingestion, maintain_store
from reelrank.streaming.serving import load_and_retrain, serve_requests

Option = tuple[str, dict]
COMMANDS: dict[str, tuple[Callable, Sequence[Option]]] = {}


def option(name: str, help_text: str, **kwargs) -> Option:
    """Define a command-line argument as a name and its ``add_argument`` keyword arguments."""
    return name, {"help": help_text, **kwargs}


def command(name: str, *options: Option) -> Callable:
    """Register a ``(store, args)`` handler as a subcommand."""

    def register(handler: Callable) -> Callable:
        COMMANDS[name] = handler, options
        return handler

    return register


TRAINING_OPTIONS = [
    option(
        "--regularisation",
        "penalty per rating",
        type=float,
        default=Settings.regularisation,
    ),
    option(
        "--iterations", "passes over both sides", type=int, default=Settings.iterations
    ),
    option("--seed", "seed of the random start", type=int, default=Settings.seed),
    option(
        "--implicit", "learn from who rated what, not from stars", action="store_true"
    ),
    option("--nonnegative", "allow no negative values", action="store_true"),
]
NUM_OPTION = option("--num", "length of the list", type=int, default=DEFAULT_LIST_SIZE)
REPORT_OUTPUT_OPTION = option(
    "--output", "write the report to this new Parquet folder instead of printing it"
)
LISTING_OPTIONS = [
    option("ids", "the ids to report on", type=int, nargs="+"),
    NUM_OPTION,
    REPORT_OUTPUT_OPTION,
    option("--genre", "list only movies with this lower-case genre"),
    option("--year-from", "list only movies from this year on", type=int),
    option("--year-to", "list only movies up to this year", type=int),
    option("--title-has", "list only movies with this word in the title"),
    option("--title-lacks", "list only movies without this word in the title"),
    option("--where", "any further Spark SQL predicate on the movie columns"),
    option("--posters", "Parquet table of tmdb_id and poster_path"),
]
OUTPUT_STORE_OPTION = option(
    "output", "location of the store that receives the answers"
)
COLUMNS_OPTION = option(
    "--columns", "the record columns wanted; by default all", nargs="+"
)
TRIGGER_INTERVAL_OPTION = option(
    "--every", "keep running, with a batch at this interval, such as '1 minute'"
)


@command(
    "build",
    option("input", "folder of ratings.csv, movies.csv and links.csv"),
    *TRAINING_OPTIONS,
)
def _build(store: Store, args: argparse.Namespace) -> None:
    """Load the CSV files, train, and publish the model."""
    build.build(store.spark, args.input, store.location, _build_settings(args))


@command(
    "load-ratings",
    option("files", "path of delivered rating files"),
    option(
        "--commits", "share the files out over this many commits", type=int, default=1
    ),
)
def _load_ratings(store: Store, args: argparse.Namespace) -> None:
    """Validate new rating files line by line and append the valid lines."""
    counts = ratings.load_rating_files(store, args.files, args.commits)
    print(f"stored {counts.source_rows} of {counts.input_rows} new lines")


@command("apply-changes", option("changes", "Parquet table of movie changes"))
def _apply_changes(store: Store, args: argparse.Namespace) -> None:
    """Merge incremental catalogue changes."""
    changes = read_table(store.spark, "movie_changes", args.changes)
    with store.transaction() as transaction:
        catalog.apply_changes(transaction, changes, delivery=args.changes)


@command("retrain", *TRAINING_OPTIONS)
def _retrain(store: Store, args: argparse.Namespace) -> None:
    """Train on the stored ratings and publish the model."""
    with store.transaction() as transaction:
        stamp = models.retrain(transaction, _build_settings(args))
    print(f"published {stamp.version_id}")


@command("fold-in", TRAINING_OPTIONS[0])
def _fold_in(store: Store, args: argparse.Namespace) -> None:
    """Compute missing vectors for movies and users that have ratings, without retraining."""
    with store.transaction() as transaction:
        models.fold_in_missing_factors(transaction, _build_settings(args))


@command(
    "refresh",
    option("files", "path of delivered rating files"),
    option("changes", "Parquet table of movie changes"),
    TRAINING_OPTIONS[0],
)
def _refresh(store: Store, args: argparse.Namespace) -> None:
    """Load new ratings, merge catalogue changes, and fold in the ids left without a vector."""
    changes = read_table(store.spark, "movie_changes", args.changes)
    new_factors = refresh.refresh(
        store, args.files, changes, args.changes, _build_settings(args)
    )
    print(
        f"folded in {new_factors.movies.count()} movies and {new_factors.users.count()} users"
    )


@command("export", option("folder", "new folder for the text files"))
def _export(store: Store, args: argparse.Namespace) -> None:
    """Export the published vectors as index|value text, with the latest commit number as export id."""
    snapshot = store.published()
    sides = snapshot.read(schemas.USERS), snapshot.read(schemas.MOVIES)
    models.export_models(*sides, args.folder, snapshot.number, args.width)


@command("publish", option("folder", "folder of exported vectors"))
def _publish(store: Store, args: argparse.Namespace) -> None:
    """Publish exported vectors for serving."""
    exports = read_exports(store.spark, args.folder)
    with store.transaction() as transaction:
        models.publish_exports(transaction, exports, args.width, delivery=args.folder)


@command("inspect")
def _inspect(store: Store, args: argparse.Namespace) -> None:
    """Print each table's row count, the published model versions, and their prediction error."""
    snapshot = store.published()
    for table in snapshot.tables.values():
        print(f"{table.name}: {snapshot.read(table).count()} rows")
    sides = snapshot.read(schemas.USERS), snapshot.read(schemas.MOVIES)
    _show_or_write(
        compute_coverage(union_sides(*sides), args.width), "side", "state", "version_id"
    )
    vectors = (select_valid_vectors(side, args.width) for side in sides)
    _show_or_write(
        error_by_version(snapshot.read(schemas.RATINGS), *vectors, args.width), "rmse"
    )


@command("compact")
def _compact(store: Store, _: argparse.Namespace) -> None:
    """Compact each table into one part, and partition the ratings by user and time."""
    for table in store.published().tables.values():
        with store.transaction() as transaction:
            if table.name == schemas.RATINGS.name:
                layout.partition_ratings(transaction)
            else:
                transaction.compact(table)


@command("serve", option("requests", "Parquet table of requests"), OUTPUT_STORE_OPTION)
def _serve(store: Store, args: argparse.Namespace) -> None:
    """Serve a table of requests."""
    requests = read_table(store.spark, "rec_requests", args.requests)
    responses = serving.serve(store, requests, args.output, args.width)
    _show_or_write(responses.groupBy("status").count(), "status")


@command(
    "serve-records",
    option("requests", "Parquet table of requests"),
    COLUMNS_OPTION,
    REPORT_OUTPUT_OPTION,
)
def _serve_records(store: Store, args: argparse.Namespace) -> None:
    """Serve a table of requests, returning the stored records of their seeds and hits."""
    requests = read_table(store.spark, "rec_requests", args.requests)
    records = serving.serve_records(store, requests, args.columns or RECORD, args.width)
    _show_or_write(records, "request_id", "rank", output=args.output)


@command(
    "fetch",
    option("table", "the table to fetch from", choices=["movies", "users"]),
    option("ids", "Parquet table with movie_id or user_id"),
    COLUMNS_OPTION,
    REPORT_OUTPUT_OPTION,
)
def _fetch(store: Store, args: argparse.Namespace) -> None:
    """Print the stored records for a table of ids, and flag the ids that are not found."""
    table = schemas.MOVIES if args.table == "movies" else schemas.USERS
    records = serving.fetch_records(
        store, table, store.spark.read.parquet(args.ids), args.columns
    )
    _show_or_write(records, *table.key, output=args.output)


@command("similar", *LISTING_OPTIONS)
def _similar(store: Store, args: argparse.Namespace) -> None:
    """Print the movies most similar to the given ones."""
    report = _build_recommender(store, args).similar_report(
        args.ids, args.num, _build_movie_filter(args)
    )
    _show_or_write(report, "seed_id", "rank", output=args.output)


@command(
    "recommend",
    *LISTING_OPTIONS,
    option(
        "--num-last", "how many favourites to show", type=int, default=DEFAULT_LIST_SIZE
    ),
)
def _recommend(store: Store, args: argparse.Namespace) -> None:
    """Print the given users' favourites and recommendations."""
    report = _build_recommender(store, args).user_report(
        args.ids, args.num, args.num_last, _build_movie_filter(args)
    )
    _show_or_write(report, "user_id", "section", "rank", output=args.output)


@command(
    "search",
    option("text", "the words to look for"),
    NUM_OPTION,
    REPORT_OUTPUT_OPTION,
    option(
        "--all-fields", "search genres and year as well as titles", action="store_true"
    ),
)
def _search(store: Store, args: argparse.Namespace) -> None:
    """Print the movies most relevant to a text query."""
    hits = Recommender(store).search(args.text, args.num, args.all_fields)
    _show_or_write(hits, "rank", output=args.output)


@command(
    "follow-ratings",
    option("inbox", "folder in which rating files arrive"),
    option(
        "--retrain-after", "publish a new model after this many new ratings", type=int
    ),
    TRIGGER_INTERVAL_OPTION,
    *TRAINING_OPTIONS,
)
def _follow_ratings(store: Store, args: argparse.Namespace) -> None:
    """Load rating files as they arrive."""
    lines = read_line_stream(store.spark, args.inbox)
    if args.retrain_after:
        query = load_and_retrain(
            lines, store, args.retrain_after, _build_settings(args), args.every
        )
    else:
        query = start_rating_ingestion(lines, store, args.every)
    query.awaitTermination()


@command(
    "maintain",
    option("ratings", "folder in which rating files arrive"),
    option("changes", "folder in which Parquet files of movie changes arrive"),
    option("exports", "folder in which Parquet files of exported vectors arrive"),
    TRIGGER_INTERVAL_OPTION,
)
def _maintain(store: Store, args: argparse.Namespace) -> None:
    """Ingest ratings, catalogue changes and exported vectors as concurrent streams."""
    lines = read_line_stream(store.spark, args.ratings)
    changes = read_table_stream(store.spark, "movie_changes", args.changes)
    exports = read_table_stream(store.spark, "factor_exports", args.exports)
    await_all(maintain_store(lines, changes, exports, store, args.every, args.width))


@command(
    "follow-requests",
    option("inbox", "folder in which request files arrive"),
    OUTPUT_STORE_OPTION,
    TRIGGER_INTERVAL_OPTION,
)
def _follow_requests(store: Store, args: argparse.Namespace) -> None:
    """Serve requests as they arrive, always using the latest model."""
    requests = read_table_stream(store.spark, "rec_requests", args.inbox)
    output_store = Store(store.spark, args.output)
    serve_requests(
        requests, store, output_store, args.every, args.width
    ).awaitTermination()


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{f.name: getattr(args, f.name) for f in fields(Settings) if f.name in args}
    )


def _build_recommender(store: Store, args: argparse.Namespace) -> Recommender:
    posters = read_table(store.spark, "posters", args.posters) if args.posters else None
    return Recommender(store, posters, args.width)


def _build_movie_filter(args: argparse.Namespace) -> Column:
    predicate = released_between(args.year_from, args.year_to)
    filter_builders = in_genre, title_has, title_lacks, F.expr
    for build_filter, value in zip(
        filter_builders, (args.genre, args.title_has, args.title_lacks, args.where)
    ):
        if value is not None:
            predicate &= build_filter(value)
    return predicate


def _show_or_write(
    df: DataFrame, *sort_columns: str, output: str | None = None
) -> None:
    """Print all rows sorted by ``sort_columns``, or write them to ``output`` as Parquet."""
    if output:
        df.write.parquet(output)
    else:
        df, n_rows = materialize_with_metrics(df, F.count("*"))
        df.orderBy(*sort_columns).show(n_rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand against a store."""
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("store", help="location of the store")
        subparser.add_argument(
            "--width", help="values per vector", type=int, default=Settings.width
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    args.run(
        Store(SparkSession.getActiveSession() or build_session(), args.store), args
    )
