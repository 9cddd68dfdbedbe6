"""Views over the input tables, shared by the predefined queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.ratings import append_ratings
from reelrank.operators.catalog import build_catalog, with_poster_urls
from reelrank.operators.models import select_valid_vectors
from reelrank.operators.rating_lines import validate_lines
from reelrank.operators.ratings import validate_ratings, filter_valid_ratings
from reelrank.schemas import MOVIES, USERS
from reelrank.scratch import new_scratch_path
from reelrank.sources.store import Store
from reelrank.sources.tables import read_table


@dataclass(frozen=True)
class Dataset:
    """A folder of ``<name>.parquet`` input tables and the common views derived from them."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, name, f"{self.folder}/{name}.parquet")

    def catalog(self) -> DataFrame:
        """Return the cleaned movies that have a link."""
        return build_catalog(self.read("movies"), self.read("links"))

    def cards(self) -> DataFrame:
        """Return the catalog with poster URLs."""
        return with_poster_urls(self.catalog(), self.read("posters"))

    def modelled_catalog(self) -> DataFrame:
        """Return the catalog with each movie's production ``model``, if it has one."""
        return self.catalog().join(self.read("movie_models"), "movie_id", "left")

    def candidates(self) -> DataFrame:
        """Return the recommendation candidates: catalog movies with a valid ``vector``."""
        return select_valid_vectors(self.modelled_catalog())

    def movie_vectors(self) -> DataFrame:
        """Return all movies with a valid ``vector``, including those not in the catalog."""
        return select_valid_vectors(self.read("movie_models"))

    def user_vectors(self) -> DataFrame:
        """Return all users with a valid ``vector``."""
        return select_valid_vectors(self.read("user_models"))

    def known_users(self) -> DataFrame:
        """Return the distinct ``user_id`` values found in the rating log or the model."""
        raters = self.read("ratings").select("user_id")
        return (
            raters.union(self.read("user_models").select("user_id")).dropna().distinct()
        )

    def ratings_with_deliveries(self) -> DataFrame:
        """Return the union of valid ratings from the log and from the incoming files."""
        columns = ["user_id", "movie_id", "rating"]
        incoming = validate_lines(self.read("rating_lines")).filter("reason IS NULL")
        return (
            filter_valid_ratings(self.read("ratings"))
            .select(columns)
            .union(incoming.select(columns))
        )

    def new_store(
        self, movies: DataFrame | None = None, users: DataFrame | None = None
    ) -> Store:
        """Create a store in the shared scratch folder with only the given movies and users."""
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        with store.transaction() as transaction:
            for table, df in ((MOVIES, movies), (USERS, users)):
                if df is not None:
                    transaction.replace(table, df)
        return store

    def store_in_service(self) -> Store:
        """Create a store containing the catalog and the production model."""
        return self.new_store(self.modelled_catalog(), self.read("user_models"))

    def with_rating_log(self, store: Store) -> Store:
        """Load the rating log into ``store`` and return the store."""
        with store.transaction() as transaction:
            append_ratings(transaction, validate_ratings(self.read("ratings")))
        return store
