"""Read and version model vector tables, and import and export them as text.

A model table has an id and the struct ``model``. When users and movies share a table, ``side`` is
'user' or 'movie' and ``id`` is that side's id.
"""

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.filters import has_model
from reelrank.functions.times import (
    parse_timestamp,
    timestamp_literal,
    format_timestamp,
)
from reelrank.functions.vectors import (
    VECTOR_DIM,
    is_valid_vector,
    parse_vector_text,
    format_vector_text,
)

SIDES = ("user", "movie")


@dataclass(frozen=True)
class Stamp:
    """Metadata shared by a training run's vectors; defaults to a new version and current time."""

    version_id: str = field(default_factory=lambda: f"fit_{uuid.uuid4().hex}")
    trained_at: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(microsecond=0)
    )

    @classmethod
    def matching(cls, models: DataFrame) -> "Stamp":
        """Create a stamp with the most common version in ``models``, or a new one if none exists.

        Use it for vectors that were fitted against ``models`` and so are comparable with them.
        """
        version_counts = models.groupBy("model.version_id").count().dropna()
        most_common = version_counts.orderBy(F.desc("count"), "version_id").first()
        return cls(most_common.version_id) if most_common else cls()


def stamp_factors(factors: DataFrame, stamp: Stamp) -> DataFrame:
    """Replace ``factor`` with a ``model`` struct holding the factor and its version metadata."""
    model = F.struct(
        F.col("factor").cast("array<float>").alias("factor"),
        F.lit(stamp.version_id).alias("version_id"),
        timestamp_literal(stamp.trained_at).alias("trained_at"),
    )
    return factors.withColumn("model", model).drop("factor")


def select_valid_vectors(models: DataFrame, width: int = VECTOR_DIM) -> DataFrame:
    """Keep rows whose factor is ``width`` finite numbers, and add it as the ``vector`` column."""
    factor = F.col("model.factor")
    return models.filter(is_valid_vector(factor, width)).withColumn("vector", factor)


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a user table and a movie table, filling columns missing from one side with null."""
    side_dfs = [
        df.select(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), "*").drop(
            f"{side}_id"
        )
        for side, df in zip(SIDES, (users, movies))
    ]
    return side_dfs[0].unionByName(side_dfs[1], allowMissingColumns=True)


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Select one side's rows and restore its id column, reversing :func:`union_sides`."""
    return (
        df.filter(F.col("side") == side)
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
    )


def with_rating_counts(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``n_ratings`` to rows by ``side`` and ``id``, counting both sides in one scan."""
    grouped_ratings = ratings.select(F.inline(_side_keys())).groupBy("side", "id")
    with_counts = df.join(
        grouped_ratings.agg(F.count("*").alias("n_ratings")), ["side", "id"], "left"
    )
    return with_counts.fillna(0, ["n_ratings"])


def flatten(models: DataFrame, width: int = VECTOR_DIM) -> DataFrame:
    """Keep rows that have a factor, flatten ``model``, and add the factor's length and validity."""
    factor = F.col("model.factor")
    factor_stats = [
        F.size(factor).alias("n_values"),
        is_valid_vector(factor, width).alias("usable"),
    ]
    return (
        models.filter(has_model()).select("*", "model.*", *factor_stats).drop("model")
    )


def compute_coverage(models: DataFrame, width: int = VECTOR_DIM) -> DataFrame:
    """Count ids by side, version and state: 'missing', 'unusable', 'zero' or 'usable'."""
    factor = F.col("model.factor")
    state = (
        F.when(~has_model(), "missing")
        .when(~is_valid_vector(factor, width), "unusable")
        .when(F.forall(factor, lambda value: value == 0), "zero")
        .otherwise("usable")
    )
    version = F.coalesce("model.version_id", F.lit(""))
    return models.groupBy(
        "side", state.alias("state"), version.alias("version_id")
    ).agg(
        F.count("*").alias("n_ids"), F.max("model.trained_at").alias("last_trained_at")
    )


def to_exports(
    models: DataFrame, export_id: int = 1, width: int = VECTOR_DIM
) -> DataFrame:
    """Serialize the valid vectors of a user or movie table to the text interchange format."""
    id_columns = [name for name in ("movie_id", "user_id") if name in models.columns]
    return select_valid_vectors(models, width).select(
        F.lit(export_id).alias("export_id"),
        *id_columns,
        format_vector_text(F.col("vector")).alias("factor_text"),
        "model.version_id",
        format_timestamp(F.col("model.trained_at")).alias("trained_at"),
    )


def validate_exports(exports: DataFrame, width: int = VECTOR_DIM) -> DataFrame:
    """Add the parsed ``model`` to exported rows, and a rejection ``reason`` to invalid ones."""
    model = F.struct(
        parse_vector_text(F.col("factor_text"), width).alias("factor"),
        "version_id",
        parse_timestamp(F.col("trained_at")).alias("trained_at"),
    )
    reason = F.when(~is_valid_vector(F.col("model.factor"), width), "factor_text").when(
        F.coalesce("movie_id", "user_id").isNull(), "no_id"
    )
    return exports.withColumn("model", model).withColumn("reason", reason)


def select_valid_exports(validated_exports: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`validate_exports`, keyed by side and id.

    A row with both ids produces one output row per side.
    """
    # A filter on the reason would be pushed down and parse every string several more times.
    valid_exports = validated_exports.select(
        F.inline(F.when(F.col("reason").isNull(), _side_keys())), "*"
    )
    return valid_exports.filter(F.col("id").isNotNull()).drop(
        "user_id", "movie_id", "reason"
    )


def _side_keys() -> Column:
    """Build an array of ``side, id`` structs for a row's user and movie."""
    return F.array(
        *(
            F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"))
            for side in SIDES
        )
    )
