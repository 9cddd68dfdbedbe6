"""Deduplicate, upsert and patch rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import top_k_per_group


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``version_columns``, compared in order, for each key."""
    return top_k_per_group(
        df, key_columns, [F.desc(name) for name in version_columns], 1
    ).drop("rank")


def filter_by_batch_keys(
    batch: DataFrame, table: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``batch``.

    For a small batch Spark finds them in one scan, so later steps need not shuffle the table.
    """
    return table.join(
        batch.select(*key_columns).distinct(), list(key_columns), "left_semi"
    )


def select_newer_rows(
    updates: DataFrame,
    target: DataFrame,
    key_columns: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the latest update per key, if the key is new or its version exceeds the target's.

    Null versions sort lowest. Writing only these rows makes a merge idempotent and independent of
    arrival order and batch boundaries.
    """
    target_versions = filter_by_batch_keys(updates, target, key_columns).select(
        *key_columns, F.struct(*version_columns).alias("_stored")
    )
    return (
        latest_per_key(updates, key_columns, version_columns)
        .join(target_versions, list(key_columns), "left")
        .filter(
            F.col("_stored").isNull() | (F.struct(*version_columns) > F.col("_stored"))
        )
        .drop("_stored")
    )


def upsert_rows(
    target: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys and fully replace existing ones; omitted columns become null."""
    unchanged_rows = target.join(
        updates.select(*key_columns), list(key_columns), "left_anti"
    ).select(*target.columns)
    return unchanged_rows.unionByName(updates, allowMissingColumns=True)


def patch_matching_rows(
    target: DataFrame, patch: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the target rows matching ``patch``, overwritten with its values, including nulls.

    Other columns keep their values, and keys missing from ``target`` are ignored.
    """
    base_rows = target.drop(
        *(name for name in patch.columns if name not in key_columns)
    )
    return base_rows.join(patch, list(key_columns)).select(*target.columns)


def require_unique_keys(df: DataFrame, *key_columns: str) -> None:
    """Raise ``ValueError`` if a key is null or duplicated, as a keyed write would be ambiguous."""
    invalid_predicate = " OR ".join(
        ["count > 1", *(f"`{name}` IS NULL" for name in key_columns)]
    )
    first_violation = (
        df.groupBy(*key_columns)
        .count()
        .filter(invalid_predicate)
        .orderBy(*key_columns)
        .first()
    )
    if first_violation:
        raise ValueError(
            f"{', '.join(key_columns)} must be unique and not null, unlike {first_violation}"
        )
