"""Mitigate data skew by salting keys too frequent for one task, such as a shared guest account."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hot key is split into salt buckets of about this many rows.
ROWS_PER_SALT_BUCKET = 200_000

# Expected number of sampled rows per full salt bucket when detecting hot keys.
SAMPLES_PER_SALT_BUCKET = 200

# Limits on the keys collected to the driver and on the replication of each lookup row. Skew beyond
# these limits affects only performance, and adaptive query execution still splits it in joins.
MAX_HOT_KEYS = 50_000
MAX_SALT_BUCKETS = 100_000


class HotKeys:
    """The most frequent values of a key column, each with its number of salt buckets.

    The keys are fixed once detected, so both sides of a join and every retry use the same set.
    They affect only how rows are partitioned, never which rows are processed.
    """

    def __init__(self, key_hash: Column, table: DataFrame | None):
        self._key_hash, self._table = key_hash, table

    @classmethod
    def of(cls, df: DataFrame, key: str, n_rows: int | None = None) -> "HotKeys":
        """Estimate hot keys from a sample, unless ``n_rows`` is known and fits one salt bucket."""
        if n_rows is not None and n_rows <= ROWS_PER_SALT_BUCKET:
            return cls(F.col(key), None)
        rows_per_sample = max(ROWS_PER_SALT_BUCKET / SAMPLES_PER_SALT_BUCKET, 1)
        sample_counts = (
            df.select(key).sample(1 / rows_per_sample, seed=1).groupBy(key).count()
        )
        return cls.from_counts(sample_counts, key, F.col("count") * rows_per_sample)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        key: str,
        count: Column,
        rows_per_bucket: int | None = None,
    ) -> "HotKeys":
        """Select hot keys from a table that already has one row and a ``count`` per key."""
        n_buckets = F.least(
            F.ceil(count / (rows_per_bucket or ROWS_PER_SALT_BUCKET)),
            F.lit(MAX_SALT_BUCKETS),
        )
        # Equal keys of different types hash differently, so cast to this type before hashing.
        key_hash = F.xxhash64(
            F.col(key).try_cast(counts.schema[key].dataType.simpleString())
        )
        hot_key_rows = (
            counts.select(
                key_hash.alias("_hot"), n_buckets.cast("int").alias("_shares")
            )
            .filter(F.col("_shares") > 1)
            .orderBy(F.desc("_shares"))
            .take(MAX_HOT_KEYS)
        )
        if not hot_key_rows:
            return cls(key_hash, None)
        # Deduplicate by hash so that a collision never duplicates rows in the join below.
        buckets_by_hash = dict(hot_key_rows)
        table = pa.table(
            {"_hot": list(buckets_by_hash), "_shares": list(buckets_by_hash.values())}
        )
        return cls(key_hash, counts.sparkSession.createDataFrame(table))

    def __bool__(self) -> bool:
        return self._table is not None

    def split(
        self, df: DataFrame, salt_source: Column, flag_column: str | None = None
    ) -> DataFrame:
        """Add ``_salt``, computed as ``salt_source`` modulo the key's number of salt buckets.

        ``flag_column`` names an optional extra column indicating whether the row's key is hot.
        """
        new_columns = {"_salt": F.pmod(salt_source, F.col("_shares"))}
        if flag_column:
            new_columns[flag_column] = F.col("_shares") > 1
        return self._with_shares(df).withColumns(new_columns).drop("_shares")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate a hot key's rows once for every ``_salt`` that :meth:`split` can assign it."""
        salt = F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
        return self._with_shares(df).withColumn("_salt", salt).drop("_shares")

    def _with_shares(self, df: DataFrame) -> DataFrame:
        if not self:
            return df.withColumn("_shares", F.lit(1))
        joined = df.join(
            F.broadcast(self._table), self._key_hash == F.col("_hot"), "left"
        )
        return joined.withColumn("_shares", F.coalesce("_shares", F.lit(1))).drop(
            "_hot"
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` with few rows per key, salting the hot keys.

    ``how`` is inner, left, left_semi or left_anti. Detecting hot keys evaluates ``df``; if that is
    expensive, pass ``hot`` computed from its upstream table.
    """
    hot = HotKeys.of(df, join_key) if hot is None else hot
    if not hot:
        return df.join(lookup, join_key, how)
    # The id columns distinguish different rows, and the partition id distinguishes duplicates.
    # Unlike a random salt, both are stable across task retries.
    id_columns = [name for name in df.columns if name.endswith("_id")]
    salted = hot.split(df, F.xxhash64(F.spark_partition_id(), *id_columns))
    return salted.join(hot.copy(lookup), [join_key, "_salt"], how).drop("_salt")
