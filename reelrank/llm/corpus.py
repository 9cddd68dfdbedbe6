"""Helpers for reading corpus tables and joining narrow lookup tables to wide rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.skew import salted_join
from reelrank.scratch import materialize_with_metrics

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Lookup tables up to this size are broadcast to avoid shuffling the document text.
BROADCAST_BYTES = 48 << 20

# Minimum partition size for reading a lookup table, unless that would leave cores idle.
TASK_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


class MaterializedLookup:
    """A narrow lookup table materialized to shared storage, with its size measured on write.

    Joins use a broadcast if the table is small enough, and a salted join otherwise.
    """

    def __init__(self, rows: DataFrame):
        size_bytes = F.coalesce(
            F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)
        )
        saved_df, self.count, self._size = materialize_with_metrics(
            rows, F.count("*"), size_bytes
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        self.rows = saved_df.coalesce(max(cores, self._size // TASK_BYTES))

    def join_to(self, rows: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join ``rows``, which may be skewed, to this lookup. Assumes few lookup rows per key."""
        if self._size <= BROADCAST_BYTES:
            return rows.join(F.broadcast(self.rows), key, how)
        return salted_join(rows, self.rows, key, how)

    def attach_to(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Left join on the lookup's ``key`` column, adding the match (or null) as struct ``name``.

        The lookup's first value column must be non-null. Input columns are nested in a struct
        during the join to avoid name collisions.
        """
        nested_df = rows.select(key.alias("key"), F.struct("*").alias("row"))
        first_col, *other_cols = self.rows.drop("key").columns
        matched = F.when(F.isnotnull(first_col), F.struct(first_col, *other_cols))
        return self.join_to(nested_df, "key", "left").select(
            "row.*", matched.alias(name)
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Sample up to ``per_label`` documents for each of labels 0 and 1, as ``doc_id, label, text``.

    ``labels`` has ``doc_id`` and ``label``. Null labels and ids with conflicting labels are
    ignored. Documents are deduplicated by id, and the sample depends only on the ids.
    """
    resolved = (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
    )
    order = [F.xxhash64("doc_id"), "doc_id"]
    samples = (
        resolved.filter(F.col("label") == n).orderBy(*order).limit(per_label)
        for n in (0, 1)
    )
    sampled_labels = F.broadcast(reduce(DataFrame.union, samples))
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    )
