"""Partition-level sorting that dictionary-encodes long, repeated strings to save memory."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_partitions(
    df: DataFrame,
    sort_cols: Sequence[Column],
    column: str,
    dictionary_values: Collection[str],
) -> DataFrame:
    """Sort each partition, encoding ``dictionary_values`` in ``column`` as integers for the sort.

    Other values in the column are left unencoded. ``sort_cols`` must not reference ``column``.
    The dictionary is broadcast to every executor.
    """
    if not dictionary_values:
        return df.sortWithinPartitions(*sort_cols)
    dictionary = F.from_json(
        F.lit(json.dumps(sorted(set(dictionary_values)))), "ARRAY<STRING>"
    )
    codes_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(dictionary).alias("_code", column)
    )
    return (
        df.join(F.broadcast(codes_df), column, "left")
        .withColumn(column, F.when(F.isnull("_code"), F.col(column)))
        .sortWithinPartitions(*sort_cols)
        # Decode with an array lookup, since Spark optimizes away a sort that feeds a join.
        .withColumn(column, F.coalesce(column, F.get(dictionary, "_code")))
        .select(df.columns)
    )
