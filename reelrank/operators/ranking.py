"""Select the top-k rows per group and assign consecutive row numbers."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.vectors import SCORE_DECIMALS
from reelrank.session import get_max_tasks

# List size used when a request does not specify one.
DEFAULT_LIST_SIZE = 10

# On a large cluster, a group's per-partition top-k results are first merged into this many buckets.
MAX_MERGED_PARTITIONS = 1000

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
NUMBERING_BUCKETS = 1024


def resolve_list_size(size_column: str) -> Column:
    """Return the requested list size, defaulting to 10 if null and clamping negatives to 0."""
    return F.greatest(F.coalesce(size_column, F.lit(DEFAULT_LIST_SIZE)), F.lit(0))


def by_score(tiebreak_column: str, score_column: str = "score") -> list[Column]:
    """Return the sort order for ranked results: rounded score descending, then id ascending."""
    # round() converts through decimals, so use it only for scores too large for floor().
    scale = 10**SCORE_DECIMALS
    fast_rounded = (
        F.signum(score_column) * F.floor(F.abs(score_column) * scale + 0.5) / scale
    )
    rounded_score = F.when(
        F.abs(score_column) < 2**53 // scale, fast_rounded
    ).otherwise(F.round(score_column, SCORE_DECIMALS))
    return [rounded_score.desc(), F.col(tiebreak_column).asc()]


def rank_rows(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column],
    k: int | Column,
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``, for groups known to be small."""
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column],
    k: int | Column,
) -> DataFrame:
    """Return the top ``k`` rows per group, like :func:`rank_rows` but for groups of any size.

    ``k`` may be a column that is constant within a group. Each group is limited to ``k`` rows per
    input partition before the final ranking. Spark does this automatically for a small constant
    ``k``; otherwise an extra window is needed.
    """
    spark = df.sparkSession
    if isinstance(k, int) and k <= int(spark.conf.get(GROUP_LIMIT_SETTING)):
        return rank_rows(df, group_columns, order_by, k)
    bucket_exprs = [F.spark_partition_id()]
    if get_max_tasks(spark) > MAX_MERGED_PARTITIONS:
        bucket_exprs.append(F.col("_share") % MAX_MERGED_PARTITIONS)
    for bucket_expr in bucket_exprs:
        df = rank_rows(
            df.withColumn("_share", bucket_expr),
            [*group_columns, "_share"],
            order_by,
            k,
        ).drop("rank")
    return rank_rows(df.drop("_share"), group_columns, order_by, k)


def number_rows(df: DataFrame, *key_columns: str) -> tuple[DataFrame, int]:
    """Add a ``number`` from 0 to n - 1 to rows that are unique on ``key_columns``; also return n.

    Hash buckets are numbered in parallel and only their sizes are collected. The numbers depend
    only on the set of keys, so they are deterministic across task retries.
    """
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*key_columns), F.lit(NUMBERING_BUCKETS))
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    *offsets, total = accumulate(
        (bucket_sizes.get(b, 0) for b in range(NUMBERING_BUCKETS)), initial=0
    )
    offset = F.from_json(F.lit(str(offsets)), "ARRAY<BIGINT>")[F.col("_bucket")]
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*key_columns)
    )
    return bucketed.withColumn("number", offset + row_number - 1).drop("_bucket"), total
