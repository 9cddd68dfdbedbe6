"""Tests that hot keys are distributed across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from reelrank.operators.ranking import number_rows, top_k_per_group
from reelrank.operators.skew import HotKeys
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 900 rows, a third with key 1 and another third with a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END")
    return spark.range(0, 900, 1, 12).withColumn("key", key)


def test_small_tables_have_no_hot_keys(skewed):
    assert not HotKeys.of(skewed, "key")


@pytest.mark.parametrize("k", [2, 1200, "column"])
def test_top_k_per_group(spark, k):
    df = spark.range(0, 4000, 1, 5).withColumn("group", (F.col("id") > 2).cast("int"))
    expected_sizes = {0: 1, 1: 3} if k == "column" else {0: min(k, 3), 1: k}
    top_k_df = top_k_per_group(
        df, ["group"], [F.desc("id")], F.col("group") * 2 + 1 if k == "column" else k
    )
    max_ids = {0: 2, 1: 3999}
    assert collect_sorted_rows(top_k_df) == sorted(
        (max_ids[g] - n, g, n + 1) for g in max_ids for n in range(expected_sizes[g])
    )


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    ids_df = spark.range(2**40, 2**40 + 3000)
    numbered_df, n_rows = number_rows(ids_df, "id")
    assert (
        sorted(row.number for row in numbered_df.collect()) == list(range(n_rows))
        and n_rows == 3000
    )
    assert collect_sorted_rows(
        number_rows(ids_df.repartition(7), "id")[0]
    ) == collect_sorted_rows(numbered_df)
