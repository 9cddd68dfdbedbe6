"""Tests for store guarantees: atomic commits, upserts and no data loss on job failure."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators.keyed import select_newer_rows, patch_matching_rows
from reelrank.schemas import Table
from reelrank.sources.store import Store
from tests.support import collect_sorted_rows

LOG_TABLE = Table("log", "id BIGINT")
KEYED_TABLE = Table("keyed", "id BIGINT, title STRING, model STRING", ("id",))


@pytest.fixture
def stocked(spark, store):
    df = spark.createDataFrame([(1, "A", "m"), (2, "B", None)], KEYED_TABLE.schema)
    with store.transaction() as transaction:
        transaction.upsert(KEYED_TABLE, df)
    return store


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(KEYED_TABLE).dtypes == [
        ("id", "bigint"),
        ("title", "string"),
        ("model", "string"),
    ]
    assert store.read(KEYED_TABLE).count() == 0


def test_store_persists_table_definitions(spark, stocked):
    assert Store(spark, stocked.location).snapshot().tables == {"keyed": KEYED_TABLE}


def test_append_preserves_duplicates_and_existing_parts(spark, store):
    for _ in range(2):
        with store.transaction() as transaction:
            transaction.append(LOG_TABLE, spark.range(2))
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [(0,), (0,), (1,), (1,)]
    assert store.snapshot().parts(LOG_TABLE)[:1] == store.snapshot(1).parts(LOG_TABLE)


def test_upsert_replaces_entire_rows_and_is_idempotent(spark, stocked):
    for _ in range(2):
        with stocked.transaction() as transaction:
            transaction.upsert(
                KEYED_TABLE,
                spark.createDataFrame([(1, "A2"), (3, "C")], ["id", "title"]),
            )
        assert collect_sorted_rows(stocked.read(KEYED_TABLE)) == [
            (1, "A2", None),
            (2, "B", None),
            (3, "C", None),
        ]


def test_partial_update_sets_only_given_columns_and_ignores_unmatched_keys(
    spark, stocked
):
    updates_df = spark.createDataFrame(
        [(1, None), (2, "new"), (9, "new")], "id long, model string"
    )
    patched_df = patch_matching_rows(stocked.read(KEYED_TABLE), updates_df, ["id"])
    assert collect_sorted_rows(patched_df) == [(1, "A", None), (2, "B", "new")]


def test_compaction_after_appends_preserves_all_rows(spark, store, monkeypatch):
    monkeypatch.setattr("reelrank.sources.store.LOG_PARTS_PER_MERGE", 2)
    with store.transaction() as transaction:
        for _ in range(6):
            transaction.append(LOG_TABLE, spark.range(1))
    assert len(store.snapshot().parts(LOG_TABLE)) == 3
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [(0,)] * 6


def test_compaction_after_upserts_keeps_latest_rows(spark, stocked, monkeypatch):
    monkeypatch.setattr("reelrank.sources.store.KEYED_PARTS_PER_MERGE", 3)
    n_batches = 10
    for batch_id in range(n_batches):
        batch_df = spark.range(2 + batch_id, 4 + batch_id).withColumn(
            "title", F.lit(batch_id)
        )
        with stocked.transaction() as transaction:
            transaction.upsert(KEYED_TABLE, batch_df)
    expected = [(1, "A", "m")] + [
        (2 + n, str(min(n, n_batches - 1)), None) for n in range(n_batches + 1)
    ]
    assert len(stocked.snapshot().parts(KEYED_TABLE)) == 3
    assert (
        collect_sorted_rows(Store(spark, stocked.location).read(KEYED_TABLE))
        == expected
    )
    with stocked.transaction() as transaction:
        transaction.compact(KEYED_TABLE)
    assert len(stocked.snapshot().parts(KEYED_TABLE)) == 1
    assert collect_sorted_rows(stocked.read(KEYED_TABLE)) == expected


def test_commits_are_atomic_and_snapshots_are_isolated(spark, stocked):
    old_snapshot = stocked.snapshot()
    with stocked.transaction() as transaction:
        transaction.append(LOG_TABLE, spark.range(1))
        transaction.replace(KEYED_TABLE, spark.range(5))
        assert transaction.read(KEYED_TABLE).count() == 5
        assert (stocked.read(LOG_TABLE).count(), stocked.read(KEYED_TABLE).count()) == (
            0,
            2,
        )
    assert (stocked.read(LOG_TABLE).count(), stocked.read(KEYED_TABLE).count()) == (
        1,
        5,
    )
    assert (
        old_snapshot.read(LOG_TABLE).count(),
        old_snapshot.read(KEYED_TABLE).count(),
    ) == (0, 2)


def test_failed_write_rolls_back_transaction(spark, stocked):
    failing_df = spark.range(9).withColumn(
        "title", F.when(F.col("id") == 8, F.raise_error("broken"))
    )
    with pytest.raises(Exception, match="broken"), stocked.transaction() as transaction:
        transaction.append(LOG_TABLE, spark.range(1))
        transaction.upsert(KEYED_TABLE, failing_df)
    assert stocked.read(LOG_TABLE).count() == 0
    assert collect_sorted_rows(stocked.read(KEYED_TABLE)) == [
        (1, "A", "m"),
        (2, "B", None),
    ]


def test_concurrent_transactions_on_different_tables_both_commit(spark, store):
    with store.transaction() as slow_txn:
        slow_txn.append(LOG_TABLE, spark.range(5))
        slow_txn.marks["slow"] = 1
        with store.transaction() as fast_txn:
            fast_txn.upsert(KEYED_TABLE, spark.range(2))
            fast_txn.marks["fast"] = 2
    snapshot = store.snapshot()
    assert (snapshot.read(LOG_TABLE).count(), snapshot.read(KEYED_TABLE).count()) == (
        5,
        2,
    )
    assert (snapshot.marks, set(snapshot.tables)) == (
        {"slow": 1, "fast": 2},
        {"log", "keyed"},
    )


def test_write_mode_must_match_table_type(spark, store):
    with store.transaction() as transaction:
        with pytest.raises(ValueError, match="use upsert"):
            transaction.append(KEYED_TABLE, spark.range(1))
        with pytest.raises(ValueError, match="use append"):
            transaction.upsert(LOG_TABLE, spark.range(1))
    assert store.snapshot().number == 0


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
@pytest.mark.parametrize("write", ["upsert", "replace"])
def test_rejects_duplicate_or_null_keys(spark, stocked, ids, write):
    with stocked.transaction() as transaction, pytest.raises(
        ValueError, match="unique"
    ):
        getattr(transaction, write)(
            KEYED_TABLE, spark.createDataFrame([(i,) for i in ids], "id long")
        )
    assert stocked.snapshot().number == 1


def test_select_newer_rows_drops_stale_and_duplicate_versions(spark):
    stored_df = spark.createDataFrame(
        [(1, 5), (2, 5), (3, None)], "id long, version long"
    )
    incoming_rows = [(1, 4), (1, 5), (2, 6), (2, 7), (2, 7), (3, -1), (4, 0)]
    newer_df = select_newer_rows(
        spark.createDataFrame(incoming_rows, stored_df.schema),
        stored_df,
        ["id"],
        ["version"],
    )
    assert collect_sorted_rows(newer_df) == [(2, 7), (3, -1), (4, 0)]
