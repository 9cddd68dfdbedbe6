"""Tests that partitioning preserves all ratings and enables file pruning by user or time range."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest

from reelrank.jobs.layout import partition_ratings, read_ratings
from reelrank.operators.rating_grid import GREATEST, SMALLEST, with_cells
from reelrank.plans.ratings import organize_stored_ratings
from reelrank.plans.ratings_sql import APPEND_RATING_FILES
from reelrank.schemas import RATING_SCHEMA, RATINGS
from tests.support import assert_matches_sql, collect_sorted_rows

GUEST, START = 50, datetime(2016, 1, 1)
JANUARY = (START, datetime(2016, 2, 1))
EXTREMES = [
    (SMALLEST, 1, 1.0, datetime(1970, 1, 1)),
    (GREATEST, 1, 1.0, datetime(9999, 12, 30)),
]
RATING_ROWS = EXTREMES + [
    (GUEST if n % 2 else n % 101, n, 3.0, START + timedelta(days=n % 367))
    for n in range(2_000)
]


@pytest.fixture
def logged(spark, store):
    with store.transaction() as transaction:
        transaction.append(RATINGS, spark.createDataFrame(RATING_ROWS, RATING_SCHEMA))
    return store


def run_organize_ratings(store):
    with store.transaction() as transaction:
        partition_ratings(transaction, rows_per_cell=40)


def collect_events(ratings_df):
    return collect_sorted_rows(ratings_df.drop("file_name", "line_id"))


def count_scanned_files(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().last()
    return scan.metrics().apply("numFiles").value()


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_partitioning_preserves_all_ratings(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected_sql = f"SELECT * EXCLUDE (file_name) FROM ({APPEND_RATING_FILES})"
    assert_matches_sql(
        organize_stored_ratings(spark, input_dir).drop("data_file"),
        input_dir,
        expected_sql,
    )


@pytest.mark.parametrize("tables", ["small_tables", "sample_tables"])
def test_files_for_user_or_month_hold_at_most_a_third_of_rows_on_average(
    spark, request, tables
):
    rows = organize_stored_ratings(spark, request.getfixturevalue(tables)).collect()
    rows_per_file = Counter(row.data_file for row in rows)
    assert mean(rows_per_file.values()) >= 50
    for key_fn in (
        lambda row: row.user_id,
        lambda row: row.rated_time.strftime("%Y-%m"),
    ):
        files_by_key = defaultdict(set)
        for row in rows:
            files_by_key[key_fn(row)].add(row.data_file)
        assert (
            mean(sum(map(rows_per_file.get, files)) for files in files_by_key.values())
            <= len(rows) / 3
        )


def test_filtered_reads_prune_most_files(logged):
    run_organize_ratings(logged)
    snapshot = logged.snapshot()
    total_files = count_scanned_files(read_ratings(snapshot))
    assert 0 < count_scanned_files(read_ratings(snapshot, [12])) <= total_files / 3
    assert (
        0
        < count_scanned_files(read_ratings(snapshot, during=JANUARY))
        <= total_files / 3
    )


def test_reads_are_complete_after_appending_to_partitioned_table(spark, logged):
    late_rows = [(12, 7, 5.0, START), (500, 7, 5.0, JANUARY[1])]
    run_organize_ratings(logged)
    with logged.transaction() as transaction:
        transaction.append(RATINGS, spark.createDataFrame(late_rows, RATING_SCHEMA))
    snapshot = logged.snapshot()
    all_rows = sorted(RATING_ROWS + late_rows)
    assert collect_events(snapshot.read(RATINGS)) == all_rows
    for user_ids in ([], [12], [GUEST], [SMALLEST, GREATEST, 500], range(101)):
        assert collect_events(read_ratings(snapshot, user_ids)) == [
            row for row in all_rows if row[0] in user_ids
        ]
    for start, end in (
        JANUARY,
        (START, START),
        (datetime(1, 1, 1), datetime(9999, 12, 31)),
    ):
        expected = [row for row in all_rows if start <= row[3] < end]
        assert collect_events(read_ratings(snapshot, during=(start, end))) == expected
    run_organize_ratings(logged)
    assert collect_events(logged.read(RATINGS)) == all_rows


def test_hot_user_gets_dedicated_partitions(spark):
    cells_df = with_cells(
        spark.createDataFrame(RATING_ROWS, RATING_SCHEMA), len(RATING_ROWS)
    )
    user_ranges_df = (
        cells_df.filter(f"user_id = {GUEST}")
        .select("first_user", "last_user")
        .distinct()
    )
    assert collect_sorted_rows(user_ranges_df) == [(GUEST, GUEST)]
