"""Tests that larger rating batches use more sort tasks rather than more memory per task."""

from contextlib import suppress
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from reelrank.jobs.counts import reconcile_counts
from reelrank.jobs.ratings import append_ratings, load_rating_csv, load_rating_files
from reelrank.operators.rating_lines import HEADER, validate_lines
from reelrank.schemas import RATING_LINE_SCHEMA, RATINGS, REJECTED_RATINGS
from reelrank.session import MAX_PARTITION_BYTES_SETTING, limit_split_size
from tests.support import SimulatedJobFailure, collect_sorted_rows

LINE_TEMPLATE = "{:05},7,3.5,1500000000\n"
LINES_PER_SPLIT = 1_000


@pytest.fixture
def small_splits(monkeypatch):
    n_bytes = LINES_PER_SPLIT * len(LINE_TEMPLATE.format(0))
    monkeypatch.setattr("reelrank.sources.store.SORTED_SPLIT_BYTES", n_bytes)


def write_rating_file(output_dir, user_ids):
    """Write a CSV file with one synthetic rating per user and return its path."""
    path = output_dir / "ratings.csv"
    path.write_text(f"{HEADER}\n" + "".join(map(LINE_TEMPLATE.format, user_ids)))
    return str(path)


def get_users_by_file(store):
    """Return each data file's user ids in stored order. Each file is one task's sorted output."""
    paths = (urlparse(uri).path for uri in store.read(RATINGS).inputFiles())
    return [pq.ParquetFile(path).read()["user_id"].to_pylist() for path in paths]


@pytest.mark.parametrize("load", [load_rating_csv, load_rating_files])
@pytest.mark.parametrize("n_rows", [2_000, 20_000])
def test_each_task_sorts_one_split_regardless_of_batch_size(
    store, tmp_path, small_splits, load, n_rows
):
    load(store, write_rating_file(tmp_path, reversed(range(n_rows))))
    users_by_file = get_users_by_file(store)
    assert max(map(len, users_by_file)) <= LINES_PER_SPLIT
    assert all(user_ids == sorted(user_ids) for user_ids in users_by_file)
    stored_df = store.read(RATINGS).select("user_id", "movie_id", "rating")
    assert collect_sorted_rows(stored_df) == [
        (user_id, 7, 3.5) for user_id in range(n_rows)
    ]


@pytest.mark.parametrize("given, used", [(None, "4096"), ("1g", "4096"), ("2k", "2k")])
def test_split_size_is_never_increased_and_is_restored_after_failure(
    spark, given, used
):
    if given:
        spark.conf.set(MAX_PARTITION_BYTES_SETTING, given)
    try:
        with suppress(SimulatedJobFailure), limit_split_size(spark, 4096):
            effective_size = spark.conf.get(MAX_PARTITION_BYTES_SETTING)
            raise SimulatedJobFailure
        assert (effective_size, spark.conf.get(MAX_PARTITION_BYTES_SETTING, None)) == (
            used,
            given,
        )
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_SETTING)


def test_row_counts_reconcile_across_splits(store, tmp_path, small_splits):
    # Synthetic test data: every tenth user id is deliberately malformed.
    user_ids = [user_id if user_id % 10 else "?????" for user_id in range(20_000)]
    counts = load_rating_csv(store, write_rating_file(tmp_path, user_ids))
    report_df = reconcile_counts(store.snapshot(), {RATINGS: counts})
    assert collect_sorted_rows(report_df) == [("ratings", 20_000, 18_000, 18_000, True)]
    assert store.read(REJECTED_RATINGS).count() == 2_000
    assert max(map(len, get_users_by_file(store))) <= LINES_PER_SPLIT


def measure_sort_memory(df):
    """Execute ``df`` and return the peak memory of its final sort, in bytes."""
    node = df._jdf.queryExecution().executedPlan()
    node.execute().count()
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan().plan()
    while node.nodeName() != "Sort":
        node = node.children().head()
    return node.metrics().apply("peakMemory").value()


@pytest.mark.parametrize("load", [load_rating_csv, load_rating_files])
def test_sort_memory_is_independent_of_path_length(store, tmp_path, monkeypatch, load):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    long_path = tmp_path.joinpath(*["d" * 200] * 4)
    long_path.mkdir(parents=True)
    peak_bytes = []
    for input_dir in (tmp_path, long_path):
        assert load(store, write_rating_file(input_dir, range(90_000))) == (
            90_000,
            90_000,
        )
        peak_bytes.append(measure_sort_memory(written_dfs[-1]))
    assert 0 < peak_bytes[0] == peak_bytes[1]


@pytest.mark.parametrize("load", [load_rating_csv, load_rating_files])
def test_stored_and_quarantined_rows_record_source_file(store, tmp_path, load):
    paths = []
    for user_id, dir_name in enumerate(
        ["plain", "a b", "50%", "été", "[x]", 'say "hi"']
    ):
        (input_dir := tmp_path / "in" / dir_name).mkdir(parents=True)
        # Synthetic test data: the second user id is deliberately malformed.
        paths.append(write_rating_file(input_dir, [user_id, f"?{user_id}"]))
    assert load(store, f"{tmp_path}/in/*") == (12, 6)
    for table, sort_col in ((RATINGS, "user_id"), (REJECTED_RATINGS, "line_text")):
        rows = store.read(table).orderBy(sort_col).collect()
        assert [unquote(urlparse(row.file_name).path) for row in rows] == paths


@pytest.mark.parametrize("files", [[], ["b"], ["b", "", "b", "absent", 'é"\n']])
def test_file_list_does_not_affect_stored_rows(spark, store, files):
    file_names = ["b", None, "", "a", 'é"\n', "b"]
    lines = [
        (n, name, LINE_TEMPLATE.format(n).strip()) for n, name in enumerate(file_names)
    ]
    with store.transaction() as transaction:
        append_ratings(
            transaction,
            validate_lines(spark.createDataFrame(lines, RATING_LINE_SCHEMA)),
            files,
        )
    assert collect_sorted_rows(
        store.read(RATINGS).select("user_id", "file_name")
    ) == list(enumerate(file_names))
