"""Streaming results match the batch queries, even after a failure between write and commit."""

import pytest

from reelrank import schemas
from reelrank.operators.ratings import get_top_rated
from reelrank.plans import catalog
from reelrank.plans.dataset import Dataset
from reelrank.plans.dataset_sql import COMMON_CTES
from reelrank.sources.tables import read_table_stream
from reelrank.streaming import loading, users
from tests.support import (
    assert_matches_sql,
)

EXPORTED_BUT_NOT_STORED = f"""{COMMON_CTES}
SELECT id AS movie_id, export_id FROM imported ANTI JOIN after_changes USING (side, id)
WHERE side = 'movie'"""


@pytest.fixture
def data(spark, odd_tables):
    return Dataset(spark, odd_tables)


def test_three_streams_write_to_one_store_concurrently(spark, data, tmp_path):
    store = data.store_in_service()
    jobs = {
        "rating_lines": loading.start_rating_ingestion,
        "movie_changes": loading.start_movie_change_ingestion,
        "factor_exports": loading.start_factor_export_ingestion,
    }
    for name in jobs:
        data.read(name).repartition(2).write.parquet(f"{tmp_path}/{name}")
    inputs = {
        name: read_table_stream(spark, name, f"{tmp_path}/{name}", 1) for name in jobs
    }
    for query in [start_job(inputs[name], store) for name, start_job in jobs.items()]:
        query.awaitTermination()
    assert store.snapshot().number == 7
    for table, sequence_col, source in [
        (schemas.RATINGS, "line_id", "good_lines"),
        (schemas.MOVIES, "change_id", "latest_changes"),
        (schemas.USERS, "export_id", "imported WHERE side = 'user'"),
    ]:
        expected_sql = f"{COMMON_CTES} SELECT {sequence_col} FROM {source}"
        assert_matches_sql(
            store.read(table).select(sequence_col).dropna(), data.folder, expected_sql
        )
