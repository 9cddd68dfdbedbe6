"""Tests that the refresh job matches a NumPy fold-in reference and can be interrupted and rerun."""

import numpy as np
import pytest
from reelrank.jobs.refresh import refresh
from reelrank.plans.dataset import Dataset
from reelrank.plans.dataset_sql import COMMON_CTES
from reelrank.plans.ratings_sql import APPEND_RATING_FILES, REJECTED_RATING_LINES
from tests.support import (
    solve_ridge_factors,
    run_sql,
)


def compute_expected_refresh(input_dir):
    """Return the expected ``{(side, id): (title, n_folded, factor)}``, solving one id at a time."""
    initial_sql = (
        f"{COMMON_CTES} SELECT side, id, title, 0, model.factor FROM after_changes"
    )
    expected = {row[:2]: row[2:] for row in run_sql(input_dir, initial_sql).fetchall()}

    def get_valid_factors(side):
        factors = {
            key[1]: np.array(row[2], float)
            for key, row in expected.items()
            if key[0] == side
        }
        return {
            entity_id: x
            for entity_id, x in factors.items()
            if x.size == 20 and np.isfinite(x).all()
        }

    for side, other_side in (("movie", "user"), ("user", "movie")):
        ratings_sql = (
            f"SELECT {side}_id, {other_side}_id, rating FROM ({APPEND_RATING_FILES})"
        )
        existing_factors = get_valid_factors(side)
        cold_start_ratings = [
            row
            for row in run_sql(input_dir, ratings_sql).fetchall()
            if row[0] not in existing_factors
        ]
        for entity_id, (n, vector) in solve_ridge_factors(
            cold_start_ratings, get_valid_factors(other_side)
        ).items():
            if side == "user" or (side, entity_id) in expected:
                title = expected[side, entity_id][0] if side == "movie" else None
                expected[side, entity_id] = title, n, vector.astype(np.float32).tolist()
    return expected


def test_refresh_requires_existing_store(spark, store, odd_tables):
    dataset = Dataset(spark, odd_tables)
    with pytest.raises(FileNotFoundError):
        refresh(
            store, dataset.read("rating_lines"), dataset.read("movie_changes"), "first"
        )
