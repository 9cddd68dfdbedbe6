"""Helpers for comparing results against DuckDB and NumPy, and for simulating job failures."""

import math
from collections import defaultdict
from unittest import mock

import duckdb
import numpy as np
from reelrank.sources.tables import INPUT_SCHEMAS

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class SimulatedJobFailure(Exception):
    """Raised by tests to simulate a job failure."""


def simulate_executor_loss(spark):
    """Return a context manager that drops all shuffle output and cached blocks after each checkpoint."""
    df_class = type(spark.range(0))
    spark_env = spark._jsc.sc().env()
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_drop_executor_state(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    return mock.patch.object(df_class, "checkpoint", checkpoint_and_drop_executor_state)


def run_sql(input_dir, query):
    """Return a DuckDB relation for ``query`` over the tables in ``input_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    return connection.sql(query)


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df, input_dir, query):
    """Assert that column names, types and rows match the DuckDB result for ``query``."""
    expected = run_sql(input_dir, query)
    assert actual_df.dtypes == list(
        zip(expected.columns, map(_to_spark_type, map(str, expected.types)))
    )
    assert_same_rows(actual_df.collect(), expected.fetchall())


def solve_ridge_factors(ratings, fixed_factors, reg_param=0.01):
    """Fit a ridge regression per id on (id, other_id, rating) triples; return ``{id: (n, vector)}``."""
    observations = defaultdict(list)
    for entity_id, other_id, rating in ratings:
        if other_id in fixed_factors:
            observations[entity_id].append((fixed_factors[other_id], rating))
    fitted_factors = {}
    for entity_id, pairs in observations.items():
        y, r = (np.array(column, dtype=float) for column in zip(*pairs))
        ridge = reg_param * len(r) * np.eye(y.shape[1])
        fitted_factors[entity_id] = len(r), np.linalg.solve(y.T @ y + ridge, y.T @ r)
    return fitted_factors


def assert_factors_match(rows, expected, tolerance=1e-8):
    """Assert that (id, n, vector) rows match the output of :func:`solve_ridge_factors`."""
    assert sorted(row[0] for row in rows) == sorted(expected)
    for entity_id, n, vector in rows:
        assert n == expected[entity_id][0]
        np.testing.assert_allclose(vector, expected[entity_id][1], atol=tolerance)


def _to_spark_type(name):
    if name.endswith("[]"):
        return f"array<{_to_spark_type(name[:-2])}>"
    return DUCKDB_TYPES.get(name, name.lower())


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (0,) if value is None else (2, value)


def _approx_equal(a, b):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_approx_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
