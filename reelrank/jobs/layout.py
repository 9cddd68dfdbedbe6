"""Partition the stored ratings by user and time, and read them with partition pruning."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.filters import rated_during
from reelrank.jobs.counts import verify_row_count
from reelrank.operators import rating_grid
from reelrank.schemas import RATINGS
from reelrank.sources.store import Snapshot, Transaction


def partition_ratings(
    transaction: Transaction, rows_per_cell: int = rating_grid.ROWS_PER_CELL
) -> None:
    """Rewrite all ratings in one shuffle, partitioned by user range and date range.

    The rows are unchanged, and the row count is verified after the write. Later loads are appended
    as usual and partitioned on the next run.
    """
    ratings = transaction.read(RATINGS)
    if n_rows := ratings.count():
        partitioned = rating_grid.with_cells(ratings, n_rows, rows_per_cell)
        verify_row_count(
            RATINGS,
            transaction.replace(RATINGS, partitioned, rating_grid.CELL_BOUND_COLUMNS),
            n_rows,
        )


def read_ratings(
    snapshot: Snapshot,
    user_ids: Sequence[int] | None = None,
    during: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Read the stored ratings, optionally filtered by user and by a half-open UTC time range.

    Partitions that cannot match are pruned, as are non-matching row groups in the remaining files.
    """
    partition_filter = row_filter = F.lit(True)
    if user_ids is not None:
        partition_filter &= rating_grid.user_cell_filter(user_ids)
        row_filter &= F.col("user_id").isin(list(user_ids))
    if during is not None:
        partition_filter &= rating_grid.time_cell_filter(*during)
        row_filter &= rated_during(*during)
    return snapshot.read_folders(RATINGS, partition_filter).filter(row_filter)
