"""Partition stored ratings on a grid of user ranges by day ranges, with one directory per cell.

Sorting by user spreads each month over all files, and sorting by time does the same to each user.
In an n-by-n grid, reading either scans about 1/n of the rows. A cell's directory names encode its
inclusive bounds, so Spark can prune partitions without opening a file.
"""

import math
from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.times import timestamp_literal

CELL_BOUND_COLUMNS = ("first_user", "last_user", "first_day", "last_day")
ROWS_PER_CELL = 10_000_000
MIN_RANGES = 5
SMALLEST, GREATEST = -(2**63), 2**63 - 1


def with_cells(
    ratings: DataFrame, n_rows: int, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Add :data:`CELL_BOUND_COLUMNS` to each rating. User ids and timestamps must not be null.

    Both axes are split at quantiles, into as many ranges as the square root of the cells needed.
    A user or day large enough to fill a range, such as a guest account, gets a dedicated one.
    """
    n_ranges = max(MIN_RANGES, math.ceil(math.sqrt(n_rows / rows_per_cell)))
    probabilities = [n / n_ranges for n in range(n_ranges)]
    axes = {"user": F.col("user_id"), "day": _epoch_day(F.col("rated_time"))}
    quantiles = ratings.agg(
        *(F.percentile_approx(value, probabilities) for value in axes.values())
    )
    bounds = {}
    for (axis, value), split_points in zip(axes.items(), quantiles.first()):
        upper_bounds = _range_upper_bounds(split_points or [])
        lower_bounds = [SMALLEST, *(upper + 1 for upper in upper_bounds[:-1])]
        range_index = _bisect(value, upper_bounds, 0, len(upper_bounds) - 1)
        for prefix, values in (("first", lower_bounds), ("last", upper_bounds)):
            bounds[f"{prefix}_{axis}"] = F.lit(values).cast("array<bigint>")[
                range_index
            ]
    return ratings.withColumns(bounds)


def user_cell_filter(user_ids: Sequence[int]) -> Column:
    """Build a partition filter for the cells that may contain ratings by ``user_ids``."""
    user_id_array = F.lit(list(user_ids)).cast("array<bigint>")
    return F.exists(
        user_id_array,
        lambda user_id: user_id.between(F.col("first_user"), F.col("last_user")),
    )


def time_cell_filter(start: datetime, end: datetime) -> Column:
    """Build a partition filter for the cells that may contain ratings from ``start`` to ``end``."""
    start_day, end_day = (
        _epoch_day(timestamp_literal(timestamp)) for timestamp in (start, end)
    )
    return (F.col("last_day") >= start_day) & (F.col("first_day") <= end_day)


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


def _range_upper_bounds(quantiles: list[int]) -> list[int]:
    """Return each range's inclusive upper bound, skipping the first quantile (the minimum)."""
    hot_values = (value for value, count in Counter(quantiles).items() if count > 1)
    return sorted(
        {*quantiles[1:], *(max(value - 1, SMALLEST) for value in hot_values), GREATEST}
    )


def _bisect(value: Column, upper_bounds: list[int], low: int, high: int) -> Column:
    """Binary search ``low`` to ``high`` for the first index whose bound is at least ``value``."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    left = _bisect(value, upper_bounds, low, middle)
    right = _bisect(value, upper_bounds, middle + 1, high)
    return F.when(value <= upper_bounds[middle], left).otherwise(right)
