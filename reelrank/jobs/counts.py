"""Row count reconciliation, used to validate a load before it is committed."""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.schemas import RATINGS, REJECTED_RATINGS, Table
from reelrank.sources.store import Snapshot


class CountMismatchError(RuntimeError):
    """Raised when the row count read back after a write differs from the expected count."""


class LoadCounts(NamedTuple):
    """Counts of rows a load read (``input_rows``) and passed to the writer (``source_rows``)."""

    input_rows: int = 0
    source_rows: int = 0


def verify_row_count(table: Table, written_df: DataFrame, expected: int) -> None:
    """Raise ``CountMismatchError`` unless a newly written part has ``expected`` rows."""
    actual = written_df.count()
    if actual != expected:
        raise CountMismatchError(
            f"{table.name}: wrote {expected} rows but read back {actual}"
        )


def reconcile_counts(
    snapshot: Snapshot, load_counts: Mapping[Table, LoadCounts]
) -> DataFrame:
    """Compare the counts from a store's initial loads with each table's current row count."""
    rows = [
        {
            "table_name": table.name,
            **counts._asdict(),
            "stored_rows": snapshot.read(table).count(),
        }
        for table, counts in load_counts.items()
    ]
    report = snapshot.spark.createDataFrame(pa.Table.from_pylist(rows))
    return report.withColumn("ok", F.col("stored_rows") == F.col("source_rows"))


def build_file_report(snapshot: Snapshot, lines: DataFrame) -> DataFrame:
    """Report total, stored and quarantined line counts and the stored rating sum per input file."""
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("n_lines"))
    stored = snapshot.read(RATINGS).groupBy("file_name")
    rejected = snapshot.read(REJECTED_RATINGS).groupBy("file_name")
    totals = stored.agg(
        F.count("*").alias("n_stored"), F.sum("rating").alias("rating_sum")
    )
    return (
        line_counts.join(totals, "file_name", "left")
        .join(rejected.agg(F.count("*").alias("n_quarantined")), "file_name", "left")
        .select("file_name", "n_lines", "n_stored", "n_quarantined", "rating_sum")
        .fillna(0)
    )
