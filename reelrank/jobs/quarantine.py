"""Quarantine invalid input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.schemas import Table, conform_to_schema
from reelrank.sources.store import Transaction


def quarantine_rows(
    transaction: Transaction,
    table: Table,
    rejected: DataFrame,
    delivery: str | None = None,
) -> None:
    """Append all rejected rows to ``table``, including duplicates of earlier rows.

    Passing ``delivery`` makes a merge idempotent: rows already recorded under that name are
    skipped. Streams can omit it, since they never apply a batch twice.
    """
    df = conform_to_schema(
        rejected.withColumn("delivery", F.lit(delivery)), table.schema
    )
    if delivery is not None:
        df = df.exceptAll(transaction.read(table).filter(F.col("delivery") == delivery))
    transaction.append(table, df)
