"""A Parquet table store with atomic multi-table transactions.

Every write goes to a new subdirectory, called a *part*. A commit file lists each table's parts,
and readers see only those in the latest commit. A failed job therefore leaves the store unchanged,
and user and movie vectors can be swapped atomically. Files are never overwritten or deleted.

Keyed tables are merge-on-read: later parts override earlier ones, so write cost scales with the
size of the change rather than the table. Writers use optimistic concurrency control: a transaction
must be retried only if another writer has since changed a table that it read or wrote.
"""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import astuple
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.keyed import latest_per_key, upsert_rows, require_unique_keys
from reelrank.operators.sorting import sort_partitions
from reelrank.schemas import Table, conform_to_schema, create_empty_df
from reelrank.session import limit_split_size
from reelrank.sources.commits import CommitLog, ConcurrentWriteError

# To limit part growth in long-running streams, this many recent parts of one generation are
# compacted into one part of the next. The first part, usually the bulk load, is excluded.
KEYED_PARTS_PER_MERGE = 6
LOG_PARTS_PER_MERGE = 100

# Input bytes sorted per load task. In memory, rows take about five times their CSV size.
SORTED_SPLIT_BYTES = 32 * 2**20

# Name suffix for parts created by a multi-table write.
SHARED_SUFFIX = "-shared"

# Name suffix for parts that contain partition directories.
PARTITIONED_SUFFIX = "-partitioned"


class Snapshot:
    """A view of all ``tables`` and job progress markers (``marks``) as of one commit."""

    def __init__(self, store: "Store", commit_number: int, manifest: dict):
        self.spark = store.spark
        self.number = commit_number
        self.marks: dict[str, int] = dict(manifest.get("marks", {}))
        self.tables = {
            name: Table(name, schema, *map(tuple, layout))
            for name, schema, *layout in manifest.get("tables", [])
        }
        self._parts: dict[str, list[str]] = dict(manifest.get("parts", {}))
        self._location = store.location

    def parts(self, table: Table) -> list[str]:
        """Return the table's parts, oldest first. The list changes whenever the table does."""
        return self._parts.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. The result is empty if it was never written."""
        return self._read_parts(table, self.parts(table))

    def read_folders(self, table: Table, folders: Column) -> DataFrame:
        """Read an unkeyed table, pruning any partition directories with the predicate ``folders``."""
        partitioned_parts = [
            part for part in self.parts(table) if part.endswith(PARTITIONED_SUFFIX)
        ]
        df = self._read_parts(
            table, [p for p in self.parts(table) if p not in partitioned_parts]
        )
        for part in partitioned_parts:
            part_df = self.spark.read.schema(table.schema).parquet(
                self._path(table, part)
            )
            df = df.union(part_df.filter(folders).select(df.columns))
        return df

    def read_latest_part(self, table: Table) -> DataFrame:
        """Read the rows from the table's most recent write."""
        return self._read_parts(table, self.parts(table)[-1:])

    def _read_parts(self, table: Table, parts: list[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table.schema)
        if not table.key or len(parts) == 1:
            paths = [self._path(table, part) for part in parts]
            return self.spark.read.schema(table.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        base, *deltas = (self._read_parts(table, [part]) for part in parts)
        changes = deltas[0]
        if len(deltas) > 1:
            indexed_deltas = [
                df.withColumn("_part", F.lit(i)) for i, df in enumerate(deltas)
            ]
            changes = latest_per_key(
                reduce(DataFrame.union, indexed_deltas), table.key, ["_part"]
            )
        return upsert_rows(base, changes.drop("_part"), table.key)

    def _path(self, table: Table, part: str) -> str:
        if part.endswith(SHARED_SUFFIX):
            return f"{self._location}/shared/{part}/table={table.name}"
        return f"{self._location}/{table.name}/{part}"


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which become visible to others on commit.

    Single-table writes return the new rows as read back from disk. If the rows contain a null or
    duplicate key, the write raises ``ValueError`` and leaves the table unchanged.
    """

    def __init__(self, store: "Store", commit_number: int, manifest: dict):
        super().__init__(store, commit_number, manifest)
        self._used: set[Table] = set()

    def parts(self, table: Table) -> list[str]:
        """Return the table's parts and track the table for conflict detection."""
        self._used.add(table)
        return super().parts(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table."""
        if table.key:
            raise ValueError(f"{table.name} has a key; use upsert")
        self._merge_recent(table, LOG_PARTS_PER_MERGE)
        return self._write(table, df, after=self.parts(table))

    def append_to_each(
        self,
        tables: Sequence[Table],
        df: DataFrame,
        table_name_col: Column,
        file_names: Collection[str] = (),
    ) -> list[int]:
        """Append each row to the table named by ``table_name_col`` and return per-table row counts.

        Runs in one pass. ``file_name`` values listed in ``file_names`` take no space during the sort.
        """
        part = f"0-{uuid.uuid4().hex}{SHARED_SUFFIX}"
        observation = Observation()
        count_exprs = (
            F.count_if(F.col("table") == table.name).alias(table.name)
            for table in tables
        )
        observed_df = df.withColumn("table", table_name_col).observe(
            observation, *count_exprs
        )
        sort_keys = [F.col("table"), *map(F.expr, tables[0].order)]
        sorted_df = sort_partitions(observed_df, sort_keys, "file_name", file_names)
        with limit_split_size(df.sparkSession, SORTED_SPLIT_BYTES):
            sorted_df.write.partitionBy("table").parquet(
                f"{self._location}/shared/{part}"
            )
        row_counts = [observation.get.get(table.name, 0) for table in tables]
        for table in compress(tables, row_counts):
            self._merge_recent(table, LOG_PARTS_PER_MERGE)
            self.tables[table.name], self._parts[table.name] = table, [
                *self.parts(table),
                part,
            ]
        return row_counts

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert rows with new keys and fully replace rows with existing keys."""
        if not table.key:
            raise ValueError(f"{table.name} has no key; use append")
        self._merge_recent(table, KEYED_PARTS_PER_MERGE)
        return self._write(table, df, after=self.parts(table))

    def replace(
        self, table: Table, df: DataFrame, folders: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``, partitioned by its extra BIGINT columns ``folders``."""
        self._used.add(table)
        return self._write(table, df, after=[], folders=folders)

    def compact(self, table: Table) -> None:
        """Rewrite the table as one part for plain scans, range-partitioned by any sort order."""
        if table.order:
            self.replace(
                table, self.read(table).repartitionByRange(*map(F.expr, table.order))
            )
        elif len(self.parts(table)) > 1:
            self.replace(table, self.read(table))

    def content(self, base: Snapshot, latest: Snapshot) -> dict | None:
        """Build a commit manifest that applies the changes since ``base``, if any, to ``latest``."""
        changed_tables = {
            t.name: t
            for t in self.tables.values()
            if self._parts[t.name] != base.parts(t)
        }
        changed_marks = dict(self.marks.items() - base.marks.items())
        if not changed_tables and not changed_marks:
            return None
        conflicts = [
            table.name
            for table in self._used
            if base.parts(table) != latest.parts(table)
        ]
        conflicts += [
            name
            for name in changed_marks
            if base.marks.get(name) != latest.marks.get(name)
        ]
        if conflicts:
            raise ConcurrentWriteError(
                f"another job has changed {', '.join(sorted(conflicts))}"
            )
        return {
            "tables": [
                astuple(table) for table in (latest.tables | changed_tables).values()
            ],
            "parts": latest._parts
            | {name: self._parts[name] for name in changed_tables},
            "marks": latest.marks | changed_marks,
        }

    def _merge_recent(self, table: Table, parts_per_merge: int) -> None:
        while len(parts := self.parts(table)) > parts_per_merge:
            first_gen, last_gen = (
                int(parts[i].partition("-")[0]) for i in (-parts_per_merge, -1)
            )
            if first_gen != last_gen:
                break
            self._write(
                table,
                self._read_parts(table, parts[-parts_per_merge:]),
                parts[:-parts_per_merge],
                last_gen + 1,
            )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        after: list[str],
        generation: int = 0,
        folders: Sequence[str] = (),
    ) -> DataFrame:
        part = f"{generation}-{uuid.uuid4().hex}{PARTITIONED_SUFFIX if folders else ''}"
        df = conform_to_schema(
            df, ", ".join([table.schema, *(f"{name} BIGINT" for name in folders)])
        )
        if folders:
            # Rebalance so each output partition is written by one task, or by several if skewed.
            df = df.hint("rebalance", *folders)
        if sort_keys := [*folders, *table.order]:
            df = df.sortWithinPartitions(*map(F.expr, sort_keys))
        df.write.parquet(self._path(table, part), partitionBy=list(folders) or None)
        written_df = self._read_parts(table, [part])
        if table.key:
            require_unique_keys(written_df, *table.key)
        self.tables[table.name], self._parts[table.name] = table, [*after, part]
        return written_df


class Store:
    """A transactional table store at ``location``. The first commit creates the directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.commits = CommitLog(spark, f"{self.location}/_commits")

    def snapshot(self, commit_number: int | None = None) -> Snapshot:
        """Return a snapshot of the given commit (default: latest), isolated from later commits."""
        return Snapshot(self, *self._commit(commit_number))

    def published(self) -> Snapshot:
        """Return the latest snapshot. Raise if there are no commits, to catch a wrong location."""
        snapshot = self.snapshot()
        if not snapshot.number:
            raise FileNotFoundError(f"there is no store at {self.location}")
        return snapshot

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use :meth:`snapshot` for consistent multi-table reads."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes atomically on exit, or discard them if it raises."""
        commit = self._commit(None)
        base = Snapshot(self, *commit)
        transaction = Transaction(self, *commit)
        yield transaction
        while manifest := transaction.content(base, latest := self.snapshot()):
            with suppress(ConcurrentWriteError):
                return self.commits.write(latest.number + 1, manifest)

    def _commit(self, commit_number: int | None) -> tuple[int, dict]:
        commit_number = (
            self.commits.latest() if commit_number is None else commit_number
        )
        return commit_number, self.commits.read(commit_number) if commit_number else {}
