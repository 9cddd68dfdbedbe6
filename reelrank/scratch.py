"""Reliable checkpoints for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Evaluates a DataFrame once and returns a DataFrame backed by the stored result.
MaterializeFn = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder of its own,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="reelrank-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, truncating its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``df`` and compute ``aggregates`` in one pass, returning ``(result, *values)``."""
    observation = Observation()
    metrics = (aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates))
    return materialize(df.observe(observation, *metrics)), *observation.get.values()


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and immediately delete its upstream shuffle files.

    Spark otherwise keeps them until driver garbage collection, so they would accumulate in a loop.
    """
    checkpointed = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


class Scratch:
    """A scope whose checkpoints are deleted by :meth:`clear` or on exiting a ``with`` block."""

    def __init__(self):
        self._saved: list[DataFrame] = []
        self._parts: list[Scratch] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.clear()

    def save(self, df: DataFrame) -> DataFrame:
        """Apply :func:`materialize_and_clean_shuffle`. The result is valid until :meth:`clear`."""
        self._saved.append(checkpointed := materialize_and_clean_shuffle(df))
        return checkpointed

    def part(self) -> "Scratch":
        """Create a child scope that is cleared with this one, but can also be cleared earlier."""
        self._parts.append(child := Scratch())
        return child

    def clear(self) -> None:
        """Delete all checkpoints created by :meth:`save` in this scope and its children."""
        for child in self._parts:
            child.clear()
        while self._saved:
            checkpointed = self._saved.pop()
            spark = checkpointed.sparkSession
            checkpoint_file = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile()
            path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_file.get())
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions in the block, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
