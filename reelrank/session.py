"""SparkSession setup tuned for these jobs. The library also works with any existing session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many short queries, so cache generated code and avoid debugging overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("reelrank").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks to use per stage, at least the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, 8 * spark.sparkContext.defaultParallelism)


@contextmanager
def limit_split_size(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit input splits to ``max_bytes`` for actions that run inside the block.

    The setting is session-wide, so it affects other threads until it is restored on exit. A value
    already within the limit is left as is, so overlapping blocks with the same limit restore it too.
    """
    previous = spark.conf.get(MAX_PARTITION_BYTES_SETTING, None)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if previous is not None and parse_bytes(previous) <= max_bytes:
        yield
        return
    spark.conf.set(MAX_PARTITION_BYTES_SETTING, max_bytes)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(MAX_PARTITION_BYTES_SETTING)
        else:
            spark.conf.set(MAX_PARTITION_BYTES_SETTING, previous)
