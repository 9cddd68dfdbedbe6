"""Reduced size limits that make small inputs exercise the large-scale code paths."""

import pytest
from reelrank.operators.vector_search import index, matching

SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}
