"""Tuning settings read from the Spark session. They affect how work is distributed, never the results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_SLICE_ROWS = "spark.barsmith.minSliceRows"
MAX_BROADCAST_ROWS = "spark.barsmith.maxBroadcastRows"
MAX_PARTITION_ROWS = "spark.barsmith.maxPartitionRows"
MAX_TASK_ROWS = "spark.barsmith.maxTaskRows"


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum rows per slice when splitting a long series or a skewed join key."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "4096"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "200000"))


def get_max_partition_rows(spark: SparkSession) -> int:
    """Return the maximum average rows per partition of an upserted table, which limits a late row's rewrite cost."""
    return int(spark.conf.get(MAX_PARTITION_ROWS, "8000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which determines the expected rows per task."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def tasks_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily size shuffle partitions by row count if ``n_rows`` requires more than one task per core.

    Spark sizes them by compressed bytes, a poor estimate of memory use for tasks that sort several times.
    """
    n_tasks = math.ceil(n_rows / int(spark.conf.get(MAX_TASK_ROWS, "750000")))
    overrides = {
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = (
        {key: spark.conf.get(key) for key in overrides}
        if n_tasks > spark.sparkContext.defaultParallelism
        else {}
    )
    for key in previous:
        spark.conf.set(key, overrides[key])
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
