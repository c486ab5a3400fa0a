"""Deterministic, size-limited sampling of labelled rows for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, greatest, lit, xxhash64

from barsmith.operators.keys import latest_per_key

SAMPLE_HASH = "draw"


def bounded_sample(
    df: DataFrame, limit: int, group_size: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``limit`` distinct rows from each ``by`` group, where ``group_size`` is the group's row count.

    Adds a row hash column, :data:`SAMPLE_HASH`, and keeps the rows with the largest hashes. The sample is therefore
    independent of partitioning and retries, and rows whose hash is too low are filtered out before any shuffle.
    """
    fraction = (1.25 * limit + 100) / greatest(group_size, lit(1))
    hashed_df = df.withColumn(SAMPLE_HASH, xxhash64(*df.columns))
    candidates = hashed_df.filter(
        col(SAMPLE_HASH) >= (0.5 - fraction) * 2.0**64
    ).dropDuplicates([SAMPLE_HASH])
    return (
        latest_per_key(candidates, by, [SAMPLE_HASH], limit)
        if by
        else candidates.orderBy(desc(SAMPLE_HASH)).limit(limit)
    )
