"""Partition layouts for stored tables.

A layout maps each partition column to the expression that computes its value. Partition values are
only folder labels: the original values stay in the data files. This keeps ``007`` from being read back
as the number 7, and keeps null, empty and blank identifiers distinct.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, substring, when

from barsmith.functions.times import utc_month

PartitionLayout = Mapping[str, Column]

# Matching strings are used as partition values unchanged. Others are encoded as "~" plus a digest.
_SAFE_PARTITION_VALUE_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}"
_DIGEST_LENGTH = 32
_NULL_PARTITION_VALUE = "~null"


def label_of(text: str | None) -> str:
    """Encode a string as a partition value that is safe on every file system."""
    if text is None:
        return _NULL_PARTITION_VALUE
    if re.fullmatch(_SAFE_PARTITION_VALUE_PATTERN, text):
        return text
    return "~" + hashlib.sha256(text.encode()).hexdigest()[:_DIGEST_LENGTH]


def label(value: Column) -> Column:
    """Return the column expression equivalent of :func:`label_of`."""
    text = value.cast("string")
    digest = concat(lit("~"), substring(sha2(text, 256), 1, _DIGEST_LENGTH))
    return (
        when(text.isNull(), _NULL_PARTITION_VALUE)
        .when(text.rlike(rf"\A{_SAFE_PARTITION_VALUE_PATTERN}\z"), text)
        .otherwise(digest)
    )


def partition_by_snapshot() -> PartitionLayout:
    """Partition by ``snapshot_id``."""
    return {"by_snapshot_id": label(col("snapshot_id"))}


def partition_by_version() -> PartitionLayout:
    """Partition by ``snapshot_id`` and ``feature_set_version``."""
    return {
        **partition_by_snapshot(),
        "by_feature_set_version": label(col("feature_set_version")),
    }


def partition_by_model() -> PartitionLayout:
    """Partition by ``model_id``."""
    return {"by_model_id": label(col("model_id"))}


def by_month() -> PartitionLayout:
    """Partition by the UTC month of ``event_ts``, using the first day of the month as the partition value."""
    return {
        "by_month": coalesce(
            utc_month(col("event_ts")).cast("string"), lit(_NULL_PARTITION_VALUE)
        )
    }


def static_partition(partition_value: str | int) -> PartitionLayout:
    """Put all rows in one partition named by the caller, such as a delivery or micro-batch ID."""
    return {"by_part": lit(label_of(str(partition_value)))}
