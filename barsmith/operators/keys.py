"""Deduplication by key and duplicate key detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

from barsmith.functions.scalar import all_of, column

_RANK = "_rank"


@dataclass(frozen=True)
class VersionedRows:
    """Rows that may have several versions per key, of which only the latest applies.

    Deferring deduplication lets a downstream window do it within the shuffle it already needs.
    """

    rows: DataFrame
    key: Sequence[str]
    precedence: Sequence[str]

    def latest(self) -> DataFrame:
        """Return the latest row for each key, as ordered by ``precedence``."""
        return latest_per_key(self.rows, self.key, self.precedence)


KeyedRows = DataFrame | VersionedRows
"""A DataFrame with one row per key, or versioned rows that still need deduplicating."""


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], precedence: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the latest ``count`` rows for each key, as ordered by ``precedence``."""
    return _top_n_per_key(df, key_cols, [desc(name) for name in precedence], count)


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, as ordered by ``precedence``."""
    return _top_n_per_key(df, key_cols, [asc(name) for name in precedence], 1)


def drop_null_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(all_of(column(name).isNotNull() for name in key_cols))


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count ``n_rows``."""
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )


def _top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows for each key, as sorted by ``order``.

    Spark plans a filtered ``row_number`` as a group limit on both sides of the shuffle. Each input task
    therefore emits at most ``count`` rows per key, so heavily duplicated keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn(_RANK, rank).filter(col(_RANK) <= count).drop(_RANK)
