"""Builders for small test DataFrames. All symbols, feeds and prices are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barsmith import ContractViolation
from barsmith.operators.small_tables import create_local_table
from barsmith.schemas import BAR_SCHEMA, DELIVERED_BAR_SCHEMA

GENERATED_AT = "2026-01-06T00:00:00Z"
CSV_HEADER = ",".join(BAR_SCHEMA.names)
SNAPSHOT_SCHEMA = (
    "event_ts timestamp, symbol string, snapshot_id string, feature_set_version string, "
    "generated_at timestamp, signal double"
)


def day(number: float) -> datetime:
    """Return the UTC timestamp ``number`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=number)


def bar(number: float, close: float = 100.0, volume: int = 1000, **fields) -> dict:
    """Build a valid bar for the given day, ingested 23 hours later. ``fields`` overrides the defaults."""
    return {
        "event_ts": day(number),
        "symbol": "AAA",
        "open": close - 1,
        "high": close + 2,
        "low": close - 2,
        "close": close,
        "volume": volume,
        "source": "feed",
        "snapshot_id": "s1",
        "ingested_at": day(number) + timedelta(hours=23),
    } | fields


def make_rising_bars(length: int = 12, **fields) -> list[dict]:
    """Build daily bars with close increasing by 1 from 100 and volume increasing by 10,000 from 1,000,000."""
    return [
        bar(index, 100.0 + index, 1_000_000 + 10_000 * index, **fields)
        for index in range(length)
    ]


def feature_row(number: float, **fields) -> dict:
    """Build a valid :data:`SNAPSHOT_SCHEMA` row for the given day. ``fields`` overrides the defaults."""
    key_fields = {
        "event_ts": day(number),
        "symbol": "AAA",
        "snapshot_id": "s1",
        "feature_set_version": "v1",
    }
    return key_fields | {"generated_at": day(number + 1), "signal": 0.01} | fields


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, preserving row order. Missing fields are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_table(
        spark,
        ([row.get(name) for name in struct_type.names] for row in rows),
        struct_type,
    )


def make_bars_df(spark: SparkSession, bars: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the ten-column bar schema."""
    return make_dataframe(spark, bars, BAR_SCHEMA)


def delivery(
    spark: SparkSession, bars: Sequence[Mapping], first_row_id: int = 0
) -> DataFrame:
    """Create a DataFrame of delivered bars with sequential row IDs in input order."""
    rows = (
        {"row_id": row_id, "export_id": 1} | dict(row)
        for row_id, row in enumerate(bars, first_row_id)
    )
    return make_dataframe(spark, rows, DELIVERED_BAR_SCHEMA)


def raises_contract_violation(message: str) -> AbstractContextManager:
    """Expect a contract violation with exactly this message."""
    return pytest.raises(ContractViolation, match=f"^{re.escape(message)}$")


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
