"""Helpers for running SQL against a data directory and comparing tables regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.operators.python_tasks import to_utc

TABLES = (
    "market_bars",
    "curated_bars",
    "csv_lines",
    "feature_rows",
    "prediction_log",
    "model_registry",
    "eval_folds",
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Load the Parquet tables in ``data_dir`` into DuckDB by name and return the query result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps normalized to UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in to_utc(arrow_table).columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, in any order and within floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(
        (
            collect_rows(expected)
            if isinstance(expected, (DataFrame, pa.Table))
            else expected
        ),
        key=_sort_key,
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(
            left, right
        ), f"{left} != {right} (of {len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        repr(value) if isinstance(value, list) else str(value)
        for value in row
        if not _is_float_or_null(value)
    ]
    return exact_key, [
        f"{value:.6e}" if isinstance(value, float) else "" if value is None else "x"
        for value in row
    ]


def _is_float_or_null(value: object) -> bool:
    return value is None or isinstance(value, float)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
