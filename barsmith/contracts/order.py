"""Check that rows are stored in ascending order of symbol and timestamp.

A DataFrame has no inherent order, so each check takes an explicit definition of row position.
"""

from __future__ import annotations

import enum
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from barsmith.operators.keys import drop_null_keys
from barsmith.operators.windows import with_previous
from barsmith.schemas import BAR_KEY, CSV_POSITION_COLUMNS, load_columns
from barsmith.sources.positions import with_file_position
from barsmith.storage.scratch import materialize


class RowOrder(enum.Enum):
    """How to determine row order for a table that has no position column."""

    STORED = "stored"
    """Infer the order from the table's source; see :func:`infer_row_order`."""
    COLLECTED = "collected"
    """The order in which ``collect()`` returns rows. Use for local DataFrames and after ``orderBy``."""
    FILES = "files"
    """By file name, then position within the file. Use for a Parquet scan, whose partitions mix files."""


Position = str | tuple[str, ...] | RowOrder | None

# Logical plan nodes that preserve the row order of their input.
_ORDER_PRESERVING_NODES = ("Project", "Filter", "SubqueryAlias")


def infer_row_order(table: DataFrame) -> Position:
    """Infer row order: file and line for CSV bars, file order for a plain Parquet scan, else ``collect()`` order."""
    if set(CSV_POSITION_COLUMNS) <= set(load_columns(table.schema)):
        return CSV_POSITION_COLUMNS
    node = table._jdf.queryExecution().analyzed()
    while node.nodeName() in _ORDER_PRESERVING_NODES:
        node = node.child()
    is_parquet_scan = (
        node.nodeName() == "LogicalRelation"
        and node.relation().toString().lower() == "parquet"
    )
    return RowOrder.FILES if is_parquet_scan else RowOrder.COLLECTED


def position_columns(position: Position) -> list[str]:
    """Return the existing column names that ``position`` refers to, if any."""
    return (
        [position]
        if isinstance(position, str)
        else list(position) if isinstance(position, tuple) else []
    )


def with_position(table: DataFrame, position: Position) -> tuple[DataFrame, list[str]]:
    """Return the table and its ordering columns, adding one if needed. The list is empty if ``position`` is ``None``."""
    if position is RowOrder.STORED:
        position = infer_row_order(table)
    if position is RowOrder.COLLECTED:
        # The generated IDs depend on each run's partitioning, so materialize them before use.
        return materialize(
            table.withColumn("_position", monotonically_increasing_id())
        ), ["_position"]
    if position is RowOrder.FILES:
        return with_file_position(table, "_position"), ["_position"]
    return table, position_columns(position)


def with_previous_key(
    table: DataFrame, by: Sequence[str], order: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Add the previous row's symbol and timestamp. Rows with a null key column are dropped first."""
    return with_previous(drop_null_keys(table, BAR_KEY), by, order, [*BAR_KEY, *also])


def current_key() -> Column:
    """Return the row's symbol and timestamp as a comparable struct."""
    return struct(*BAR_KEY)


def previous_key() -> Column:
    """Return the previous row's key struct, which sorts first if there is none. Requires :func:`with_previous_key`."""
    return struct(*(col(f"previous_{name}").alias(name) for name in BAR_KEY))


def row_order_breaks(
    table: DataFrame,
    order: Sequence[str] = ("row_id",),
    by: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose symbol and timestamp sort before those of the previous row in their ``by`` group."""
    return with_previous_key(table, by, order, also).filter(
        current_key() < previous_key()
    )


def time_order_breaks(
    table: DataFrame,
    order: Sequence[str] = ("row_id",),
    by: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Return rows with an earlier timestamp than the previous row for the same symbol in their ``by`` group."""
    return row_order_breaks(table, order, [*by, "symbol"], also)
