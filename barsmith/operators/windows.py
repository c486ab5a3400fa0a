"""Ordered windows over series of any length.

These operators return the same results as ``Window.partitionBy(by).orderBy(order)``, with one shuffle
of the rows, but process long series in slices to avoid skew (see :mod:`barsmith.operators.slices`).
"""

from __future__ import annotations

import enum
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lead,
    least,
    struct,
)

from barsmith.functions.neighbours import Formulas, WindowAccessor
from barsmith.functions.scalar import column, with_pushdown_barrier
from barsmith.operators.keys import KeyedRows, VersionedRows
from barsmith.operators.slices import IS_COPY, SLICE, Slicing, plan_slices

_SLICE_ID = "_slice_id"
_CARRY = "_carry"
_IS_SUPERSEDED = "_is_superseded"


def with_neighbours(
    rows: KeyedRows, by: Sequence[str], order: Sequence[str], formulas: Formulas
) -> DataFrame:
    """Add or replace columns computed from a fixed number of preceding and following rows."""
    (result,) = with_neighbours_per_set(rows, by, order, formulas)
    return result.drop(SLICE)


def with_neighbours_per_set(
    rows: KeyedRows, by: Sequence[str], order: Sequence[str], *formula_sets: Formulas
) -> list[DataFrame]:
    """Apply :func:`with_neighbours` for each set of formulas, using the same slice boundaries.

    The results keep the ``SLICE`` column and are co-partitioned, so joining them needs no shuffle.
    """
    accessors = [WindowAccessor() for _ in formula_sets]
    column_sets = [
        formulas(accessor) for formulas, accessor in zip(formula_sets, accessors)
    ]
    before = max(accessor.before for accessor in accessors)
    after = max(accessor.after for accessor in accessors)
    plan = partial(plan_slices, by=by, order=order, before=before, after=after)
    if isinstance(rows, VersionedRows):
        slicing = plan(rows.rows, version=rows.precedence)
        sliced = _deduplicate_in_slices(rows, slicing)
    else:
        slicing = plan(rows)
        sliced = slicing.assign_with_overlap(rows)
    return [
        accessor.fetch(sliced, slicing.window)
        .filter(~col(IS_COPY))
        .select(
            *map(column, sliced.drop(IS_COPY, *columns).columns),
            with_pushdown_barrier(columns),
        )
        for accessor, columns in zip(accessors, column_sets)
    ]


def with_previous(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous_<name>`` column, lagged by one row, for each of ``columns``."""
    return with_neighbours(
        rows,
        by,
        order,
        lambda accessor: {f"previous_{name}": accessor.back(name) for name in columns},
    )


def with_symbol_windows(bars: KeyedRows, formulas: Formulas) -> DataFrame:
    """Apply :func:`with_neighbours` to each symbol's bars, ordered by event time."""
    return with_neighbours(bars, ["symbol"], ["event_ts"], formulas)


class WindowFrame(enum.Enum):
    """The rows of a series that an aggregate covers, relative to the current row."""

    SO_FAR = enum.auto()
    EARLIER = enum.auto()
    LATER = enum.auto()
    WHOLE = enum.auto()

    def frame(self, by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. ``LATER`` sorts in descending order, since a shrinking frame takes quadratic time."""
        direction = desc if self is WindowFrame.LATER else asc
        frame_end = {
            WindowFrame.SO_FAR: Window.currentRow,
            WindowFrame.WHOLE: Window.unboundedFollowing,
        }.get(self, -1)
        window = Window.partitionBy(*by).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame within a series."""

    value: Column
    span: WindowFrame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    """Merges two partial aggregates, either of which may be null."""


def running_sum(value: Column) -> WindowAggregate:
    """Return the sum up to and including the current row."""
    return WindowAggregate(value, WindowFrame.SO_FAR, F.sum, _null_safe_add)


def series_sum(value: Column) -> WindowAggregate:
    """Return the sum over the whole series."""
    return WindowAggregate(value, WindowFrame.WHOLE, F.sum, _null_safe_add)


def running_max(value: Column) -> WindowAggregate:
    """Return the maximum up to and including the current row."""
    return WindowAggregate(value, WindowFrame.SO_FAR, F.max, greatest)


def preceding_max(value: Column) -> WindowAggregate:
    """Return the maximum over the rows before the current row."""
    return WindowAggregate(value, WindowFrame.EARLIER, F.max, greatest)


def following_min(value: Column) -> WindowAggregate:
    """Return the minimum over the rows after the current row."""
    return WindowAggregate(value, WindowFrame.LATER, F.min, least)


def with_window_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
    *,
    cut_like: DataFrame | None = None,
    min_rows: int | None = None,
) -> DataFrame:
    """Add aggregates over unbounded window frames.

    Each slice is aggregated separately and merged with the partial aggregates of the other slices. If a series
    is split, this reads ``rows`` a second time, so materialize it first if it is expensive to compute. Results
    do not depend on the boundaries, so ``cut_like`` can supply a cheaper DataFrame with similar keys to sample
    them from. ``min_rows`` sets the minimum slice size.
    """
    slicing = plan_slices(
        rows if cut_like is None else cut_like, by, order, min_rows=min_rows
    )
    sliced = slicing.assign(rows)
    result = sliced.withColumns(
        {
            name: spec.aggregate(spec.value).over(spec.span.frame([*by, SLICE], order))
            for name, spec in aggregates.items()
        }
    )
    if slicing.marks:
        carryovers = broadcast(_slice_carryovers(sliced, slicing, aggregates))
        result = result.join(
            carryovers, struct(*by, SLICE) == col(_SLICE_ID), "left"
        ).withColumns(
            {
                name: spec.combine(col(name), col(_CARRY)[name])
                for name, spec in aggregates.items()
            }
        )
    return result.drop(SLICE, _SLICE_ID, _CARRY)


def _deduplicate_in_slices(versions: VersionedRows, slicing: Slicing) -> DataFrame:
    """Return the latest row for each key, assigned to overlapping slices.

    In a sorted slice, the latest row is the last one with its key, so deduplication needs no extra shuffle.
    A hot key would overload its slice, so in that case rows are deduplicated before slicing.
    """
    if slicing.has_crowded_key or set(versions.key) != {*slicing.by, *slicing.order}:
        return slicing.assign_with_overlap(versions.latest())
    sort_key = struct(*slicing.order)
    next_sort_key = lead(sort_key).over(
        slicing.window.orderBy(*slicing.order, *versions.precedence)
    )
    flagged = slicing.assign_with_overlap(versions.rows).withColumn(
        _IS_SUPERSEDED, sort_key.eqNullSafe(next_sort_key)
    )
    return flagged.filter(~col(_IS_SUPERSEDED)).drop(_IS_SUPERSEDED)


def _slice_carryovers(
    sliced: DataFrame, slicing: Slicing, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Compute each slice's carryover from the other slices of its series. Returns at most two rows per split."""
    partial_aggregates = (
        sliced.filter(slicing.in_cut_series())
        .groupBy(*slicing.by, SLICE)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )

    def compute_carryover(name: str, spec: WindowAggregate) -> Column:
        preceding, following = (
            spec.aggregate(col(name)).over(span.frame(slicing.by, [SLICE]))
            for span in (WindowFrame.EARLIER, WindowFrame.LATER)
        )
        return {
            WindowFrame.LATER: following,
            WindowFrame.WHOLE: spec.combine(preceding, following),
        }.get(spec.span, preceding)

    return partial_aggregates.select(
        struct(*slicing.by, SLICE).alias(_SLICE_ID),
        struct(
            *(
                compute_carryover(name, spec).alias(name)
                for name, spec in aggregates.items()
            )
        ).alias(_CARRY),
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
