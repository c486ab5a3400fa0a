"""Point-in-time predecessor lookup: for each row of a series, the nearest earlier row that arrived no later.

Most predecessors are a row or two back and are found with a window. The remaining rows depend on both
series order and arrival order, which an as-of join cannot express, and a self-join would be quadratic.
They are resolved in one pass with a monotonic stack: a row that arrived before an earlier row rules that
row out for all subsequent rows. This pass reads only the unresolved rows and their few candidate predecessors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, struct, unix_micros, when
from pyspark.sql.types import StructType

from barsmith.functions.neighbours import WindowAccessor
from barsmith.operators.joins import join_as_of, join_lookup
from barsmith.operators.python_tasks import to_utc, register_pickle_by_value
from barsmith.operators.slices import IS_COPY, SLICE, Slicing, plan_slices
from barsmith.operators.windows import with_neighbours
from barsmith.storage.scratch import materialize

register_pickle_by_value(__name__)

_ARRIVAL = "_arrival"
_FOUND_IN = "_found_in"
_IS_UNRESOLVED = "_is_open"
_UNTIL = "_until"
_LOOKBACK_ROWS = 4
# The stack search holds one slice in memory.
_MAX_SLICE_ROWS = 1_000_000


def with_known_predecessor(
    df: DataFrame,
    series_col: str,
    order: Sequence[str],
    *,
    known: str,
    also: Sequence[str] = (),
    name: str,
) -> DataFrame:
    """Add a struct column ``name`` with the ``order`` and ``also`` columns of each row's predecessor.

    The predecessor is the nearest earlier row whose ``known`` time is at or before this row's, or null if none exists.
    """
    predecessor_cols = [*order, *also]
    arrival = col(_ARRIVAL)
    offsets = range(1, _LOOKBACK_ROWS + 1)

    def search_window(window: WindowAccessor) -> dict[str, Column]:
        def get_candidate(offset: int) -> Column:
            values = struct(
                *(
                    window.back(col_name, offset).alias(col_name)
                    for col_name in predecessor_cols
                )
            )
            return when(window.back(_ARRIVAL, offset) <= arrival, values)

        lag_arrivals, lead_arrivals = (
            [shift(_ARRIVAL, offset) for offset in offsets]
            for shift in (window.back, window.ahead)
        )
        return {
            name: coalesce(*map(get_candidate, offsets)),
            _IS_UNRESOLVED: lag_arrivals[-1].isNotNull()
            & (least(*lag_arrivals) > arrival),
            _UNTIL: least(*lead_arrivals) - 1,
        }

    with_arrival = df.withColumn(_ARRIVAL, unix_micros(col(known).cast("timestamp")))
    windowed = materialize(
        with_neighbours(with_arrival, [series_col], order, search_window)
    )
    resolved = windowed.filter(~col(_IS_UNRESOLVED)).select(*df.columns, name)
    unresolved = windowed.filter(_IS_UNRESOLVED)
    if unresolved.isEmpty():
        return resolved
    search_input = materialize(
        unresolved.unionByName(
            _predecessor_candidates(windowed, unresolved, series_col)
        ).drop(name, _UNTIL)
    )
    return resolved.unionByName(
        _search_predecessors(search_input, series_col, order, predecessor_cols, name)
        .filter(_IS_UNRESOLVED)
        .select(*resolved.columns)
    )


def _predecessor_candidates(
    windowed: DataFrame, unresolved: DataFrame, series_col: str
) -> DataFrame:
    """Keep a resolved row as a candidate if an unresolved row arrived at or after it, but before its next few rows."""
    candidates = windowed.filter(~col(_IS_UNRESOLVED) & (col(_UNTIL) >= col(_ARRIVAL)))
    candidates = join_lookup(
        candidates, unresolved.select(series_col).distinct(), [series_col], "left_semi"
    )
    joined = join_as_of(
        candidates,
        unresolved,
        [series_col],
        time=_UNTIL,
        known_from=_ARRIVAL,
        best=[_ARRIVAL],
        name="_asker",
    )
    return joined.filter(col("_asker")[_ARRIVAL] >= col(_ARRIVAL)).drop("_asker")


def _search_predecessors(
    df: DataFrame,
    series_col: str,
    order: Sequence[str],
    predecessor_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Find predecessors by running the monotonic stack search on each slice.

    In a split series, each earlier slice is represented by its earliest arrival time. Rows whose predecessor is
    in an earlier slice are then resolved with an as-of join against that slice.
    """
    slicing = plan_slices(
        df, [series_col], order, before=_LOOKBACK_ROWS, max_rows=_MAX_SLICE_ROWS
    )
    long_series = slicing.assign(df.filter(slicing.in_cut_series()))
    first_arrivals = _first_arrivals(long_series, slicing)

    def search_slice(table: pa.Table) -> pa.Table:
        table = to_utc(table).sort_by([(col_name, "ascending") for col_name in order])
        slices = first_arrivals.get(
            table[series_col][0].as_py(), np.empty((0, 2), dtype=np.int64)
        )
        prior_slices = slices[slices[:, 0] < table[SLICE][0].as_py()]
        arrivals = np.r_[prior_slices[:, 1], table[_ARRIVAL].to_numpy()]
        indices = np.fromiter(_nearest_not_greater(arrivals.tolist()), np.int64)[
            len(prior_slices) :
        ]
        in_slice = indices >= len(prior_slices)
        predecessors = (
            table.select(predecessor_cols)
            .to_struct_array()
            .take(pa.array(indices - len(prior_slices), mask=~in_slice))
        )
        predecessor_slice_ids = pa.array(prior_slices[:, 0]).take(
            pa.array(indices, mask=in_slice | (indices < 0))
        )
        return table.append_column(name, predecessors).append_column(
            _FOUND_IN, predecessor_slice_ids
        )

    sliced = slicing.assign_with_overlap(df)
    schema = (
        StructType([*sliced.schema])
        .add(name, df.select(*predecessor_cols).schema)
        .add(_FOUND_IN, "long")
    )
    results = (
        sliced.groupBy(series_col, SLICE)
        .applyInArrow(search_slice, schema)
        .filter(~col(IS_COPY))
    )
    if not slicing.marks:
        return results.select(*df.columns, name)

    results = materialize(results)
    pending = results.filter(col(_FOUND_IN).isNotNull()).drop(name)
    join_keys = [series_col, _FOUND_IN]
    candidates = join_lookup(
        long_series.withColumnRenamed(SLICE, _FOUND_IN),
        pending.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    resolved = join_as_of(
        pending,
        candidates,
        join_keys,
        time=_ARRIVAL,
        known_from=_ARRIVAL,
        best=predecessor_cols,
        name=name,
    )
    return (
        results.filter(col(_FOUND_IN).isNull())
        .unionByName(resolved)
        .select(*df.columns, name)
    )


def _first_arrivals(long_series: DataFrame, slicing: Slicing) -> dict[str, np.ndarray]:
    """Collect sorted (slice ID, earliest arrival) pairs per split series; at most two rows per slice boundary."""
    slices = defaultdict(list)
    if slicing.marks:
        for series_key, slice_id, arrival in (
            long_series.groupBy(*slicing.by, SLICE).min(_ARRIVAL).collect()
        ):
            slices[series_key].append((slice_id, arrival))
    return {
        series_key: np.array(sorted(entries), dtype=np.int64)
        for series_key, entries in slices.items()
    }


def _nearest_not_greater(values: Sequence[int]) -> Iterator[int]:
    """For each value, yield the index of the nearest preceding value less than or equal to it, or -1 if none."""
    stack: list[int] = []
    for index, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            stack.pop()
        yield stack[-1] if stack else -1
        stack.append(index)
