"""Fast-path validation for valid, sorted tables, using one scan and no full shuffle.

A window would shuffle and sort rows that are already ordered. Instead, each task compares adjacent
rows as they stream through and emits only the first and last row of each input split. If these
boundary rows are also strictly increasing, the whole table is sorted and has no duplicate keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from barsmith.contracts.order import RowOrder, current_key
from barsmith.functions.scalar import null_to_false
from barsmith.operators.python_tasks import to_utc, register_pickle_by_value
from barsmith.schemas import BAR_KEY

register_pickle_by_value(__name__)

_SPLIT_KEY = ("_file", "_split")
_POSITION = "_position"
_NEEDS_FULL_CHECK = "_doubt"


def is_valid_and_strictly_sorted(
    df: DataFrame, is_valid: Column, order: RowOrder, by: Sequence[str] = ()
) -> bool:
    """Return True if all rows satisfy ``is_valid`` and each ``by`` group is strictly sorted by symbol and time.

    False is inconclusive: it is also returned for permitted ties and for groups that share a split.
    """
    if order is RowOrder.FILES:
        location_columns = [
            col(f"_metadata.{name}")
            for name in ("file_path", "file_block_start", "row_index")
        ]
    else:
        location_columns = [lit(0), spark_partition_id(), monotonically_increasing_id()]
    flagged_df = df.select(
        *dict.fromkeys([*by, *BAR_KEY]),
        *(
            value.alias(name)
            for value, name in zip(location_columns, [*_SPLIT_KEY, _POSITION])
        ),
        (~null_to_false(is_valid)).alias(_NEEDS_FULL_CHECK),
    )
    boundaries_df = flagged_df.mapInArrow(
        partial(_extract_split_boundaries, by=by), flagged_df.schema
    )
    window = Window.partitionBy(*by, _NEEDS_FULL_CHECK).orderBy(*_SPLIT_KEY, _POSITION)
    is_non_ascending = current_key() <= lag(current_key()).over(window)
    # A split has more than two boundary rows only if it was shuffled after the scan.
    is_shuffled = struct(*_SPLIT_KEY) == lag(struct(*_SPLIT_KEY), 2).over(window)
    checks_df = boundaries_df.select(
        (col(_NEEDS_FULL_CHECK) | is_non_ascending | is_shuffled).alias(
            _NEEDS_FULL_CHECK
        )
    )
    return not checks_df.agg(bool_or(_NEEDS_FULL_CHECK)).first()[0]


def _extract_split_boundaries(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the first and last row of each split, or stop early with one flagged row if a check fails."""
    boundaries: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*boundaries, batch])
        same_split = _compare_adjacent_rows(pc.equal, table, *_SPLIT_KEY)
        is_later_bar = _compare_adjacent_rows(
            pc.equal, table, "symbol"
        ) & _compare_adjacent_rows(pc.less, table, "event_ts")
        is_ascending = _compare_adjacent_rows(pc.less, table, "symbol") | is_later_bar
        is_ordered = (
            is_ascending
            & _compare_adjacent_rows(pc.equal, table, *by)
            & _compare_adjacent_rows(pc.less, table, _POSITION)
        )
        if pc.any(table[_NEEDS_FULL_CHECK]).as_py() or (same_split & ~is_ordered).any():
            boundaries = (
                table[:1]
                .drop_columns(_NEEDS_FULL_CHECK)
                .append_column(_NEEDS_FULL_CHECK, [[True]])
                .to_batches()
            )
            break
        boundaries = (
            table.filter(~(np.r_[False, same_split] & np.r_[same_split, False]))
            .combine_chunks()
            .to_batches()
        )
    if boundaries:
        yield from to_utc(pa.Table.from_batches(boundaries)).to_batches()


def _compare_adjacent_rows(
    compare: Callable, table: pa.Table, *column_names: str
) -> np.ndarray:
    """Return a mask of the adjacent row pairs for which ``compare`` is true in all the given columns."""
    mask = np.ones(len(table) - 1, dtype=bool)
    for name in column_names:
        mask &= compare(table[name][:-1], table[name][1:]).fill_null(False).to_numpy()
    return mask
