"""Tables keyed by symbol and time, partitioned adaptively to keep rewrites small as the table grows.

Each month is split into partitions called cells by repeated bisection: the first five splits are by day,
which yields single days, and further splits are by symbol hash. The number of splits is the month's *level*.
A month that exceeds its level's capacity is repartitioned once at a higher level, which happens only when
its size has doubled.

Each file is sorted, but key ranges may overlap within a cell, since rewrites of few cells skip the shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    create_map,
    dayofmonth,
    lit,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from barsmith import settings
from barsmith.functions.times import utc_date
from barsmith.storage.layouts import PartitionLayout, by_month
from barsmith.storage.tables import Check, StoredTable

_DAY_BITS = 5
_SYMBOL_BITS = 20
_MAX_LEVEL = _DAY_BITS + _SYMBOL_BITS
# Without a shuffle, every task may write a file to every cell. These two limits prevent small files.
_MAX_CELLS_PER_TASK = 64
_MIN_ROWS_PER_TASK = 200_000
_PARTITION_PATTERN = re.compile(r"by_month=(.*)/by_cell=(\d+)-(\d+)")


class DatePartitionedTable(StoredTable):
    """A table that is partitioned automatically by its ``event_ts`` and ``symbol`` columns."""

    @property
    def layout(self) -> PartitionLayout:
        """The current partition layout."""
        return _partition_by_cell(self._levels())

    def sizes(self) -> dict[str, int]:
        """Return the row count of each stored partition."""
        return self.current().note.get("sizes", {})

    def in_stored_months(self, days: Iterable[date]) -> list[date]:
        """Filter the given UTC dates to those in months for which the table has data."""
        stored_months = self._levels()
        return [day for day in days if day.replace(day=1).isoformat() in stored_months]

    def partitions_on(self, days: Iterable[date]) -> list[str]:
        """Return the stored partitions that may contain rows for the given UTC dates."""
        day_keys = {(day.replace(day=1).isoformat(), day.day - 1) for day in days}
        prefixes = {
            (month, bits, day >> _DAY_BITS - bits)
            for month, day in day_keys
            for bits in range(_DAY_BITS + 1)
        }
        return [
            name
            for name, (month, level, cell) in _parse_partition_cells(
                self.partitions()
            ).items()
            if (month, min(level, _DAY_BITS), cell >> max(level - _DAY_BITS, 0))
            in prefixes
        ]

    def partitions_for(self, symbols_df: DataFrame) -> list[str]:
        """Return the stored partitions that may contain rows for the given symbols, across all dates."""
        cells = _parse_partition_cells(self.partitions())
        bits = {
            name: max(level - _DAY_BITS, 0) for name, (_, level, _) in cells.items()
        }
        if not (max_bits := max(bits.values(), default=0)):
            return list(cells)
        prefixes = (
            symbols_df.select(shiftright(_symbol_hash(), _SYMBOL_BITS - max_bits))
            .distinct()
            .collect()
        )
        buckets = {
            (n_bits, prefix >> max_bits - n_bits)
            for (prefix,) in prefixes
            for n_bits in range(max_bits + 1)
        }
        return [
            name
            for name, (_, _, cell) in cells.items()
            if (bits[name], cell % (1 << bits[name])) in buckets
        ]

    def publish(
        self,
        df: DataFrame,
        *,
        dropping: Iterable[str] = (),
        check: Check | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Publish as in ``StoredTable.publish``, then repartition months that exceed their level's capacity."""
        self._divide_outgrown(
            self._publish_at(self._levels(), df, set(dropping), check, note or {})
        )

    def rewrite(
        self,
        df: DataFrame,
        incoming_sizes: Mapping[str, int],
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Rewrite as in ``StoredTable.rewrite``. New months start at a level that fits, avoiding a second write."""
        stored_levels, sizes = self._levels(), self.sizes()
        highest_level = max(stored_levels.values(), default=0)
        levels = {
            month: max(highest_level, self._level_for(size))
            for month, size in _sum_by_month(incoming_sizes).items()
        } | stored_levels
        n_cells = sum(
            1 << max(levels[month] - level, 0)
            for month, level, _ in _parse_partition_cells(incoming_sizes).values()
        )
        max_tasks = _max_tasks_without_shuffle(
            n_cells,
            sum(size + sizes.get(name, 0) for name, size in incoming_sizes.items()),
        )
        with settings.tasks_for(df.sparkSession, sum(incoming_sizes.values())):
            sizes = self._publish_at(
                levels, df, set(incoming_sizes), None, note or {}, max_tasks
            )
        self._divide_outgrown(sizes)

    def mirror(
        self,
        source: DatePartitionedTable,
        aggregate: Callable[[DataFrame], DataFrame],
        progress: str,
    ) -> None:
        """Incrementally refresh this table as a per-partition aggregate of ``source``, with the same partitioning.

        ``aggregate`` must preserve each row's symbol and date. The last processed source commit is recorded
        in the commit metadata under the key ``progress``.
        """
        last_processed = self.current().note.get(progress, 0)
        latest_commit = source.current().number
        sizes = source.sizes()
        if last_processed < latest_commit:
            existing = set(self.partitions())
            to_refresh = {
                *source.partitions_written_after(last_processed),
                *(sizes.keys() - existing),
            }
            max_tasks = _max_tasks_without_shuffle(
                len(to_refresh), sum(sizes[name] for name in to_refresh)
            )
            to_drop = to_refresh | (existing - sizes.keys())
            self._publish_at(
                source._levels(),
                aggregate(source.read(to_refresh)),
                to_drop,
                None,
                {progress: latest_commit},
                max_tasks,
            )

    def _divide_outgrown(self, sizes: Mapping[str, int]) -> None:
        levels = self._levels()
        totals = _sum_by_month(sizes)
        new_levels = {
            month: level
            for month in totals
            if (level := self._level_for(totals[month])) > levels[month]
        }
        if to_split := {
            name
            for name, (month, _, _) in _parse_partition_cells(sizes).items()
            if month in new_levels
        }:
            self._publish_at(
                levels | new_levels, self.read(to_split), to_split, None, {}
            )

    def _publish_at(
        self,
        levels: Mapping[str, int],
        df: DataFrame,
        dropping: set[str],
        check: Check | None,
        note: Mapping,
        max_tasks: int | None = None,
    ) -> dict[str, int]:
        """Publish at the given levels and return the partition row counts, which are stored in the same commit.

        If ``max_tasks`` is set, coalesce to at most that many tasks and write without a shuffle.
        """
        table_cls, df = (
            (_SortedByFile, df.coalesce(max_tasks)) if max_tasks else (StoredTable, df)
        )
        table = table_cls(self.spark, self.path, _partition_by_cell(levels), self.order)
        sizes = {
            name: size for name, size in self.sizes().items() if name not in dropping
        }

        def count_and_validate(written_df: DataFrame) -> None:
            sizes.update(table.sizes_of(written_df))
            if check is not None:
                check(written_df)

        table.publish(
            df,
            dropping=dropping,
            check=count_and_validate,
            note={**note, "sizes": sizes},
        )
        return sizes

    def _levels(self) -> dict[str, int]:
        return {
            month: level
            for month, level, _ in _parse_partition_cells(self.partitions()).values()
        }

    def _level_for(self, n_rows: int) -> int:
        max_partition_rows = settings.get_max_partition_rows(self.spark)
        candidate_levels = (
            level
            for level in range(_MAX_LEVEL)
            if n_rows <= max_partition_rows << level
        )
        return next(candidate_levels, _MAX_LEVEL)


class _SortedByFile(StoredTable):
    """A table that sorts rows within each Spark partition and writes them without a shuffle."""

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.layout, *self.order)


def _max_tasks_without_shuffle(n_cells: int, n_rows: int) -> int | None:
    """Return the task limit for a shuffle-free write, or ``None`` if the rows must be shuffled by cell."""
    return (
        max(n_rows // _MIN_ROWS_PER_TASK, 1) if n_cells <= _MAX_CELLS_PER_TASK else None
    )


def _sum_by_month(sizes: Mapping[str, int]) -> Counter[str]:
    totals = Counter()
    for name, (month, _, _) in _parse_partition_cells(sizes).items():
        totals[month] += sizes[name]
    return totals


def _parse_partition_cells(
    partitions: Iterable[str],
) -> dict[str, tuple[str, int, int]]:
    matches = filter(None, map(_PARTITION_PATTERN.fullmatch, partitions))
    return {match[0]: (match[1], int(match[2]), int(match[3])) for match in matches}


def _symbol_hash() -> Column:
    return pmod(xxhash64("symbol"), lit(1 << _SYMBOL_BITS))


def _partition_by_cell(levels: Mapping[str, int]) -> PartitionLayout:
    """Build the month/cell layout. New months default to the highest existing level, as they are likely as large."""
    (month,) = by_month().values()
    highest_level = max(levels.values(), default=0)
    lower_levels = [
        (name, level) for name, level in levels.items() if level < highest_level
    ]
    level_override = (
        create_map(*map(lit, chain.from_iterable(lower_levels)))[month]
        if lower_levels
        else lit(None)
    )
    level = coalesce(level_override, lit(highest_level))
    day_index = coalesce(dayofmonth(utc_date(col("event_ts"))) - 1, lit(0))
    packed_key = shiftleft(day_index, _SYMBOL_BITS) + _symbol_hash()
    cell = call_function("shiftright", packed_key, _MAX_LEVEL - level)
    return {**by_month(), "by_cell": concat_ws("-", level, cell)}
