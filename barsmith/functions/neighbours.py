"""Lag, lead and rolling window expressions over an ordered series."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, sqrt, stddev_samp, try_divide, when

from barsmith.functions.scalar import column

# Spark recomputes a sliding frame aggregate for every row. Up to this length, summing lagged values is
# about twice as fast; beyond it the generated code grows too large.
MAX_UNROLLED_LENGTH = 10


class WindowAccessor:
    """Exposes lag, lead and frame values as plain columns and tracks the required window extent.

    The extent allows a long series to be split with minimal overlap. A lag or lead shared by several
    expressions is computed once, whereas Spark evaluates each occurrence of a window function separately.
    """

    def __init__(self) -> None:
        self.before = 0
        self.after = 0
        self._offsets: dict[tuple[str, int], str] = {}
        self._frames: dict[str, tuple[Column, int, int]] = {}

    def back(self, name: str, offset: int = 1) -> Column:
        """Return a column's value ``offset`` rows earlier (lag); null before the start of the series."""
        if offset == 0:
            return column(name)
        self.reach(offset, -offset)
        return col(
            self._offsets.setdefault((name, offset), f"_offset{len(self._offsets)}")
        )

    def ahead(self, name: str, offset: int = 1) -> Column:
        """Return a column's value ``offset`` rows later (lead); null past the end of the series."""
        return self.back(name, -offset)

    def over(self, aggregate: Column, *, before: int = 0, after: int = 0) -> Column:
        """Aggregate from ``before`` preceding to ``after`` following rows, truncated at the series boundaries."""
        self.reach(before, after)
        name = f"_frame{len(self._frames)}"
        self._frames[name] = (aggregate, before, after)
        return col(name)

    def history(self, name: str) -> RollingWindow:
        """Return a rolling window over a numeric column."""
        return RollingWindow(
            self, lambda offset: self.back(name, offset).cast("double")
        )

    def fetch(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add all registered lag, lead and frame columns to ``df``."""
        offset_columns = {
            alias: lag(column(name), offset).over(window)
            for (name, offset), alias in self._offsets.items()
        }
        frame_columns = {
            alias: aggregate.over(window.rowsBetween(-before, after))
            for alias, (aggregate, before, after) in self._frames.items()
        }
        return df.withColumns(offset_columns).withColumns(frame_columns)

    def reach(self, before: int, after: int) -> None:
        """Widen the tracked extent to at least ``before`` preceding and ``after`` following rows."""
        self.before, self.after = max(self.before, before), max(self.after, after)


Formulas = Callable[[WindowAccessor], Mapping[str, Column]]


def get_window_extent(build_columns: Formulas) -> tuple[int, int]:
    """Return the number of preceding and following rows that the expressions read."""
    accessor = WindowAccessor()
    build_columns(accessor)
    return accessor.before, accessor.after


@dataclass(frozen=True)
class RollingWindow:
    """Rolling statistics for a numeric value over the current and preceding rows.

    Window lengths are in rows, not days, and include the current row. A statistic is null until its window is full.
    """

    neighbours: WindowAccessor
    at: Callable[[int], Column]
    """Returns the value lagged by the given number of rows."""

    @property
    def now(self) -> Column:
        """The value in the current row."""
        return self.at(0)

    def returns(self, periods: int = 1) -> RollingWindow:
        """Compute simple returns over ``periods`` rows; null where the earlier value is zero."""
        return RollingWindow(
            self.neighbours,
            lambda offset: try_divide(self.at(offset), self.at(offset + periods)) - 1,
        )

    def mean(self, length: int) -> Column:
        """Compute the mean of the last ``length`` values."""
        if length > MAX_UNROLLED_LENGTH:
            return self._over_full_frame(avg, length)
        return sum(map(self.at, range(1, length)), self.now) / length

    def deviation(self, length: int) -> Column:
        """Compute the sample standard deviation of the last ``length`` values; exactly 0 if they are all equal.

        Shifting by the current value avoids catastrophic cancellation between the two sums for large values.
        """
        if length > MAX_UNROLLED_LENGTH:
            return self._over_full_frame(stddev_samp, length)
        current = self.now
        deltas = [self.at(offset) - current for offset in range(1, length)]
        sum_of_squares = sum(delta**2 for delta in deltas) - sum(deltas) ** 2 / length
        return sqrt(sum_of_squares / (length - 1))

    def zscore(self, length: int) -> Column:
        """Compute the current value's z-score over the last ``length`` values; null if they are all equal."""
        return try_divide(self.now - self.mean(length), self.deviation(length))

    def _over_full_frame(
        self, aggregate: Callable[[Column], Column], length: int
    ) -> Column:
        count, value = (
            self.neighbours.over(f(self.now), before=length - 1)
            for f in (F.count, aggregate)
        )
        # The oldest value may have its own lookback (e.g. a return), so reference it to register the full extent.
        return when((count == length) & self.at(length - 1).isNotNull(), value)
