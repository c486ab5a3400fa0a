"""Split long series into slices to avoid sorting a whole series in one task.

``Window.partitionBy("symbol")`` sends every bar of a symbol to one task. This causes skew, since a
symbol that trades 24/7 can be a third of the table. :func:`plan_slices` samples the keys and splits
each series larger than the average shuffle partition into consecutive slices. Short series are not
split, so a table without long series has no split points.

Each split is described by three boundary keys taken from the sample::

        slice n                             slice n + 1
    ... -----------[start ------------ [split ----------- [end ---------- ...
                    lookback for n + 1       lookahead for n

Sampled keys are real rows. With ``before`` of them in [start, split) and ``after`` of them in
[split, end), the overlap is guaranteed to contain every row that a window needs. The sample only
determines the split points; every row is processed and results do not depend on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    from_json,
    get,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from barsmith import settings
from barsmith.functions.scalar import with_pushdown_barrier, null_to_false

SLICE = "_slice"
IS_COPY = "_is_copy"

_ZONE = "_zone"
_KEY = "_slice_key"
_BOUNDARIES_PER_SPLIT = 3
# Slices are hash partitioned, so they must be much smaller than the average partition to balance the tasks.
_SLICES_PER_TASK = 4
_MIN_SAMPLES_PER_SLICE = 32
_MAX_SAMPLES_PER_KEY = 8
# Ratio of samples in a slice to samples in its overlap, so about an eighth of its rows are duplicated.
_SLICE_TO_OVERLAP_RATIO = 8
# Boundaries are serialized as JSON, which by default truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for a table. A series is a group of rows with the same ``by`` values, sorted by ``order``."""

    by: tuple[str, ...]
    order: tuple[str, ...]
    key_schema: StructType
    marks: tuple[str, ...] = ()
    """Boundary keys (start, split, end) in ascending order. There are at most a few splits per shuffle partition."""
    cut_series: tuple[int, ...] = ()
    """Hashes of the series that are split. A hash collision with a short series only costs extra work."""
    has_crowded_key: bool = False
    """Whether there is a hot key with many versions. Versions of one key cannot be split across slices."""

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice of one series."""
        return Window.partitionBy(*self.by, SLICE).orderBy(*self.order)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice number, which increases monotonically within a series."""
        if self.by and not self.marks:
            return rows.select("*", with_pushdown_barrier({SLICE: lit(0)}))
        return (
            self._with_zone(rows)
            .select("*", with_pushdown_barrier({SLICE: _primary_slice()}))
            .drop(_ZONE)
        )

    def assign_with_overlap(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`assign`, but also copy rows near a split point to the adjacent slice and flag the copies."""
        if not self.marks:
            return self.assign(rows).withColumn(IS_COPY, lit(False))
        zone = col(_ZONE)
        slice_numbers = sequence(
            floor(zone / _BOUNDARIES_PER_SPLIT), ceil(zone / _BOUNDARIES_PER_SPLIT)
        )
        exploded = self._with_zone(rows).withColumn(SLICE, explode(slice_numbers))
        return exploded.withColumn(IS_COPY, col(SLICE) != _primary_slice()).drop(_ZONE)

    def in_cut_series(self) -> Column:
        """Return a predicate matching the rows of series that have more than one slice."""
        return _series_hash(self.by).isin(list(self.cut_series))

    def _with_zone(self, rows: DataFrame) -> DataFrame:
        """Add the number of boundaries at or below each row's key, using binary search.

        One projection per bit keeps the search in generated code. A loop in ``aggregate`` would be
        interpreted and cost more than the window itself.
        """
        rows = rows.withColumns({_KEY: struct(*self.by, *self.order), _ZONE: lit(0)})
        zone = col(_ZONE)
        for bit in reversed(range(len(self.marks).bit_length())):
            pivots_json = ",".join(self.marks[2**bit - 1 :: 2 ** (bit + 1)])
            pivots = from_json(
                lit(f"[{pivots_json}]"),
                ArrayType(self.key_schema),
                _LOSSLESS_JSON_OPTIONS,
            )
            rows = rows.withColumn(
                _ZONE,
                zone * 2 + null_to_false(get(pivots, zone) <= col(_KEY)).cast("int"),
            )
        return rows.drop(_KEY)


def plan_slices(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    before: int = 0,
    after: int = 0,
    version: Sequence[str] = (),
    min_rows: int | None = None,
    max_rows: float = math.inf,
) -> Slicing:
    """Choose slice boundaries with an overlap of at least ``before`` preceding and ``after`` following rows.

    This triggers a Spark job. Sampling filters on a hash of the key, which Spark pushes down to the
    scan through joins, aggregations and windows on that key, so those are not computed twice.

    ``rows`` must produce the same keys on every evaluation. Rows with equal keys always share a slice, so
    either ``order`` must end in a unique column or ``version`` must name the columns that distinguish them.

    ``min_rows`` overrides the session's minimum slice size; larger values give a smaller sample. A series above
    about ``max_rows`` is split regardless of the average partition size, for steps that hold a slice in memory.
    """
    spark = rows.sparkSession
    key_cols = [*by, *order]
    row_keys = rows.select(*key_cols, *version)
    min_rows = min_rows or settings.get_min_slice_rows(spark)
    initial_rate = min(1.0, _MIN_SAMPLES_PER_SLICE / min_rows)
    sample = _sample(row_keys, initial_rate).persist()
    try:
        key_counts = (
            sample.groupBy(*key_cols).agg(count("*").alias("_n"))
            if version
            else sample.withColumn("_n", lit(1))
        )
        series_stats = key_counts.groupBy(*by).agg(
            count("*").alias("_length"), F.max("_n").alias("_versions")
        )
        sizes = series_stats.agg(
            F.sum("_length"), F.max("_length"), F.max("_versions")
        ).first()
        total_keys, max_length, max_versions = (size or 0 for size in sizes)

        boundaries = split_series_hashes = ()
        rows_per_task = min(
            total_keys / initial_rate / settings.get_shuffle_partitions(spark), max_rows
        )
        if max_length / initial_rate >= max(rows_per_task, 2 * min_rows):
            stride = max(
                min(_MIN_SAMPLES_PER_SLICE, min_rows),
                _SLICE_TO_OVERLAP_RATIO * (before + after),
            )
            rate = stride / max(min_rows, rows_per_task / _SLICES_PER_TASK)
            resampled = _sample(
                sample if rate <= initial_rate else row_keys, rate
            ).select(*key_cols)
            boundaries, split_series_hashes = map(
                tuple, _find_boundaries(resampled, by, order, stride, before, after)
            )
    finally:
        sample.unpersist()
    has_hot_key = max_versions > _MAX_SAMPLES_PER_KEY
    return Slicing(
        tuple(by),
        tuple(order),
        rows.select(*key_cols).schema,
        boundaries,
        split_series_hashes,
        has_hot_key,
    )


def _primary_slice() -> Column:
    return floor((col(_ZONE) + 1) / _BOUNDARIES_PER_SPLIT)


def _series_hash(by: Sequence[str]) -> Column:
    return xxhash64(*by) if by else lit(0)


def _sample(keys: DataFrame, rate: float) -> DataFrame:
    return (
        keys
        if rate >= 1
        else keys.filter(xxhash64(*keys.columns) < int((rate - 0.5) * 2**64))
    )


def _find_boundaries(
    sample: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    stride: int,
    before: int,
    after: int,
) -> Row:
    """Split each series at every ``stride``-th sampled key and return the boundaries and series hashes.

    The sample has about ``stride`` keys per slice, so its size scales with the number of shuffle
    partitions rather than the size of the table.
    """
    series_window = Window.partitionBy(*by).orderBy(*order)
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = sample.distinct().select(
        struct(*sample.columns).alias("key"),
        _series_hash(by).alias("series"),
        (row_number().over(series_window) - 1).alias("index"),
        count("*").over(unbounded_window).alias("length"),
    )
    index, split_index = col("index"), col("cut")
    boundaries = numbered.withColumn(
        "cut", explode(array(index + before, index, index - after))
    ).filter(
        (split_index % stride == 0)
        & split_index.between(stride, col("length") - stride)
    )
    sorted_keys = transform(
        sort_array(collect_list("key")),
        lambda key: to_json(key, _LOSSLESS_JSON_OPTIONS),
    )
    return boundaries.agg(sorted_keys, collect_set("series")).first()
