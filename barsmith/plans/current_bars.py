"""Store the current version of every bar, indexed so that adjacent bars can be read without a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from barsmith import settings
from barsmith.contracts.acceptance import filter_valid_bars
from barsmith.functions.scalar import null_to_false
from barsmith.functions.times import SECONDS_PER_HOUR, utc_date, utc_midnight
from barsmith.operators.joins import join_lookup, bloom_prefilter
from barsmith.schemas import BAR_COLUMNS, BAR_KEY, BAR_PRECEDENCE
from barsmith.storage.scratch import materialize
from barsmith.storage.upserts import select_newer_rows, upsert_latest
from barsmith.storage.warehouse import Warehouse

# Days are grouped into blocks, each encoded as a 64-bit bitmap.
_BLOCK_DAYS = 64
_BLOCK_KEY = ("symbol", "block")


class CurrentBarStore:
    """A table of accepted bars, with an index of bar counts per symbol and day.

    Windows are row-based, so no fixed time range is guaranteed to contain the adjacent bars: after a trading
    halt they can be months away. The index identifies exactly which days to read for each symbol. Its
    ``event_ts`` is midnight UTC of each day.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.dated_table("bars/current")
        self.index = warehouse.dated_table("bars/current_index")

    def absorb(self, deliveries: DataFrame) -> None:
        """Upsert the valid rows and reindex the changed partitions. Idempotent and safe to retry after a failure."""
        upsert_latest(self.table, _versions(deliveries), BAR_KEY, BAR_PRECEDENCE)
        self.index.mirror(self.table, _daily_counts, progress="bars_commit")

    def changes(self, deliveries: DataFrame) -> DataFrame:
        """Return the incoming bars that :meth:`absorb` would insert or update with new values. The table must exist."""
        newer_bars = materialize(
            select_newer_rows(
                self.table, _versions(deliveries), BAR_KEY, BAR_PRECEDENCE
            )
        )
        return newer_bars.join(
            self.table.read(self.table.partitions_of(newer_bars)),
            list(BAR_COLUMNS),
            "left_anti",
        )

    def around(
        self, targets: DataFrame, *, before: int, after: int, flag: str | None = None
    ) -> DataFrame:
        """Read the full days of the ``targets``, plus at least ``before`` preceding and ``after`` following bars.

        ``flag`` names an optional boolean column to add. It is true for the target bars, and may also be true for
        bars between them on the same days.
        """
        event_ts = col("event_ts")
        target_span = struct(
            _day_bitmap().alias("days"),
            F.min(event_ts).alias("first"),
            F.max(event_ts).alias("last"),
        )
        target_blocks = materialize(
            _with_block(targets).groupBy(*_BLOCK_KEY).agg(target_span.alias("wanted"))
        )
        required_blocks = self._needed_days(target_blocks, before, after)
        stored = self.table.read(
            self.table.partitions_of(_explode_days(required_blocks))
        )
        candidates = bloom_prefilter(_with_block(stored), required_blocks, _BLOCK_KEY)
        bars = join_lookup(candidates, required_blocks, _BLOCK_KEY).filter(
            _is_in_day_bitmap("days")
        )
        is_target = null_to_false(
            _is_in_day_bitmap("wanted.days")
            & event_ts.between(col("wanted.first"), col("wanted.last"))
        )
        return bars.select(
            "symbol",
            *stored.drop("symbol").columns,
            *([is_target.alias(flag)] if flag else []),
        )

    def _needed_days(
        self, target_blocks: DataFrame, before: int, after: int
    ) -> DataFrame:
        """Return, per symbol and block, a bitmap of ``days`` with target or adjacent bars and the ``wanted`` struct."""
        # The index has one row per symbol and day, so the window size is bounded by the number of days.
        day_window = (
            Window.partitionBy("symbol")
            .orderBy("event_ts")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        start_offset = col("end") - col("n_bars")
        end_offset = col("end")
        is_target = col("is_wanted")
        partitions = self.index.partitions_for(target_blocks)
        sizes = self.index.sizes()
        index = bloom_prefilter(self.index.read(partitions), target_blocks, ["symbol"])
        day_offsets = (
            _with_block(index)
            .join(target_blocks, list(_BLOCK_KEY), "left")
            .select(
                *BAR_KEY, "n_bars", _is_in_day_bitmap("wanted.days").alias("is_wanted")
            )
            .withColumn("end", F.sum("n_bars").over(day_window))
        )
        bars_until_target = (
            F.min(when(is_target, start_offset)).over(
                day_window.orderBy(desc("event_ts"))
            )
            - end_offset
        )
        bars_since_target = start_offset - F.max(when(is_target, end_offset)).over(
            day_window
        )
        required_days = (
            day_offsets.withColumn("follows", bars_since_target < after)
            .withColumn("precedes", bars_until_target < before)
            .filter("follows OR precedes")
        )
        blocks = (
            _with_block(required_days)
            .groupBy(*_BLOCK_KEY)
            .agg(_day_bitmap().alias("days"))
        )
        with settings.tasks_for(
            blocks.sparkSession, sum(sizes[name] for name in partitions)
        ):
            return materialize(blocks.join(target_blocks, list(_BLOCK_KEY), "left"))


def _versions(deliveries: DataFrame) -> DataFrame:
    return filter_valid_bars(deliveries).select("row_id", *BAR_COLUMNS)


def _daily_counts(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", utc_midnight(col("event_ts")).alias("event_ts")).agg(
        count("*").alias("n_bars")
    )


def _day_number() -> Column:
    return unix_date(utc_date(col("event_ts")))


def _with_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", floor(_day_number() / _BLOCK_DAYS))


def _day_bitmap() -> Column:
    """Aggregate the rows of one block into a bitmap of the days they fall on."""
    return bit_or(
        call_function(
            "shiftleft", lit(1).cast("long"), pmod(_day_number(), _BLOCK_DAYS)
        )
    )


def _is_in_day_bitmap(bitmap_col: str) -> Column:
    return bit_get(bitmap_col, pmod(_day_number(), _BLOCK_DAYS)) == 1


def _explode_days(blocks: DataFrame) -> DataFrame:
    """Expand the ``days`` bitmaps into one row per symbol and day, timestamped at midnight UTC."""
    bit_positions = blocks.withColumn(
        "place", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1)))
    )
    midnight = timestamp_seconds(
        (col("block") * _BLOCK_DAYS + col("place")) * 24 * SECONDS_PER_HOUR
    )
    return bit_positions.filter(bit_get("days", "place") == 1).select(
        "symbol", midnight.alias("event_ts")
    )
