"""Incremental refresh of stored features and labels for new, late-arriving and restated bars.

Each row depends on a fixed window of preceding and following bars, so only a bar in that window can
change it. A refresh loads the bars around the incoming ones, recomputes the affected rows, and
rewrites only the partitions that changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from barsmith.contracts.acceptance import filter_valid_bars
from barsmith.features.builders import all_finite, snapshot_columns
from barsmith.features.definitions import FeatureSet
from barsmith.features.labels import (
    LABEL_METADATA,
    LABEL_VALUES,
    has_labels,
    label_columns,
)
from barsmith.functions.neighbours import Formulas, WindowAccessor, get_window_extent
from barsmith.functions.scalar import first_name_where
from barsmith.functions.times import TimestampLike
from barsmith.operators.joins import bloom_prefilter
from barsmith.operators.windows import with_symbol_windows
from barsmith.plans.current_bars import CurrentBarStore
from barsmith.schemas import BAR_KEY
from barsmith.storage.dated import DatePartitionedTable
from barsmith.storage.layouts import label_of
from barsmith.storage.scratch import materialize
from barsmith.storage.upserts import replace_keys
from barsmith.storage.warehouse import Warehouse


@dataclass(frozen=True)
class DerivedTable:
    """A stored table with at most one row per current bar, computed from a window around that bar."""

    bars: CurrentBarStore
    table: DatePartitionedTable
    formulas: Formulas
    has_row: Column
    output: list[Column]

    def take(self, raw_bars: DataFrame) -> DataFrame:
        """Upsert ``raw_bars`` into the current bars and refresh this table; see :meth:`refresh`."""
        self.bars.absorb(raw_bars)
        return self.refresh(raw_bars)

    def refresh(self, raw_bars: DataFrame) -> DataFrame:
        """Update the table after ``raw_bars`` have been upserted into the current bars, or build it if it is missing.

        Returns each affected row as ``old`` and ``new`` structs, with its ``change``: ``insert``, ``update``,
        ``delete`` or null. Repeating a refresh detects no changes and writes nothing.
        """
        if not self.table.exists():
            return self._build()
        diff = self._compare(materialize(self._recompute(raw_bars)))
        changes = diff.filter(col("change").isNotNull())
        upserts = changes.filter(col("new").isNotNull()).select("new.*")
        stale_keys = changes.filter(col("old").isNotNull()).select(*BAR_KEY)
        replace_keys(
            self.table, changes.select(*BAR_KEY), upserts, stored_keys=stale_keys
        )
        return diff

    def _compare(self, recomputed: DataFrame) -> DataFrame:
        """Add the ``old`` and ``change`` columns. Rows in new partitions have no stored version and skip the join."""
        partitions = self.table.stored_partitions_of(recomputed)
        in_existing_partition = self.table.in_partitions(partitions)
        rows_to_compare = recomputed.filter(in_existing_partition)
        new_partition_rows = recomputed.filter(~in_existing_partition)
        stored_rows = bloom_prefilter(
            self.table.read(partitions), rows_to_compare, BAR_KEY
        )
        joined = rows_to_compare.join(
            stored_rows.select(*BAR_KEY, struct("*").alias("old")),
            list(BAR_KEY),
            "left",
        )
        inserts = new_partition_rows.withColumn(
            "change", when(col("new").isNotNull(), "insert")
        )
        return materialize(joined.withColumn("change", _change_type())).unionByName(
            inserts, allowMissingColumns=True
        )

    def _build(self) -> DataFrame:
        computed = with_symbol_windows(self.bars.table.read(), self.formulas)
        self.table.rewrite(
            computed.filter(self.has_row).select(*self.output), self.bars.table.sizes()
        )
        stored_rows = self.table.read()
        null_struct = lit(None).cast(stored_rows.schema)
        return stored_rows.select(
            *BAR_KEY,
            struct("*").alias("new"),
            null_struct.alias("old"),
            lit("insert").alias("change"),
        )

    def _recompute(self, raw_bars: DataFrame) -> DataFrame:
        """Compute the ``new`` struct for each bar affected by ``raw_bars``, or null if the bar yields no row."""
        before, after = get_window_extent(self.formulas)
        window_span = before + after
        flagged_bars = self.bars.around(
            filter_valid_bars(raw_bars),
            before=window_span,
            after=window_span,
            flag="_delivered",
        )

        def build_columns(window: WindowAccessor) -> dict[str, Column]:
            return {
                **self.formulas(window),
                "_reached": window.over(
                    F.max("_delivered"), before=before, after=after
                ),
            }

        affected_rows = with_symbol_windows(flagged_bars, build_columns).filter(
            "_reached"
        )
        return affected_rows.select(
            *BAR_KEY, when(self.has_row, struct(*self.output)).alias("new")
        )


def live_features(
    warehouse: Warehouse,
    feature_set: FeatureSet,
    generated_at: TimestampLike | None = None,
) -> DerivedTable:
    """Return the derived table of finite feature rows. A row keeps its ``generated_at`` until its values change."""
    return DerivedTable(
        CurrentBarStore(warehouse),
        warehouse.dated_table(f"features/live/{label_of(feature_set.version)}"),
        formulas=feature_set.columns,
        has_row=all_finite(feature_set),
        output=snapshot_columns(feature_set, generated_at),
    )


def live_labels(warehouse: Warehouse) -> DerivedTable:
    """Return the derived table of volatility and direction labels for every bar that has a next bar."""
    return DerivedTable(
        CurrentBarStore(warehouse),
        warehouse.dated_table("labels/live"),
        formulas=label_columns,
        has_row=has_labels(),
        output=[col(name) for name in (*LABEL_METADATA, *LABEL_VALUES)],
    )


def _change_type() -> Column:
    old, new = (col(name).dropFields("generated_at") for name in ("old", "new"))
    return first_name_where(
        {
            "insert": old.isNull() & new.isNotNull(),
            "delete": old.isNotNull() & new.isNull(),
            "update": old != new,
        }
    )
