"""Backfill a feature set month by month, so that an interrupted run can resume with little rework."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct

from barsmith.contracts.acceptance import invalid_bars
from barsmith.contracts.verdicts import validate_feature_snapshot
from barsmith.features.builders import finite_feature_rows
from barsmith.features.definitions import FeatureSet
from barsmith.functions.times import (
    TimestampLike,
    time_span,
    to_utc_datetime,
    utc_month,
)
from barsmith.plans.current_bars import CurrentBarStore
from barsmith.schemas import BAR_KEY
from barsmith.storage.layouts import by_month, label_of
from barsmith.storage.scratch import scratch_scope
from barsmith.storage.warehouse import Warehouse

MonthCheck = Callable[[str, DataFrame], None]
"""Callback that receives a month's partition name and written rows before publishing. It may raise to abort the run."""


class Backfill:
    """A resumable backfill of a feature set from the warehouse's current bars.

    A month's rows and its completion marker are committed atomically. If a run is interrupted while
    writing a month, that month is neither visible nor marked complete, and the next run rebuilds it.
    """

    def __init__(self, warehouse: Warehouse, feature_set: FeatureSet) -> None:
        self._warehouse = warehouse
        self._feature_set = feature_set
        self._bars = CurrentBarStore(warehouse)
        self.table = warehouse.table(
            f"features/backfill/{label_of(feature_set.version)}", by_month(), BAR_KEY
        )

    def finished_months(self) -> list[str]:
        """Return the completed month partitions, including those that produced no rows."""
        return self.table.current().note.get("finished", [])

    def open_months(self) -> list[str]:
        """Return the month partitions that have bars and are still pending, oldest first."""
        return sorted(
            set(self.table.partitions_of(self._bars.index.read()))
            - set(self.finished_months())
        )

    def take(self, deliveries: DataFrame, delivery_name: str) -> None:
        """Add a named delivery to the current bars, and its invalid rows to ``quarantine/backfill``.

        A bar is history for later ones, so all months from the first that changes are opened again. That comes
        first, so that a stop in between cannot leave a finished month with stale rows.
        """
        self._warehouse.save_part(
            "quarantine/backfill", delivery_name, invalid_bars(deliveries)
        )
        with scratch_scope(self.table.spark):
            if self.finished_months() and (
                changed_months := self.table.partitions_of(
                    self._bars.changes(deliveries)
                )
            ):
                unaffected_months = [
                    month
                    for month in self.finished_months()
                    if month < changed_months[0]
                ]
                self.table.publish(
                    self.table.read([]), note={"finished": unaffected_months}
                )
            self._bars.absorb(deliveries)

    def run(
        self,
        generated_at: TimestampLike | None = None,
        *,
        months_per_step: int = 1,
        check: MonthCheck | None = None,
    ) -> None:
        """Build the pending months. A resumed run reuses the first run's ``generated_at``.

        Months are computed and validated in batches of ``months_per_step``, but published individually.
        """
        run_timestamp = (
            self.table.current().note.get("generated_at")
            or to_utc_datetime(generated_at).isoformat()
        )
        months = self.open_months()
        for start in range(0, len(months), months_per_step):
            self._build(months[start : start + months_per_step], run_timestamp, check)
        if not self.table.exists():
            self.table.publish(
                finite_feature_rows(
                    self._bars.table.read(), self._feature_set, run_timestamp
                )
            )

    def summary(self, **means: str) -> DataFrame:
        """Return counts and the time span per stored month. ``means`` maps output names to features to average."""
        return (
            self.table.read()
            .groupBy(utc_month(col("event_ts")).alias("month"))
            .agg(
                count("*").alias("n_rows"),
                count_distinct("symbol").alias("n_symbols"),
                *time_span(),
                *(avg(feature).alias(name) for name, feature in means.items()),
            )
        )

    def _build(
        self, months: list[str], run_timestamp: str, check: MonthCheck | None
    ) -> None:
        in_batch = self.table.in_partitions(months)
        with scratch_scope(self.table.spark):
            target_days = self._bars.index.read().filter(in_batch)
            bars = self._bars.around(
                target_days, before=self._feature_set.lookback, after=0
            )
            # Partition the staging table by month so that publishing one month does not scan the others.
            staging_table = Warehouse.temporary(self.table.spark).table(
                "step", by_month()
            )
            features = staging_table.overwrite(
                finite_feature_rows(bars, self._feature_set, run_timestamp).filter(
                    in_batch
                )
            )
            validate_feature_snapshot(features, position=None)
            for month in months:
                self.table.publish(
                    staging_table.read([month]),
                    dropping=[month],
                    check=check and partial(check, month),
                    note={
                        "finished": [*self.finished_months(), month],
                        "generated_at": run_timestamp,
                    },
                )
