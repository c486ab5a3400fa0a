"""Jobs that ingest raw bars into tables with one row per bar."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from barsmith.audits.availability import build_revision_history
from barsmith.contracts.acceptance import (
    get_accepted_bars,
    get_bar_versions,
    invalid_bars,
    get_rejected_bars,
    filter_valid_bars,
)
from barsmith.contracts.bars import BAR_CONTRACT
from barsmith.contracts.order import RowOrder
from barsmith.contracts.verdicts import validate_market_bars
from barsmith.operators.keys import KeyedRows, latest_per_key
from barsmith.schemas import BAR_COLUMNS, BAR_KEY
from barsmith.storage.scratch import materialize, scratch_scope
from barsmith.storage.upserts import replace_keys
from barsmith.storage.warehouse import Warehouse

BAR_QUARANTINE = "quarantine/bars"


def validate_and_filter_bars(
    raw_bars: DataFrame, warehouse: Warehouse, *, strict: bool
) -> KeyedRows:
    """Return the valid bars for downstream jobs.

    Invalid rows are quarantined. In ``strict`` mode the unfiltered input must instead pass the full
    contract, or ``ContractViolation`` is raised.
    """
    if strict:
        validate_market_bars(raw_bars, position="row_id")
        return raw_bars
    warehouse.save(BAR_QUARANTINE, invalid_bars(raw_bars))
    return get_bar_versions(raw_bars)


def quarantine_bars(raw_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save invalid and superseded rows in full, with rejection reasons, so they can be sent back to the supplier."""
    return warehouse.save(BAR_QUARANTINE, get_rejected_bars(raw_bars))


def run_intake(raw_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the accepted bars once the written files pass the full contract, and quarantine the rest."""
    with scratch_scope(warehouse.spark):
        quarantine_bars(raw_bars, warehouse)
        return warehouse.table("bars/accepted", order=BAR_KEY).overwrite(
            get_accepted_bars(raw_bars).select("row_id", *BAR_COLUMNS),
            check=partial(validate_market_bars, position=RowOrder.FILES),
        )


def combine_inputs(
    view_bars: DataFrame,
    parquet_bars: DataFrame,
    csv_bars: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Publish the latest valid version of each bar across all three sources, with its ``origin``.

    Ties on ``ingested_at`` are broken by source priority: view, then Parquet, then CSV. Remaining ties
    within a source go to the row loaded last.
    """

    def prepare_source(
        bars: DataFrame, origin: str, priority: int, *position_columns: str
    ) -> DataFrame:
        valid_bars = filter_valid_bars(bars).select(*BAR_COLUMNS, *position_columns)
        return valid_bars.withColumns({"origin": lit(origin), "trust": lit(priority)})

    candidates = (
        prepare_source(view_bars, "view", 3)
        .unionByName(
            prepare_source(parquet_bars, "parquet", 2, "row_id"),
            allowMissingColumns=True,
        )
        .unionByName(
            prepare_source(csv_bars, "csv", 1, "file_id", "line_no"),
            allowMissingColumns=True,
        )
    )
    latest_bars = latest_per_key(
        candidates, BAR_KEY, ["ingested_at", "trust", "row_id", "file_id", "line_no"]
    )
    return warehouse.save(
        "bars/combined", latest_bars.select(*BAR_COLUMNS, "origin"), order=BAR_KEY
    )


def store_revisions(raw_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish every version of each bar with its validity interval."""
    return warehouse.save("bars/revisions", build_revision_history(raw_bars))


class BarHistory:
    """Long-term bar history table. Merges insert and update bars but never delete them."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._table = warehouse.dated_table("bars/history")

    def start_from(self, bars: DataFrame) -> None:
        """Initialize the history from trusted bars, checking only their schema. An existing table is left unchanged."""
        BAR_CONTRACT.require_schema(bars)
        if not self._table.exists():
            self._table.publish(
                bars.select(
                    *BAR_COLUMNS, lit("kept").alias("action"), lit(0).alias("merge_no")
                )
            )

    def merge(self, raw_bars: DataFrame, delivery: str) -> DataFrame:
        """Upsert a named delivery, updating a stored bar only if the incoming ``ingested_at`` is strictly later.

        Returns the full history with the ``action`` of this merge: ``inserted``, ``updated`` or ``kept``.
        Only changed partitions are rewritten, and they are published together. Invalid rows
        are added to ``quarantine/history``.
        """
        merge_no = self._table.current().number
        self._warehouse.save_part(
            "quarantine/history", delivery, invalid_bars(raw_bars)
        )
        with scratch_scope(self._warehouse.spark):
            stored_bars = self._table.read(
                self._table.partitions_of(filter_valid_bars(raw_bars))
            )
            stored_at = col("stored_at")
            changes = materialize(
                get_accepted_bars(raw_bars)
                .join(
                    stored_bars.select(*BAR_KEY, col("ingested_at").alias("stored_at")),
                    list(BAR_KEY),
                    "left",
                )
                .filter(stored_at.isNull() | (col("ingested_at") > stored_at))
                .withColumn(
                    "action", when(stored_at.isNull(), "inserted").otherwise("updated")
                )
                .select(*BAR_COLUMNS, "action", lit(merge_no).alias("merge_no"))
            )
            replace_keys(self._table, changes.select(*BAR_KEY), changes)
        action = when(col("merge_no") == merge_no, col("action")).otherwise("kept")
        return self._table.read().select(*BAR_COLUMNS, action.alias("action"))

    def read(self) -> DataFrame:
        """Return the current version of each bar."""
        return self._table.read().select(*BAR_COLUMNS)
