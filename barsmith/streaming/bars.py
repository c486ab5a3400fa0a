"""Streaming jobs that ingest and monitor bar deliveries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from barsmith.contracts.acceptance import invalid_bars
from barsmith.contracts.bars import BAR_CONTRACT, is_invalid_bar
from barsmith.features.definitions import FeatureSet
from barsmith.functions.times import (
    SECONDS_PER_HOUR,
    TimestampLike,
    seconds_between,
    utc_date,
)
from barsmith.plans.current_bars import CurrentBarStore
from barsmith.plans.refresh import DerivedTable, live_features, live_labels
from barsmith.storage.layouts import label_of
from barsmith.storage.scratch import materialize
from barsmith.storage.upserts import upsert_latest
from barsmith.storage.warehouse import Warehouse
from barsmith.streaming.batches import for_each_batch, with_batch_positions

DELIVERY_COUNTS = "monitoring/deliveries"


def ingest_batch(
    batch: DataFrame, batch_id: int, warehouse: Warehouse, job: str
) -> DataFrame:
    """Write a batch's invalid rows to ``quarantine/streams/<job>`` and upsert the valid rows into the current bars.

    Returns the batch with ``row_id`` populated.
    """
    batch = with_batch_positions(batch, batch_id, warehouse, job)
    warehouse.save_part(f"quarantine/streams/{job}", batch_id, invalid_bars(batch))
    CurrentBarStore(warehouse).absorb(batch)
    return batch


def maintain_tables(
    bar_stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    get_derived: Callable[[], Sequence[DerivedTable]] = tuple,
) -> DataStreamWriter:
    """Incrementally update the current bars and any derived tables to match a full rebuild over all rows so far."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ingested = ingest_batch(batch, batch_id, warehouse, job)
        for table in get_derived():
            table.refresh(ingested)

    return for_each_batch(bar_stream, warehouse, job, process_batch)


def maintain_current_bars(
    bar_stream: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert the latest valid version of each bar into :class:`CurrentBarStore`, regardless of arrival order."""
    return maintain_tables(bar_stream, warehouse, "bars")


def maintain_live_features(
    bar_stream: DataFrame,
    warehouse: Warehouse,
    feature_set: FeatureSet,
    generated_at: TimestampLike | None = None,
) -> DataStreamWriter:
    """Incrementally update :func:`live_features`. ``generated_at`` defaults to each batch's processing time."""
    job = f"features-{label_of(feature_set.version)}"
    return maintain_tables(
        bar_stream,
        warehouse,
        job,
        lambda: [live_features(warehouse, feature_set, generated_at)],
    )


def maintain_live_labels(
    bar_stream: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Label each bar in :func:`live_labels` when its next bar arrives, and relabel it if the next bar changes."""
    return maintain_tables(
        bar_stream, warehouse, "labels", lambda: [live_labels(warehouse)]
    )


def aggregate_delivery_counts(
    bars: DataFrame, late_after_hours: float = 48
) -> DataFrame:
    """Count total, invalid and valid but late rows per UTC ingestion date and source."""
    BAR_CONTRACT.require_schema(bars)
    is_valid = ~col("is_invalid")
    is_late = (
        seconds_between(col("event_ts"), col("ingested_at"))
        > late_after_hours * SECONDS_PER_HOUR
    )
    return (
        bars.withColumn("is_invalid", is_invalid_bar())
        .groupBy(utc_date(col("ingested_at")).alias("ingest_date"), "source")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_invalid").alias("n_invalid"),
            count_if(is_valid & is_late).alias("n_late"),
            F.max(when(is_valid, col("event_ts"))).alias("last_event_ts"),
        )
    )


def monitor_deliveries(bar_stream: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the results of :func:`aggregate_delivery_counts` into a stored table.

    The running counts are a streaming aggregation with one state row per date and source. Counts increase
    monotonically, so the row with the highest ``n_rows`` is the latest for its group.
    """

    def process_batch(counts: DataFrame, batch_id: int) -> None:
        upsert_latest(
            warehouse.table(DELIVERY_COUNTS),
            materialize(counts),
            ["ingest_date", "source"],
            ["n_rows"],
        )

    return for_each_batch(
        aggregate_delivery_counts(bar_stream), warehouse, "deliveries", process_batch
    ).outputMode("update")
