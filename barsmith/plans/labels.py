"""Jobs that store labels. Labels are stored separately from features to prevent leakage into feature jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsmith.features.labels import (
    LABEL_METADATA,
    build_next_day_direction_labels,
    compute_labels,
)
from barsmith.plans.intake import validate_and_filter_bars
from barsmith.schemas import ABS_RETURN_LABEL, BAR_KEY
from barsmith.storage.warehouse import Warehouse


def store_volatility_labels(
    raw_bars: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Publish the absolute next-bar return of each accepted bar, sorted by symbol and time."""
    labels = compute_labels(
        validate_and_filter_bars(raw_bars, warehouse, strict=strict)
    )
    return warehouse.save(
        "labels/volatility",
        labels.select(*LABEL_METADATA, ABS_RETURN_LABEL),
        order=BAR_KEY,
    )


def store_direction_labels(raw_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish the next-day direction of every input row, valid or not, sorted by symbol and time."""
    return warehouse.save(
        "labels/direction", build_next_day_direction_labels(raw_bars, position="row_id")
    )
