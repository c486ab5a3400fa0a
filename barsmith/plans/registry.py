"""A persistent registry of linear models, with at most one production model per target."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barsmith.functions.times import TimestampLike, to_utc_datetime
from barsmith.models.inference import (
    ARCHIVED,
    CANDIDATE,
    PRODUCTION,
    REGISTRY_SCHEMA,
    filter_by_stage,
)
from barsmith.models.linear import LinearModel
from barsmith.models.walk_forward import VOLATILITY
from barsmith.operators.small_tables import create_local_table
from barsmith.storage.warehouse import Warehouse


class RegistryEntry(NamedTuple):
    """A row of the model registry."""

    model_id: int
    target: str
    stage: str
    feature_set_version: str
    intercept: float
    weights: list[tuple[str, float]]
    registered_at: datetime

    def promoted(self) -> RegistryEntry:
        """Return a copy of this entry with its stage set to production."""
        return self._replace(stage=PRODUCTION)


def volatility_candidate(
    model_id: int,
    model: LinearModel,
    feature_set_version: str,
    registered_at: TimestampLike,
) -> RegistryEntry:
    """Build a candidate entry for a fitted volatility model, with coefficients converted to the raw feature scale."""
    intercept, weights = model.on_raw_inputs()
    metadata = (model_id, VOLATILITY, CANDIDATE, feature_set_version)
    return RegistryEntry(
        *metadata, intercept, list(weights.items()), to_utc_datetime(registered_at)
    )


class ModelRegistry:
    """Model registry backed by a named warehouse table. Reads are empty until the first entry is registered."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.table = warehouse.table(name)

    def read(self) -> DataFrame:
        """Return all entries."""
        return self.table.read() if self.table.exists() else self.rows()

    def production(self) -> DataFrame:
        """Return the entries in the production stage."""
        return filter_by_stage(self.read(), PRODUCTION)

    def rows(self, *entries: RegistryEntry) -> DataFrame:
        """Convert entries to a DataFrame with the registry schema."""
        return create_local_table(self.table.spark, entries, REGISTRY_SCHEMA)

    def register(self, entry: RegistryEntry) -> None:
        """Upsert an entry. A production entry archives its target's previous production model in the same commit."""
        other_entries = self.read().filter(col("model_id") != entry.model_id)
        if entry.stage == PRODUCTION:
            is_superseded = (col("stage") == PRODUCTION) & (
                col("target") == entry.target
            )
            other_entries = other_entries.withColumn(
                "stage", when(is_superseded, ARCHIVED).otherwise(col("stage"))
            )
        self.table.publish(other_entries.unionByName(self.rows(entry)).coalesce(1))
