"""Store feature snapshots, partitioned by data version and feature set."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from barsmith.contracts.acceptance import (
    get_accepted_feature_rows,
    get_rejected_feature_rows,
)
from barsmith.contracts.order import RowOrder
from barsmith.contracts.snapshots import SNAPSHOT_CONTRACT
from barsmith.contracts.verdicts import validate
from barsmith.functions.scalar import as_double
from barsmith.schemas import BAR_KEY, SNAPSHOT_VERSION_COLUMNS, load_columns
from barsmith.storage.layouts import partition_by_version, label_of
from barsmith.storage.scratch import scratch_scope
from barsmith.storage.warehouse import Warehouse


class FeatureStore:
    """A versioned feature table. Each version is one ``snapshot_id`` of one feature set, sorted by symbol and time.

    Every write is validated against the snapshot contract, using its own columns and file order,
    before it becomes visible. A failed write raises and leaves the store unchanged.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.table = warehouse.table("features/store", partition_by_version(), BAR_KEY)

    def replace_versions(self, snapshot: DataFrame) -> None:
        """Fully overwrite each version that has rows in ``snapshot``. No other version is rewritten."""
        self._publish(snapshot, dropping=())

    def replace_feature_set(
        self, feature_set_version: str, snapshot: DataFrame
    ) -> None:
        """Overwrite all versions of one feature set, dropping any that are missing from ``snapshot``."""
        self._publish(snapshot, dropping=self._partitions(feature_set_version))

    def publish_deliveries(self, deliveries: DataFrame) -> None:
        """Publish externally computed feature rows, quarantining invalid and superseded ones."""
        with scratch_scope(self._warehouse.spark):
            self._warehouse.save(
                "quarantine/feature_rows", get_rejected_feature_rows(deliveries)
            )
        accepted = get_accepted_feature_rows(deliveries)
        self.replace_versions(accepted.drop(*load_columns(accepted.schema)))

    def read(
        self, feature_set_version: str | None = None, snapshot_id: str | None = None
    ) -> DataFrame:
        """Read the store, optionally filtered by version. Features missing from a row's feature set are null."""
        return self.table.read(self._partitions(feature_set_version, snapshot_id))

    def summary(self, feature_names: Iterable[str] = ()) -> DataFrame:
        """Return counts, the latest ``generated_at`` and the means of ``feature_names`` for each stored version."""
        return (
            self.read()
            .groupBy(*SNAPSHOT_VERSION_COLUMNS)
            .agg(
                count("*").alias("n_rows"),
                count_distinct("symbol").alias("n_symbols"),
                F.max("generated_at").alias("last_generated_at"),
                *(avg(as_double(name)).alias(f"mean_{name}") for name in feature_names),
            )
        )

    def _partitions(
        self, feature_set_version: str | None, snapshot_id: str | None = None
    ) -> list[str]:
        filters = {
            "by_feature_set_version": feature_set_version,
            "by_snapshot_id": snapshot_id,
        }
        labels = {
            partition_col: label_of(value)
            for partition_col, value in filters.items()
            if value is not None
        }
        return self.table.partitions(**labels)

    def _publish(self, snapshot: DataFrame, dropping: Iterable[str]) -> None:
        SNAPSHOT_CONTRACT.require_schema(snapshot)
        with scratch_scope(self._warehouse.spark):
            self.table.publish(
                snapshot,
                dropping=dropping,
                check=lambda written: validate(
                    written,
                    SNAPSHOT_CONTRACT,
                    position=RowOrder.FILES,
                    by=SNAPSHOT_VERSION_COLUMNS,
                ),
            )
