"""Input table readers and derived datasets shared by multiple queries."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barsmith.contracts.acceptance import get_bar_versions, current_features
from barsmith.features.labels import compute_labels
from barsmith.models.examples import assign_folds, build_examples_single_pass
from barsmith.models.outcomes import current_predictions, with_outcomes
from barsmith.operators.keys import VersionedRows
from barsmith.schemas import tag_load_columns
from barsmith.sources.csv_bars import CsvExports, read_csv_exports
from barsmith.sources.csv_files import ExportGranularity, restore_csv_files
from barsmith.storage.scratch import materialize, create_scratch_folder

# Use a fixed generation timestamp for snapshots so that query results are reproducible.
GENERATED_AT = "2026-01-06T00:00:00Z"
# Ingestion-time cutoff for the initial load in incremental queries.
LAST_REFRESH = "2025-12-01T00:00:00Z"


@dataclass(frozen=True)
class InputTables:
    """Reader for a data directory that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table by name, without transformations."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def deliveries(self) -> DataFrame:
        """Read all rows from the Parquet bar exports, including invalid rows."""
        return self.table("market_bars")

    def bars(self) -> VersionedRows:
        """Return the valid deliveries as versioned rows that resolve to the latest version of each bar."""
        return get_bar_versions(self.deliveries())

    @contextmanager
    def curated_view(self) -> Iterator[str]:
        """Register the curated bars as a temporary view, yield its name and drop it on exit."""
        view_name = f"curated_bars_{uuid.uuid4().hex}"
        self.table("curated_bars").createTempView(view_name)
        try:
            yield view_name
        finally:
            self.spark.catalog.dropTempView(view_name)

    def csv_exports(self) -> CsvExports:
        """Restore the archived CSV exports to a scratch directory and read them."""
        scratch_dir = create_scratch_folder(self.spark, "csv")
        restore_csv_files(self.table("csv_lines"), scratch_dir)
        return read_csv_exports(
            self.spark, scratch_dir, ExportGranularity.NUMBERED_FOLDERS
        )

    def feature_rows(self) -> DataFrame:
        """Read all rows from the feature snapshots delivered by an upstream team."""
        return tag_load_columns(self.table("feature_rows"), "row_id", "batch_id")

    def current_features(self) -> DataFrame:
        """Return the latest valid upstream feature row for each bar and feature set."""
        return current_features(self.feature_rows())

    def registry(self) -> DataFrame:
        """Read the model registry."""
        return self.table("model_registry")

    def prediction_log(self) -> DataFrame:
        """Read the predictions logged by live models."""
        return self.table("prediction_log")

    def scored_predictions(self, models_df: DataFrame | None = None) -> DataFrame:
        """Join current predictions to their outcomes for the given models (all registered models by default)."""
        predictions_df = current_predictions(self.prediction_log())
        return with_outcomes(
            predictions_df,
            self.registry() if models_df is None else models_df,
            compute_labels(self.bars()),
        )

    def folds(self) -> DataFrame:
        """Read the walk-forward fold definitions."""
        return self.table("eval_folds")

    def stored_examples(self) -> DataFrame:
        """Materialize labelled point-in-time features to avoid recomputing them on each training pass."""
        return materialize(build_examples_single_pass(self.bars()))

    def fold_examples(self) -> DataFrame:
        """Assign the materialized examples to their walk-forward folds."""
        return assign_folds(self.stored_examples(), self.folds())
