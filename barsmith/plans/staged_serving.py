"""Staged pipeline from raw bars to volatility predictions. Stages share state only through the warehouse.

Each stage reads the published output of earlier ones, so it can be run or rerun in a separate Spark session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith import settings
from barsmith.contracts.acceptance import get_accepted_bars, invalid_bars
from barsmith.contracts.order import RowOrder
from barsmith.contracts.snapshots import SNAPSHOT_CONTRACT
from barsmith.contracts.verdicts import validate, validate_market_bars
from barsmith.features.definitions import POINT_IN_TIME_FEATURES, FeatureSet
from barsmith.features.labels import compute_labels
from barsmith.functions.times import TimestampLike, timestamp_literal, to_utc_datetime
from barsmith.models.examples import assign_single_training_fold, join_labels
from barsmith.models.inference import score
from barsmith.models.linear import fit_ridge
from barsmith.plans.feature_store import FeatureStore
from barsmith.plans.intake import BAR_QUARANTINE
from barsmith.plans.registry import ModelRegistry, volatility_candidate
from barsmith.plans.snapshots import publish_finite_features
from barsmith.schemas import (
    ABS_RETURN_LABEL,
    BAR_COLUMNS,
    BAR_KEY,
    SNAPSHOT_KEY,
    SNAPSHOT_VERSION_COLUMNS,
)
from barsmith.sources.parquet import read_bars_parquet
from barsmith.storage.scratch import materialize, scratch_scope
from barsmith.storage.warehouse import Warehouse

BARS = "serving/bars"
LABELS = "serving/labels"
PREDICTIONS = "serving/predictions"

# The stages that follow :meth:`StagedServingPipeline.store_bars`, in execution order.
STAGES = (
    "validate_bars",
    "publish_features",
    "publish_labels",
    "validate_features",
    "train",
    "predict",
)


@dataclass(frozen=True)
class StagedServingPipeline:
    """Trains a model on labels known before ``cutoff`` and scores every feature row at or after it."""

    warehouse: Warehouse
    cutoff: TimestampLike
    generated_at: TimestampLike | None = None
    feature_set: FeatureSet = POINT_IN_TIME_FEATURES
    penalty: float = 0.01

    @property
    def registry(self) -> ModelRegistry:
        """The model registry, with one entry per training cutoff."""
        return ModelRegistry(self.warehouse, "serving/registry")

    def run(self, *stages: str) -> None:
        """Run the given stages on the stored bars. Defaults to all of :data:`STAGES`."""
        for stage in stages or STAGES:
            with scratch_scope(self.warehouse.spark):
                getattr(self, stage)()

    def store_bars(self, raw_bars: DataFrame) -> None:
        """Store the accepted bars, range-partitioned and sorted by symbol and time, and quarantine invalid rows."""
        self.warehouse.save(BAR_QUARANTINE, invalid_bars(raw_bars))
        n_files = max(2, settings.get_shuffle_partitions(self.warehouse.spark))
        bars = get_accepted_bars(raw_bars).select(*BAR_COLUMNS)
        self.warehouse.save(
            BARS,
            bars.repartitionByRange(n_files, *BAR_KEY).sortWithinPartitions(*BAR_KEY),
        )

    def validate_bars(self) -> None:
        """Raise if the stored bars violate their contract, including sort order across files."""
        validate_market_bars(self._bars())

    def publish_features(self) -> None:
        """Overwrite the feature set in the feature store."""
        publish_finite_features(
            self._bars(), self.warehouse, self.feature_set, self.generated_at
        )

    def publish_labels(self) -> None:
        """Store the labels separately from the features."""
        self.warehouse.save(LABELS, compute_labels(self._bars()))

    def validate_features(self) -> None:
        """Raise if a published version of the feature set violates the snapshot contract."""
        validate(
            self._features(),
            SNAPSHOT_CONTRACT,
            position=RowOrder.FILES,
            by=SNAPSHOT_VERSION_COLUMNS,
        )

    def train(self) -> None:
        """Fit and promote a ridge model if there are training examples. Its id is the cutoff in Unix seconds."""
        cutoff = timestamp_literal(self.cutoff)
        features = self._features().filter(col("event_ts") < cutoff)
        labels = self.warehouse.read(LABELS).filter(col("label_ts") < cutoff)
        examples = assign_single_training_fold(
            materialize(join_labels(features, labels))
        )
        model_id = int(to_utc_datetime(self.cutoff).timestamp())
        for model in fit_ridge(
            examples, self.feature_set.names, ABS_RETURN_LABEL, self.penalty
        ).values():
            entry = volatility_candidate(
                model_id, model, self.feature_set.version, self.cutoff
            )
            self.registry.register(entry.promoted())

    def predict(self) -> None:
        """Store the production model's prediction for each published row at or after the cutoff, labelled or not."""
        predictions = score(
            self._features().filter(col("event_ts") >= timestamp_literal(self.cutoff)),
            self.registry.production(),
        )
        self.warehouse.save(
            PREDICTIONS, predictions.select("model_id", *SNAPSHOT_KEY, "predicted")
        )

    def _bars(self) -> DataFrame:
        return read_bars_parquet(self.warehouse.spark, self.warehouse.path(BARS))

    def _features(self) -> DataFrame:
        return FeatureStore(self.warehouse).read(self.feature_set.version)
