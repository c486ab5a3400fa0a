"""Restartable end-to-end retraining pipeline, from raw bars to monitored predictions.

Each step publishes one table and reads only published tables. A step whose table exists is skipped,
so rerunning the job on the same warehouse resumes it. A new run requires a new warehouse.

A run writes everything needed for serving: ``retraining/registry``, and the inputs of both new and
existing models in ``features/store``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    date_format,
    lit,
    max_by,
    struct,
)

from barsmith.contracts.acceptance import get_accepted_bars, invalid_bars
from barsmith.features.builders import (
    finite_feature_rows,
    materialize_and_validate_snapshot,
)
from barsmith.features.definitions import POINT_IN_TIME_FEATURES
from barsmith.features.labels import compute_labels
from barsmith.functions.scalar import null_to_false, is_finite
from barsmith.functions.times import TimestampLike, to_utc_datetime
from barsmith.models.examples import (
    assign_single_training_fold,
    assign_folds,
    join_labels,
)
from barsmith.models.inference import (
    CANDIDATE,
    PRODUCTION,
    REGISTRY_SCHEMA,
    filter_by_stage,
    score,
    apply_inverse_link,
)
from barsmith.models.outcomes import current_predictions, with_outcomes
from barsmith.models.promotion import apply_promotions, decide_promotions
from barsmith.models.walk_forward import DIRECTION_MODEL, VOLATILITY_MODEL, train
from barsmith.monitoring.drift import ks_drift
from barsmith.monitoring.performance import daily_errors
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import latest_per_key
from barsmith.operators.small_tables import create_local_table
from barsmith.plans.feature_store import FeatureStore
from barsmith.plans.intake import BAR_QUARANTINE
from barsmith.plans.predictions import SCORE_COLUMNS
from barsmith.plans.training import run_walk_forward
from barsmith.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    PREDICTION_KEY,
    SNAPSHOT_METADATA_COLUMNS,
)
from barsmith.storage.scratch import scratch_scope
from barsmith.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Use the same inverse link as serving, so the promotion gate evaluates exactly what would be served.
MODELS = tuple(
    replace(
        spec,
        predict=lambda linear, target=spec.target: apply_inverse_link(
            lit(target), linear
        ),
    )
    for spec in (VOLATILITY_MODEL, DIRECTION_MODEL)
)
# New models are linear in inputs derived from the point-in-time features. These inputs form a separate feature set.
MODEL_INPUTS_VERSION = f"{POINT_IN_TIME_FEATURES.version}.model_inputs"


@dataclass(frozen=True)
class RetrainingPipeline:
    """A retraining run: validate, build features and labels, evaluate, register, gate promotion, score and monitor."""

    deliveries: DataFrame
    folds: DataFrame
    registry: DataFrame
    prediction_log: DataFrame
    warehouse: Warehouse
    run_at: TimestampLike
    delivered_features: Sequence[DataFrame] = ()
    """Input features for the models that are already registered."""

    def run(self) -> DataFrame:
        """Run the pending steps. Returns one row per model that is new or remains in production."""
        step = self._step
        bars = step("bars", self._accepted_bars)
        features = step("features", lambda: self._features(bars))
        labels = step("labels", lambda: compute_labels(bars))
        examples = step("examples", lambda: join_labels(features, labels))
        held_out = step("held_out", lambda: self._held_out_predictions(examples))
        candidates = step("candidates", lambda: self._candidates(examples))
        outcomes = step(
            "outcomes", lambda: self._outcomes(held_out, candidates, labels)
        )
        models = filter_by_stage(self.registry, PRODUCTION).unionByName(candidates)
        step("published_features", lambda: self._publish_features(features))
        forecasts = step("forecasts", lambda: self._forecasts(models))
        decisions = step(
            "decisions",
            lambda: _reject_unservable_models(
                decide_promotions(outcomes, models), forecasts
            ),
        )
        registry = step(
            "registry",
            lambda: apply_promotions(self.registry.unionByName(candidates), decisions),
        )
        errors = step("daily_errors", lambda: daily_errors(outcomes))
        drift = step("drift", lambda: ks_drift(features, self._last_test_start()))
        return step(
            "report",
            lambda: _build_report(registry, decisions, forecasts, errors, drift),
        )

    def _step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = self.warehouse.table(f"retraining/{name}")
        if table.exists():
            logger.info("step %s is already done", name)
            return table.read()
        with scratch_scope(self.warehouse.spark):
            return table.overwrite(compute())

    def _accepted_bars(self) -> DataFrame:
        self.warehouse.save(BAR_QUARANTINE, invalid_bars(self.deliveries))
        return get_accepted_bars(self.deliveries).select(*BAR_COLUMNS)

    def _features(self, bars: DataFrame) -> DataFrame:
        return materialize_and_validate_snapshot(
            finite_feature_rows(bars, POINT_IN_TIME_FEATURES, self.run_at)
        )

    def _held_out_predictions(self, examples: DataFrame) -> DataFrame:
        """Return one out-of-sample prediction per target and bar, preferring the highest ``fold_id``."""
        fold_examples = assign_folds(examples, self.folds)
        predictions = [
            run_walk_forward(fold_examples, spec, self.warehouse).select(
                lit(spec.target).alias("target"), *BAR_KEY, "fold_id", "predicted"
            )
            for spec in MODELS
        ]
        return latest_per_key(
            reduce(DataFrame.union, predictions), [*BAR_KEY, "target"], ["fold_id"]
        )

    def _candidates(self, examples: DataFrame) -> DataFrame:
        """Refit both models on all examples and return their candidate registry entries."""
        max_model_id = self.registry.agg(F.max("model_id")).first()[0]
        entries = []
        for model_id, spec in enumerate(MODELS, start=(max_model_id or 0) + 1):
            for model in train(assign_single_training_fold(examples), spec).values():
                intercept, weights = model.on_raw_inputs()
                metadata = (model_id, spec.target, CANDIDATE, MODEL_INPUTS_VERSION)
                entries.append(
                    (
                        *metadata,
                        intercept,
                        list(weights.items()),
                        to_utc_datetime(self.run_at),
                    )
                )
        return create_local_table(self.warehouse.spark, entries, REGISTRY_SCHEMA)

    def _outcomes(
        self, held_out: DataFrame, candidates: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Join outcomes to logged predictions for live models, and to held-out ones for new models, which have no log."""
        columns = [*PREDICTION_KEY, "predicted"]
        candidate_predictions = join_lookup(
            held_out, candidates.select("target", "model_id"), ["target"]
        ).select(*columns)
        # Drop unregistered models from the log, so a new model that reuses an id does not inherit their predictions.
        registered_log = join_lookup(
            self.prediction_log,
            self.registry.select("model_id"),
            ["model_id"],
            "left_semi",
        )
        logged_predictions = current_predictions(registered_log).select(*columns)
        return with_outcomes(
            logged_predictions.union(candidate_predictions),
            self.registry.unionByName(candidates),
            labels,
        )

    def _publish_features(self, features: DataFrame) -> DataFrame:
        """Publish the inputs of all models to the feature store and return its summary."""
        store = FeatureStore(self.warehouse)
        for feature_df in self.delivered_features:
            store.publish_deliveries(feature_df)
        inputs = {name: expr for spec in MODELS for name, expr in spec.inputs().items()}
        rows = features.withColumns(
            {**inputs, "feature_set_version": lit(MODEL_INPUTS_VERSION)}
        )
        store.replace_feature_set(
            MODEL_INPUTS_VERSION, rows.select(*SNAPSHOT_METADATA_COLUMNS, *inputs)
        )
        return store.summary()

    def _forecasts(self, models: DataFrame) -> DataFrame:
        """Score the latest published feature row per symbol with each model. Candidates run in shadow mode."""
        order_columns = ["event_ts", "generated_at", "snapshot_id"]
        feature_dfs = FeatureStore(self.warehouse).table.read_by_schema()
        latest_dfs = (
            latest_per_key(df, ["symbol", "feature_set_version"], order_columns)
            for df in feature_dfs
        )
        return reduce(
            DataFrame.union,
            (score(df, models).select(*SCORE_COLUMNS) for df in latest_dfs),
        )

    def _last_test_start(self) -> TimestampLike:
        """Return the start of the last test period, or ``run_at`` if there is none. Earlier data is the drift baseline."""
        test_start = self.folds.agg(
            date_format(F.max("test_start"), "yyyy-MM-dd'T'HH:mm:ssXXX")
        ).first()[0]
        return test_start or self.run_at


def _reject_unservable_models(decisions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Block promotion of models that produced no forecasts, or any non-finite ones, from the published features."""
    servable_flags = forecasts.groupBy("model_id").agg(
        bool_and(is_finite(col("predicted"))).alias("is_servable")
    )
    joined = decisions.join(servable_flags, "model_id", "left")
    return joined.withColumn(
        "promote", col("promote") & null_to_false(col("is_servable"))
    ).drop("is_servable")


def _build_report(
    registry: DataFrame,
    decisions: DataFrame,
    forecasts: DataFrame,
    errors: DataFrame,
    drift: DataFrame,
) -> DataFrame:
    n_rows = col("n_rows")
    held_out_metrics = errors.groupBy("model_id").agg(
        F.sum(n_rows).alias("n_held_out"),
        (F.sum(n_rows * col("mae")) / F.sum(n_rows)).alias("held_out_mae"),
    )
    forecast_stats = forecasts.groupBy("model_id").agg(
        count("*").alias("n_scored"), avg("predicted").alias("mean_predicted")
    )
    max_ks, most_drifted = drift.agg(
        F.max("ks"), max_by("feature", struct("ks", "feature"))
    ).first()
    return (
        registry.select("model_id", "target", "stage")
        .join(decisions, "model_id", "left")
        .filter(col("promote").isNotNull() | (col("stage") == PRODUCTION))
        .join(held_out_metrics, "model_id", "left")
        .join(forecast_stats, "model_id", "left")
        .fillna({"n_held_out": 0, "n_scored": 0})
        .withColumns(
            {
                "most_drifted": lit(most_drifted).cast("string"),
                "drift_ks": lit(max_ks).cast("double"),
            }
        )
    )
