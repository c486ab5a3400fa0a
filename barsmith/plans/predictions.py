"""Jobs that generate and store predictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith.contracts.acceptance import current_features, rejection_reason
from barsmith.functions.scalar import is_finite
from barsmith.models.inference import (
    CANDIDATE,
    PRODUCTION,
    filter_by_stage,
    score,
    unusable_models,
)
from barsmith.models.outcomes import finite_predictions
from barsmith.monitoring.coverage import (
    FAILED,
    MISSING,
    daily_coverage,
    scoring_statuses,
)
from barsmith.schemas import (
    BAR_KEY,
    PREDICTION_KEY,
    PREDICTION_PRECEDENCE,
    PREDICTION_SCHEMA,
    feature_columns,
)
from barsmith.sources.positions import with_row_id
from barsmith.storage.layouts import partition_by_model
from barsmith.storage.scratch import materialize, scratch_scope
from barsmith.storage.upserts import upsert_latest
from barsmith.storage.warehouse import Warehouse

SCORE_COLUMNS = ("model_id", "event_ts", "symbol", "snapshot_id", "predicted")


def run_batch_inference(
    features: DataFrame | Sequence[DataFrame], registry: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Score the current valid feature rows with every production and candidate model.

    Pass feature sets with different schemas as separate DataFrames. ``row_id`` is added to Parquet scans that
    lack it. Predictions are partitioned by model and overwrite the previous run. Models that are incompatible
    with every input are listed in ``models/unusable``.
    """
    input_dfs = [features] if isinstance(features, DataFrame) else features
    current_dfs = [
        current_features(df if "row_id" in df.columns else with_row_id(df))
        for df in input_dfs
    ]
    models = filter_by_stage(registry, PRODUCTION, CANDIDATE)
    warehouse.save(
        "models/unusable",
        reduce(
            unusable_models, (feature_columns(df.schema) for df in current_dfs), models
        ),
    )
    scores = reduce(
        DataFrame.union,
        (score(df, models).select(*SCORE_COLUMNS) for df in current_dfs),
    )
    return warehouse.table("predictions/batch", partition_by_model()).overwrite(scores)


def monitor_coverage(
    feature_dfs: Sequence[DataFrame],
    prediction_log: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Publish each live model's daily coverage, and in ``monitoring/unscored`` the bars that it has yet to score."""
    with scratch_scope(warehouse.spark):
        statuses = materialize(scoring_statuses(feature_dfs, prediction_log, registry))
        warehouse.save(
            "monitoring/unscored", statuses.filter(col("status").isin(FAILED, MISSING))
        )
        return warehouse.save("monitoring/coverage", daily_coverage(statuses))


class PredictionStore:
    """Table holding one current prediction per model and bar."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.table = warehouse.dated_table(
            "predictions/current", [*BAR_KEY, "model_id"]
        )

    def load(self, prediction_log: DataFrame, delivery: str | int) -> None:
        """Upsert a named delivery of the prediction log and quarantine its non-finite rows.

        Loads are idempotent and order-independent, so they are safe to retry after a failure.
        """
        prediction_log = prediction_log.select(*PREDICTION_SCHEMA.names)
        nonfinite_rows = (
            prediction_log.filter(~is_finite(col("predicted")))
            .distinct()
            .withColumn("reasons", rejection_reason("nonfinite"))
        )
        self._warehouse.save_part("quarantine/predictions", delivery, nonfinite_rows)
        upsert_latest(
            self.table,
            finite_predictions(prediction_log),
            PREDICTION_KEY,
            PREDICTION_PRECEDENCE,
        )
