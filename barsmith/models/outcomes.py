"""Logged predictions joined with their actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barsmith.functions.scalar import is_finite
from barsmith.models.walk_forward import DIRECTION, VOLATILITY
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import latest_per_key
from barsmith.schemas import (
    ABS_RETURN_LABEL,
    BAR_KEY,
    DIRECTION_LABEL,
    PREDICTION_KEY,
    PREDICTION_PRECEDENCE,
)


def finite_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the log rows whose ``predicted`` value is finite."""
    return prediction_log.filter(is_finite(col("predicted")))


def current_predictions(prediction_log: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once log, keeping the latest finite prediction per model and bar."""
    return latest_per_key(
        finite_predictions(prediction_log), PREDICTION_KEY, PREDICTION_PRECEDENCE
    )


def with_outcomes(
    predictions: DataFrame, registry: DataFrame, labels: DataFrame
) -> DataFrame:
    """Join current predictions with the actual ``outcome`` of their model's target.

    Predictions from unregistered models or for unlabelled bars are dropped. That leaves at most
    one row per registered model and bar, so the join with the labels has no hot key.
    """
    targets = registry.select("model_id", "target").filter(
        col("target").isin(VOLATILITY, DIRECTION)
    )
    outcome = when(col("target") == VOLATILITY, col(ABS_RETURN_LABEL)).otherwise(
        col(DIRECTION_LABEL)
    )
    return (
        join_lookup(
            predictions.select(*PREDICTION_KEY, "predicted"), targets, ["model_id"]
        )
        .join(labels, list(BAR_KEY))
        .select("model_id", "event_ts", "symbol", "predicted", outcome.alias("outcome"))
    )
