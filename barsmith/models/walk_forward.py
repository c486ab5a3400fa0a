"""Walk-forward volatility and direction models, fitted on each fold's training period and scored on its test period."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log1p, sqrt, tanh

from barsmith.functions.scalar import logistic
from barsmith.models.examples import TEST, TRAIN, has_role
from barsmith.models.linear import LinearModel, fit_logistic, fit_ridge, with_score
from barsmith.operators.joins import join_lookup
from barsmith.schemas import ABS_RETURN_LABEL, DIRECTION_LABEL
from barsmith.storage.scratch import materialize

VOLATILITY, DIRECTION = "volatility", "direction"

# A bad tick or an unadjusted split looks like a return of thousands of per cent, and a few such outliers
# would dominate a least-squares fit. Returns are soft-clipped to this magnitude.
LARGE_MOVE = 0.1


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration for one target. Nothing is tuned on data, so it cannot leak test data."""

    target: str
    label: str
    inputs: Callable[[], Mapping[str, Column]]
    """The model's inputs, derived row by row from the point-in-time features."""
    training_target: Callable[[Column], Column]
    fit: Callable[[DataFrame, Sequence[str], str, float], dict[int, LinearModel]]
    penalty: float
    predict: Callable[[Column], Column]
    """Converts a linear score into a prediction."""


def _soft_clip(value: Column, limit: float = LARGE_MOVE) -> Column:
    return limit * tanh(value / limit)


def _signed_return_features() -> dict[str, Column]:
    return {
        "move_1d": _soft_clip(col("return_1d")),
        "move_5d": _soft_clip(col("return_5d")),
        "move_from_ma_5d": _soft_clip(col("close_to_ma_5d") - 1),
        "move_from_ma_10d": _soft_clip(col("close_to_ma_10d") - 1),
    }


def _activity_features() -> dict[str, Column]:
    return {
        "recent_volatility": _soft_clip(col("rolling_volatility_5d")),
        "log_range": log1p("high_low_range"),
        "volume_move": _soft_clip(col("volume_change_1d"), limit=1.0),
        "volume_surprise": col("volume_zscore_5d"),
    }


VOLATILITY_MODEL = ModelSpec(
    target=VOLATILITY,
    label=ABS_RETURN_LABEL,
    inputs=lambda: {
        f"abs_{name}": F.abs(feature)
        for name, feature in _signed_return_features().items()
    }
    | _activity_features(),
    training_target=lambda label: _soft_clip(label, limit=3 * LARGE_MOVE),
    fit=fit_ridge,
    penalty=0.001,
    predict=lambda score: greatest(score, lit(0.0)),
)

DIRECTION_MODEL = ModelSpec(
    target=DIRECTION,
    label=DIRECTION_LABEL,
    inputs=lambda: _signed_return_features() | _activity_features(),
    training_target=lambda label: label,
    fit=fit_logistic,
    penalty=0.001,
    predict=logistic,
)


def train(fold_examples: DataFrame, spec: ModelSpec) -> dict[int, LinearModel]:
    """Fit one model per fold, using all of that fold's training examples and no other data."""
    inputs = spec.inputs()
    prepared = fold_examples.withColumns(
        {**inputs, "training_target": spec.training_target(col(spec.label))}
    )
    return spec.fit(prepared, list(inputs), "training_target", spec.penalty)


def predict_test_periods(
    fold_examples: DataFrame, spec: ModelSpec, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Return each test example with its label and the value ``predicted`` by its fold's model."""
    inputs = spec.inputs()
    scored = with_score(
        fold_examples.filter(has_role(TEST)).withColumns(dict(inputs)),
        list(inputs),
        models,
    )
    return scored.select(
        "fold_id",
        "event_ts",
        "symbol",
        spec.label,
        spec.predict(col("score")).alias("predicted"),
    )


def fold_metrics(
    fold_examples: DataFrame, spec: ModelSpec, predictions: DataFrame
) -> DataFrame:
    """Compute per-fold test errors for the model and for a baseline that predicts the mean training label."""
    label = col(spec.label)
    baselines = (
        fold_examples.filter(has_role(TRAIN))
        .groupBy("fold_id")
        .agg(avg(label).alias("baseline"))
    )
    return (
        join_lookup(predictions, materialize(baselines), ["fold_id"])
        .groupBy("fold_id")
        .agg(
            count("*").alias("n_test"),
            *error_metrics(col("predicted") - label),
            *error_metrics(col("baseline") - label, prefix="baseline_"),
        )
    )


def error_metrics(error: Column, prefix: str = "") -> list[Column]:
    """Return the ``mae`` and ``rmse`` aggregate expressions."""
    return [
        avg(F.abs(error)).alias(f"{prefix}mae"),
        sqrt(avg(error * error)).alias(f"{prefix}rmse"),
    ]
