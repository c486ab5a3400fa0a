"""Batch inference on feature rows with linear models from the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, exists, lit, struct, when

from barsmith.contracts.acceptance import filter_valid_feature_rows
from barsmith.functions.scalar import (
    as_double,
    column,
    first_name_where,
    null_to_false,
    is_finite,
    logistic,
)
from barsmith.models.walk_forward import DIRECTION
from barsmith.operators.joins import join_as_of, join_lookup
from barsmith.schemas import SNAPSHOT_PRECEDENCE, feature_columns
from barsmith.storage.scratch import materialize

PRODUCTION = "production"
CANDIDATE = "candidate"
ARCHIVED = "archived"

REGISTRY_SCHEMA = (
    "model_id bigint, target string, stage string, feature_set_version string, intercept double, "
    "weights array<struct<feature string, weight double>>, registered_at timestamp"
)


def filter_by_stage(registry: DataFrame, *stages: str) -> DataFrame:
    """Return the registered models in any of the given stages."""
    return registry.filter(col("stage").isin(*stages))


def unusable_models(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the models that cannot score rows with the given features, with the reason in ``problem``."""
    return models.withColumn("problem", _model_error_reason(features)).filter(
        col("problem").isNotNull()
    )


def apply_inverse_link(target: Column, linear_score: Column) -> Column:
    """Convert a linear score to a prediction: logistic for the direction target, identity otherwise."""
    return when(target == DIRECTION, logistic(linear_score)).otherwise(linear_score)


def score(
    feature_rows: DataFrame, models: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per feature row and valid model of its feature set, adding ``model_id`` and ``predicted``.

    Weights are aligned with the feature columns once per model, so scoring a row is a plain dot product.
    Pass ``features`` to name those columns when the rows also contain others, such as labels.
    """
    features = features or feature_columns(feature_rows.schema)
    valid_models = models.filter(_model_error_reason(features).isNull()).select(
        "model_id",
        "feature_set_version",
        struct(
            "target",
            "intercept",
            array(*map(_feature_weight, features)).alias("weights"),
        ).alias("_model"),
    )
    model = col("_model")
    linear_score = sum(
        (model["weights"][i] * as_double(name) for i, name in enumerate(features)),
        model["intercept"],
    )
    predicted = apply_inverse_link(model["target"], linear_score)
    joined = join_lookup(feature_rows, valid_models, ["feature_set_version"])
    return joined.select(
        "model_id", *map(column, feature_rows.columns), predicted.alias("predicted")
    )


def features_at_scoring_time(
    prediction_log: DataFrame, registry: DataFrame, feature_rows: DataFrame
) -> DataFrame:
    """For each logged prediction, look up the latest valid row of its model's feature set as of scoring time.

    ``status`` indicates whether that row belongs to the predicted bar (``fresh``), an earlier one (``stale``)
    or a later one (``ahead``). It is ``none`` if no row was available.
    """
    predictions = prediction_log.select(
        "prediction_id", "model_id", "symbol", "event_ts", "scored_at"
    ).distinct()
    model_feature_sets = registry.select("model_id", "feature_set_version")
    joined = join_as_of(
        materialize(join_lookup(predictions, model_feature_sets, ["model_id"], "left")),
        filter_valid_feature_rows(feature_rows),
        ["symbol", "feature_set_version"],
        time="scored_at",
        known_from="generated_at",
        best=["event_ts", *SNAPSHOT_PRECEDENCE],
        name="feature",
    )
    feature_ts = col("feature.event_ts")
    prediction_ts = col("event_ts")
    status = first_name_where(
        {
            "none": feature_ts.isNull(),
            "fresh": feature_ts == prediction_ts,
            "stale": feature_ts < prediction_ts,
            "ahead": feature_ts > prediction_ts,
        }
    )
    return joined.select(
        "prediction_id",
        col("feature.row_id").alias("feature_row_id"),
        feature_ts.alias("feature_event_ts"),
        status.alias("status"),
    )


def _model_error_reason(features: Sequence[str]) -> Column:
    return first_name_where(
        {
            "nonfinite_intercept": ~is_finite(col("intercept")),
            "nonfinite_weight": exists(
                "weights", lambda entry: ~is_finite(entry["weight"])
            ),
            "unknown_feature": exists(
                "weights",
                lambda entry: ~null_to_false(entry["feature"].isin(*features)),
            ),
        }
    )


def _feature_weight(feature: str) -> Column:
    """Return a feature's weight, summing duplicate entries and defaulting to 0 if there are none."""
    entries = F.filter("weights", lambda entry: entry["feature"] == feature)
    return aggregate(entries, lit(0.0), lambda acc, entry: acc + entry["weight"])
