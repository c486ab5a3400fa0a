"""Jobs that train models and save them with their parameters and metrics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, arrays_zip, col, inline, lit

from barsmith.features.definitions import POINT_IN_TIME_FEATURES, FeatureSet
from barsmith.models.examples import assign_single_training_fold
from barsmith.models.linear import fit_logistic, model_table
from barsmith.models.walk_forward import (
    ModelSpec,
    fold_metrics,
    predict_test_periods,
    train,
)
from barsmith.schemas import DIRECTION_LABEL
from barsmith.storage.warehouse import Warehouse


def run_walk_forward(
    fold_examples: DataFrame, spec: ModelSpec, warehouse: Warehouse
) -> DataFrame:
    """Train on each fold, and publish the ``models``, their test ``predictions`` and their ``metrics``.

    ``fold_examples`` holds the examples with their fold assignments. It is scanned once per pass, so the
    underlying examples should be materialized.
    """
    output = warehouse.within(f"walk_forward/{spec.target}")
    models = train(fold_examples, spec)
    parameters = {
        "target": lit(spec.target),
        "feature_set_version": lit(POINT_IN_TIME_FEATURES.version),
        "penalty": lit(spec.penalty),
    }
    models_df = output.save(
        "models", model_table(warehouse.spark, models).withColumns(parameters)
    )
    predictions = output.save(
        "predictions", predict_test_periods(fold_examples, spec, models)
    )
    metrics = models_df.select("fold_id", *parameters, "n_train").join(
        fold_metrics(fold_examples, spec, predictions), "fold_id"
    )
    output.save("metrics", metrics)
    return predictions


def fit_final_direction_model(
    examples: DataFrame,
    warehouse: Warehouse,
    feature_set: FeatureSet = POINT_IN_TIME_FEATURES,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit and publish a logistic direction model on all examples. The output is empty unless both classes occur."""
    models = fit_logistic(
        assign_single_training_fold(examples),
        feature_set.names,
        DIRECTION_LABEL,
        penalty,
    )
    valid_models = {
        fold_id: model
        for fold_id, model in models.items()
        if math.isfinite(model.intercept)
    }
    parameters = {
        "feature_set_version": lit(feature_set.version),
        "penalty": lit(penalty),
    }
    models_df = (
        model_table(warehouse.spark, valid_models)
        .drop("fold_id")
        .withColumns(parameters)
    )
    return warehouse.save("models/direction", models_df)


def model_terms(models: DataFrame) -> DataFrame:
    """Explode saved models into one row per term. ``center`` and ``spread`` are null for the intercept."""
    terms = arrays_zip(
        array_append("inputs", "intercept").alias("term"),
        col("centers").alias("center"),
        col("spreads").alias("spread"),
        array_append("weights", col("intercept")).alias("weight"),
    )
    term_rows = models.select(col("n_train").alias("n_rows"), inline(terms))
    return term_rows.select("term", "n_rows", "center", "spread", "weight")
