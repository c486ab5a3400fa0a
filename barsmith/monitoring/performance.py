"""Model performance metrics. Every function takes predictions joined with their outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from barsmith.functions.neighbours import WindowAccessor
from barsmith.functions.times import utc_date, utc_month
from barsmith.monitoring.profiles import QUANTILE_ACCURACY
from barsmith.operators.joins import join_lookup
from barsmith.operators.windows import (
    running_sum,
    with_neighbours,
    with_window_aggregates,
)
from barsmith.storage.scratch import materialize


def rolling_error(predictions: DataFrame, length: int = 20) -> DataFrame:
    """Add ``rolling_mae``, a model's mean absolute error over its last ``length`` predictions for the symbol."""

    def compute_rolling_mae(window: WindowAccessor) -> dict[str, Column]:
        return {"rolling_mae": window.history("_error").mean(length)}

    errors = materialize(predictions).withColumn("_error", _absolute_error())
    return with_neighbours(
        errors, ["symbol", "model_id"], ["event_ts"], compute_rolling_mae
    ).drop("_error")


def daily_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean prediction, mean outcome and mean absolute error per model and UTC day."""
    return predictions.groupBy(
        "model_id", utc_date(col("event_ts")).alias("event_date")
    ).agg(
        count("*").alias("n_rows"),
        *_prediction_and_outcome_means(),
        avg(_absolute_error()).alias("mae"),
    )


def direction_quality(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, Brier score and exact ROC AUC per direction model and UTC month.

    Predictions outside [0, 1] are not probabilities and are ignored. AUC is derived from a cumulative count
    of negative outcomes over the distinct predicted values, which avoids pairwise comparisons.
    """
    predicted = col("predicted")
    positives = col("rises")
    negatives = col("falls")
    counts = (
        predictions.filter(predicted.between(0, 1))
        .groupBy("model_id", utc_month(col("event_ts")).alias("month"), predicted)
        .agg(F.sum("outcome").alias("rises"), F.sum(1 - col("outcome")).alias("falls"))
    )
    cumulative = with_window_aggregates(
        materialize(counts),
        ["model_id", "month"],
        ["predicted"],
        {"reached": running_sum(negatives)},
    )
    n_rows = F.sum(positives + negatives)
    return cumulative.groupBy("model_id", "month").agg(
        n_rows.cast("long").alias("n_rows"),
        (F.sum(when(predicted > 0.5, positives).otherwise(negatives)) / n_rows).alias(
            "accuracy"
        ),
        (
            F.sum(positives * (1 - predicted) ** 2 + negatives * predicted**2) / n_rows
        ).alias("brier"),
        try_divide(
            F.sum(positives * (col("reached") - negatives / 2)),
            F.sum(positives) * F.sum(negatives),
        ).alias("auc"),
    )


def calibration_bins(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare each model's predictions with outcomes in quantile bins of roughly equal size.

    Only the bin edges are approximate; the statistics within each bin are exact.
    """
    predictions = materialize(predictions.select("model_id", "predicted", "outcome"))
    fractions = [k / n_bins for k in range(1, n_bins)]
    quantiles = percentile_approx("predicted", fractions, QUANTILE_ACCURACY)
    edges = predictions.groupBy("model_id").agg(quantiles.alias("edges"))
    edges_below = [
        (col("edges")[k] < col("predicted")).cast("int") for k in range(n_bins - 1)
    ]
    return (
        join_lookup(predictions, materialize(edges), ["model_id"])
        .groupBy("model_id", sum(edges_below, lit(1)).alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            F.min("predicted").alias("min_predicted"),
            F.max("predicted").alias("max_predicted"),
            *_prediction_and_outcome_means(),
        )
    )


def _absolute_error() -> Column:
    return F.abs(col("predicted") - col("outcome"))


def _prediction_and_outcome_means() -> list[Column]:
    return [
        avg("predicted").alias("mean_predicted"),
        avg("outcome").alias("mean_outcome"),
    ]
