"""Baseline forecasts that need no training, used to benchmark models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from barsmith.features.labels import label_columns
from barsmith.functions.neighbours import WindowAccessor
from barsmith.models.examples import TEST, TRAIN, has_role
from barsmith.models.walk_forward import error_metrics
from barsmith.operators.decay import with_decayed_sum
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import KeyedRows
from barsmith.operators.windows import with_symbol_windows
from barsmith.schemas import ABS_RETURN_LABEL, DIRECTION_LABEL
from barsmith.storage.scratch import materialize


def evaluate_naive_baselines(fold_examples: DataFrame) -> DataFrame:
    """Compute the test MAE and RMSE of four naive forecasts for each fold with training and test examples."""
    abs_return = col(ABS_RETURN_LABEL)
    direction = col(DIRECTION_LABEL)
    train_stats = (
        fold_examples.filter(has_role(TRAIN))
        .groupBy("fold_id")
        .agg(
            count("*").alias("n_train"),
            avg(abs_return).alias("train_mean"),
            avg(direction).alias("up_share"),
        )
    )
    errors = {
        "train_mean": col("train_mean") - abs_return,
        "last_move": F.abs("return_1d") - abs_return,
        "recent_volatility": col("rolling_volatility_5d") - abs_return,
        "up_share": col("up_share") - direction,
    }
    metrics = [
        struct(lit(name).alias("baseline"), *error_metrics(error))
        for name, error in errors.items()
    ]
    return (
        join_lookup(
            fold_examples.filter(has_role(TEST)), materialize(train_stats), ["fold_id"]
        )
        .groupBy("fold_id", "n_train")
        .agg(count("*").alias("n_test"), array(*metrics).alias("scores"))
        .select("fold_id", "n_train", "n_test", inline("scores"))
        .select("fold_id", "baseline", "n_train", "n_test", "mae", "rmse")
    )


def compute_ewma_forecasts(bars: KeyedRows, decay: float = 0.94) -> DataFrame:
    """Return the EWMA of all absolute returns up to each bar, along with the next absolute return.

    The average is seeded with a symbol's first return, which therefore gets full weight.
    """

    def build_ewma_columns(window: WindowAccessor) -> dict[str, Column]:
        returns = window.history("close").returns()
        weight = when(returns.at(1).isNull(), 1.0).otherwise(1 - decay)
        return {"weighted_move": weight * F.abs(returns.now), **label_columns(window)}

    weighted_returns = with_symbol_windows(bars, build_ewma_columns).filter(
        col("weighted_move").isNotNull()
    )
    ewma_inputs = weighted_returns.select(
        "event_ts", "symbol", "weighted_move", ABS_RETURN_LABEL
    )
    forecasts = with_decayed_sum(
        materialize(ewma_inputs),
        ["symbol"],
        "event_ts",
        "weighted_move",
        decay,
        "forecast",
    )
    return forecasts.select("event_ts", "symbol", "forecast", ABS_RETURN_LABEL)
