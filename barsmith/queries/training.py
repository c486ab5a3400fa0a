"""Walk-forward evaluation: folds, baselines, models and experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barsmith.features.definitions import POINT_IN_TIME_FEATURES
from barsmith.models.baselines import compute_ewma_forecasts, evaluate_naive_baselines
from barsmith.models.examples import (
    assign_folds,
    build_examples_single_pass,
    summarize_folds,
)
from barsmith.models.experiments import (
    ablate_features,
    fit_per_symbol_regressions,
    search_penalty,
)
from barsmith.models.garch import fit_garch
from barsmith.models.walk_forward import DIRECTION_MODEL, VOLATILITY_MODEL
from barsmith.plans.backtest import run_backtest
from barsmith.plans.training import (
    fit_final_direction_model,
    model_terms,
    run_walk_forward,
)
from barsmith.queries import shared_sql as sql
from barsmith.queries.inputs import InputTables
from barsmith.schemas import DIRECTION_LABEL
from barsmith.storage.warehouse import Warehouse

FOLD_EXAMPLES = f"""{sql.EXAMPLES},
dealt AS (
    SELECT fold_id, examples.*, target_next_day_abs_return AS y,
           CASE WHEN event_ts >= test_start THEN 'test' WHEN label_ts < test_start THEN 'train'
                ELSE 'purged' END AS role
    FROM examples JOIN eval_folds
      ON (event_ts >= train_start AND event_ts < test_start) OR (event_ts >= test_start AND event_ts < test_end))"""


def walk_forward_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each example's fold and role (train, test or purged), and summarise the splits."""
    inputs = InputTables(spark, data_dir)
    examples = build_examples_single_pass(inputs.bars()).select(
        "event_ts", "symbol", "label_ts"
    )
    return summarize_folds(
        Warehouse.temporary(spark).save(
            "walk_forward/splits", assign_folds(examples, inputs.folds())
        )
    )


WALK_FORWARD_SPLITS_SQL = f"""
WITH {FOLD_EXAMPLES}
SELECT fold_id, role, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, max(label_ts) AS last_label_ts
FROM dealt GROUP BY ALL"""


def naive_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold MAE and RMSE for the naive baselines that models must outperform."""
    return evaluate_naive_baselines(InputTables(spark, data_dir).fold_examples())


NAIVE_BASELINE_SCORES_SQL = f"""
WITH {FOLD_EXAMPLES},
training AS (
    SELECT fold_id, count(*) AS n_train, avg(y) AS mean_move, avg(target_next_day_direction) AS share
    FROM dealt WHERE role = 'train' GROUP BY fold_id),
errors AS (
    SELECT fold_id, n_train, unnest(['train_mean', 'last_move', 'recent_volatility', 'up_share']) AS baseline,
           unnest([mean_move - y, abs(return_1d) - y, rolling_volatility_5d - y,
                   share - target_next_day_direction]) AS miss
    FROM dealt JOIN training USING (fold_id) WHERE role = 'test')
SELECT fold_id, baseline, n_train, count(*) AS n_test, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY ALL"""


def volatility_model_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a volatility model for each fold, and predict the fold's test period."""
    examples = InputTables(spark, data_dir).fold_examples()
    return run_walk_forward(examples, VOLATILITY_MODEL, Warehouse.temporary(spark))


def direction_model_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a direction classifier for each fold, and predict the fold's test period."""
    examples = InputTables(spark, data_dir).fold_examples()
    return run_walk_forward(
        examples, DIRECTION_MODEL, Warehouse.temporary(spark)
    ).select(
        "fold_id",
        "event_ts",
        "symbol",
        DIRECTION_LABEL,
        col("predicted").alias("probability_up"),
        (col("predicted") > 0.5).cast("long").alias("predicted_direction"),
    )


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
) -> DataFrame:
    """Grid-search the linear volatility model's ridge penalty on every fold, save the runs, and flag the best."""
    runs = search_penalty(
        InputTables(spark, data_dir).fold_examples(),
        POINT_IN_TIME_FEATURES.names,
        penalties,
    )
    saved_runs = Warehouse.temporary(spark).save("experiments/penalties", runs)
    return saved_runs.select(
        "fold_id", "penalty", "n_train", "n_test", "train_rmse", "test_rmse", "best"
    )


def as_known_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain each fold on only the bars available at the start of its test period, and measure look-ahead bias."""
    inputs = InputTables(spark, data_dir)
    return run_backtest(inputs.deliveries(), inputs.folds(), Warehouse.temporary(spark))


def feature_ablation(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Compute the linear volatility model's per-fold RMSE with each feature left out in turn."""
    runs = ablate_features(
        InputTables(spark, data_dir).fold_examples(),
        POINT_IN_TIME_FEATURES.names,
        penalty,
    )
    return runs.select("fold_id", "left_out", "train_rmse", "test_rmse")


def per_symbol_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next absolute return on rolling volatility per symbol and fold, and report the test error."""
    return fit_per_symbol_regressions(
        InputTables(spark, data_dir).fold_examples(), "rolling_volatility_5d"
    )


PER_SYMBOL_VOLATILITY_MODELS_SQL = f"""
WITH {FOLD_EXAMPLES},
lines AS (
    SELECT fold_id, symbol, count(*) AS n_train, regr_intercept(y, rolling_volatility_5d) AS intercept,
           regr_slope(y, rolling_volatility_5d) AS slope
    FROM dealt WHERE role = 'train' GROUP BY ALL HAVING n_train >= 30 AND stddev_pop(rolling_volatility_5d) > 1e-9)
SELECT lines.*, count(y) AS n_test, avg(abs(intercept + slope * rolling_volatility_5d - y)) AS test_mae
FROM lines LEFT JOIN (SELECT * FROM dealt WHERE role = 'test') USING (fold_id, symbol) GROUP BY ALL"""


def direction_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final logistic direction model on all examples, save it, and return its coefficients."""
    return model_terms(
        fit_final_direction_model(
            InputTables(spark, data_dir).stored_examples(), Warehouse.temporary(spark)
        )
    )


def ewma_volatility_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's EWMA forecast of the next absolute return from the symbol's full history to date."""
    return compute_ewma_forecasts(InputTables(spark, data_dir).bars())


EWMA_VOLATILITY_BASELINE_SQL = f"""
WITH RECURSIVE {sql.ACCEPTED},
moves AS MATERIALIZED (
    SELECT event_ts, symbol, row_number() OVER w AS place, abs(close / lag(close) OVER w - 1) AS move,
           abs(lead(close) OVER w / close - 1) AS target_next_day_abs_return
    FROM accepted WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)),
forecasts AS (
    SELECT symbol, place, move AS forecast FROM moves WHERE place = 2
    UNION ALL
    SELECT m.symbol, m.place, 0.94 * f.forecast + 0.06 * m.move
    FROM forecasts f JOIN moves m ON m.symbol = f.symbol AND m.place = f.place + 1)
SELECT event_ts, symbol, forecast, target_next_day_abs_return FROM forecasts JOIN moves USING (symbol, place)"""


def garch_volatility_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) and forecast next-bar volatility for each symbol with enough history."""
    return fit_garch(InputTables(spark, data_dir).bars())
