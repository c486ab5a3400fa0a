"""Tests for models that cannot be expressed in SQL, using single-machine reference fits and held-out accuracy."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from barsmith.models.examples import assign_single_training_fold, assign_folds
from barsmith.models.linear import fit_logistic, fit_ridge
from barsmith.models.walk_forward import (
    DIRECTION_MODEL,
    VOLATILITY_MODEL,
    predict_test_periods,
    train,
)
from barsmith.plans.training import fit_final_direction_model, run_walk_forward
from barsmith.queries import shared_sql as sql
from barsmith.queries import training
from barsmith.queries.inputs import InputTables
from barsmith.schemas import ABS_RETURN_LABEL, DIRECTION_LABEL
from tests.comparing import assert_same_rows, run_sql

FEATURES = list(sql.PIT_NAMES)


@pytest.fixture(scope="module")
def folds(odd_dir) -> dict[int, tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the training and test examples for each fold that has both."""
    fold_examples = run_sql(
        f"WITH {training.FOLD_EXAMPLES} SELECT * FROM dealt", odd_dir
    ).to_pandas()
    return {
        fold: (rows[rows.role == "train"], rows[rows.role == "test"])
        for fold, rows in fold_examples.groupby("fold_id")
        if {"train", "test"} <= set(rows.role)
    }


@pytest.fixture(scope="module")
def examples(spark, odd_dir):
    return InputTables(spark, odd_dir).stored_examples()


@pytest.fixture(scope="module")
def dealt(spark, odd_dir, examples):
    return assign_folds(examples, InputTables(spark, odd_dir).folds())


def reference_ridge_errors(
    train_rows: pd.DataFrame,
    test_rows: pd.DataFrame,
    features: list[str],
    penalty: float,
) -> list[float]:
    """Return train and test RMSE for ridge, solved as least squares augmented with one penalty row per weight."""

    def build_design_matrix(rows: pd.DataFrame) -> np.ndarray:
        scaled = (rows[features] - train_rows[features].mean()) / train_rows[
            features
        ].std(ddof=0)
        return np.c_[np.ones(len(rows)), scaled]

    penalty_rows = math.sqrt(penalty * len(train_rows)) * np.eye(len(features) + 1)[1:]
    weights = np.linalg.lstsq(
        np.r_[build_design_matrix(train_rows), penalty_rows],
        np.r_[train_rows.y, np.zeros(len(features))],
    )[0]
    return [
        math.sqrt(np.mean((build_design_matrix(rows) @ weights - rows.y) ** 2))
        for rows in (train_rows, test_rows)
    ]


def logistic_gradient(
    design_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    errors = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2) - labels
    return design_matrix.T @ errors / len(labels) + 2 * penalty * np.r_[0, weights[1:]]


def garch_loss_and_forecast(
    squared_returns: list[float], alpha: float, beta: float
) -> tuple[float, float]:
    mean_square = variance = sum(squared_returns) / len(squared_returns)
    loss = 0.0
    for squared_return in squared_returns:
        loss += math.log(variance) + squared_return / variance
        variance = (
            (1 - alpha - beta) * mean_square + alpha * squared_return + beta * variance
        )
    return loss / len(squared_returns), math.sqrt(variance)


def test_penalty_search_matches_least_squares(spark, odd_dir, folds):
    penalties = (0.001, 0.01, 0.1, 1.0)
    errors = {
        (fold, penalty): reference_ridge_errors(*folds[fold], FEATURES, penalty)
        for fold, penalty in product(folds, penalties)
    }
    best_penalty = min(
        penalties, key=lambda penalty: sum(errors[fold, penalty][1] for fold in folds)
    )

    expected = [
        (fold, penalty, *map(len, folds[fold]), *rmses, penalty == best_penalty)
        for (fold, penalty), rmses in errors.items()
    ]
    assert_same_rows(training.ridge_penalty_search(spark, odd_dir), expected)


def test_ablation_matches_least_squares(spark, odd_dir, folds):
    expected = [
        (
            fold,
            dropped_feature,
            *reference_ridge_errors(
                *folds[fold],
                [name for name in FEATURES if name != dropped_feature],
                0.01,
            ),
        )
        for fold, dropped_feature in product(folds, ["none", *FEATURES])
    ]
    assert_same_rows(training.feature_ablation(spark, odd_dir), expected)


def test_final_direction_model_converges_to_optimum(spark, odd_dir):
    rows = run_sql(f"WITH {sql.EXAMPLES} SELECT * FROM examples", odd_dir).to_pandas()
    terms = training.direction_logistic_fit(spark, odd_dir).toPandas().set_index("term")
    means = rows[FEATURES].mean()
    stds = rows[FEATURES].std(ddof=0)
    design_matrix = np.c_[np.ones(len(rows)), (rows[FEATURES] - means) / stds]
    weights = terms.weight[["intercept", *FEATURES]].to_numpy()

    assert list(terms.n_rows) == [len(rows)] * 9
    assert np.allclose(terms.center[FEATURES], means) and np.allclose(
        terms.spread[FEATURES], stds
    )
    assert terms.loc["intercept", ["center", "spread"]].isna().all()
    assert (
        np.abs(
            logistic_gradient(
                design_matrix, rows[DIRECTION_LABEL].to_numpy(), weights, 0.001
            )
        ).max()
        < 1e-8
    )


def test_logistic_fit_handles_rare_separable_class_and_constant_feature(spark):
    rows = pd.DataFrame(
        {"x": [*np.linspace(0, 1, 500), 1e6], "flat": 0.1, "y": [0] * 500 + [1]}
    )
    model = fit_logistic(
        assign_single_training_fold(spark.createDataFrame(rows)),
        ["x", "flat"],
        "y",
        0.001,
    )[0]
    design_matrix = np.c_[
        np.ones(len(rows)),
        (rows.x - rows.x.mean()) / rows.x.std(ddof=0),
        np.zeros(len(rows)),
    ]

    assert model.scale.spreads[1] == 0 and model.weights[1] == 0
    weights = np.r_[model.intercept, model.weights]
    assert (
        np.abs(
            logistic_gradient(design_matrix, rows.y.to_numpy(), weights, 0.001)
        ).max()
        < 1e-8
    )


def test_single_class_yields_constant_predictions_and_no_final_model(
    examples, dealt, warehouse
):
    all_positive = dealt.withColumn(DIRECTION_LABEL, lit(1))
    predictions = predict_test_periods(
        all_positive, DIRECTION_MODEL, train(all_positive, DIRECTION_MODEL)
    )

    assert predictions.select("predicted").distinct().collect() == [(1.0,)]
    assert fit_final_direction_model(
        examples.withColumn(DIRECTION_LABEL, lit(0)), warehouse
    ).isEmpty()


@pytest.mark.parametrize(
    "spec", [VOLATILITY_MODEL, DIRECTION_MODEL], ids=lambda spec: spec.target
)
def test_walk_forward_records_each_fold_and_ignores_test_labels(
    dealt, folds, warehouse, spec
):
    predictions = run_walk_forward(dealt, spec, warehouse)
    metrics = warehouse.read(f"walk_forward/{spec.target}/metrics")
    assert_same_rows(
        metrics.select("fold_id", "n_train", "n_test"),
        [(fold, *map(len, folds[fold])) for fold in folds],
    )

    masked_examples = dealt.withColumn(
        spec.label, when(col("role") == "train", col(spec.label)).otherwise(0)
    )
    masked_predictions = predict_test_periods(
        masked_examples, spec, train(masked_examples, spec)
    )
    assert_same_rows(masked_predictions.drop(spec.label), predictions.drop(spec.label))


def test_volatility_model_outperforms_training_mean_baseline(spark, medium_dir):
    rows = training.volatility_model_walk_forward(spark, medium_dir).toPandas()
    baseline = (
        run_sql(training.NAIVE_BASELINE_SCORES_SQL, medium_dir)
        .to_pandas()
        .query("baseline == 'train_mean'")
    )

    assert len(rows) == baseline.n_test.sum()
    assert rows.predicted.between(0, math.inf, inclusive="left").all()
    assert (rows.predicted - rows[ABS_RETURN_LABEL]).abs().mean() < 0.97 * np.average(
        baseline.mae, weights=baseline.n_test
    )


def test_direction_model_auc_is_above_chance(spark, medium_dir):
    rows = training.direction_model_walk_forward(spark, medium_dir).toPandas()
    is_positive = rows[DIRECTION_LABEL] == 1
    auc = (
        rows.probability_up.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()

    assert auc >= 0.54
    assert (rows.predicted_direction == (rows.probability_up > 0.5)).all()


def test_garch_matches_reference_recursion_and_is_no_worse_than_grid_search(
    spark, tiny_slices, odd_dir
):
    bars = run_sql(
        f"WITH {sql.ACCEPTED} SELECT symbol, close FROM accepted ORDER BY event_ts",
        odd_dir,
    ).to_pandas()
    series_by_symbol = {
        symbol: (rows.close.pct_change()[1:] ** 2).tolist()
        for symbol, rows in bars.groupby("symbol")
    }
    fits = training.garch_volatility_baseline(spark, odd_dir).collect()

    assert sorted(fit.symbol for fit in fits) == [
        name
        for name, squared_returns in series_by_symbol.items()
        if len(squared_returns) >= 100
    ]
    for fit in fits:
        squared_returns = series_by_symbol[fit.symbol]
        grid_losses = [
            garch_loss_and_forecast(squared_returns, a / 20, b / 20)[0]
            for a in range(20)
            for b in range(20 - a)
        ]
        assert (fit.n_returns, fit.mean_square) == pytest.approx(
            (len(squared_returns), np.mean(squared_returns)), rel=1e-9
        )
        assert (fit.loss, fit.next_volatility) == pytest.approx(
            garch_loss_and_forecast(squared_returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.alpha + fit.beta <= 0.999 and fit.loss <= min(grid_losses) + 1e-9


def test_ridge_fit_supports_large_fold_counts(spark):
    columns = [
        "id div 2 AS fold_id",
        "'train' AS role",
        "id % 2 AS x",
        "double(id) AS y",
    ]
    models = fit_ridge(
        spark.range(200_002).selectExpr(*columns), ["x"], "y", penalty=0.0
    )
    assert len(models) == 100_001 and models[100_000].on_raw_inputs() == (
        200_000.0,
        {"x": 1.0},
    )
