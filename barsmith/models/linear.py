"""Ridge and logistic regression for all folds at once.

A linear model needs only the cross-product sums of its inputs. Spark computes them for every fold in one
aggregation, leaving a small linear system to solve per fold. Any number of penalties and feature subsets
therefore cost one pass over the examples, whereas fitting a separate estimator would take several passes
per model. The sums are fetched to the driver one partition at a time, so this scales to any number of folds.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from barsmith.functions.scalar import as_double, logistic
from barsmith.models.examples import TEST, TRAIN, has_role
from barsmith.operators.joins import join_lookup
from barsmith.operators.small_tables import create_local_table

MODEL_FIELDS = (
    "n_train bigint, inputs array<string>, centers array<double>, spreads array<double>, "
    "target_mean double, intercept double, weights array<double>"
)

_NEWTON_TOLERANCE = 1e-5
_MAX_NEWTON_PASSES = 200


@dataclass(frozen=True)
class ScalerStats:
    """A fold's training means (``centers``) and population standard deviations (``spreads``, 0 if constant)."""

    n_train: int
    inputs: tuple[str, ...]
    centers: np.ndarray
    spreads: np.ndarray
    target_mean: float

    @property
    def factors(self) -> np.ndarray:
        """The scaling factor for each centred input, or 0 for a constant input."""
        return np.divide(
            1.0, self.spreads, out=np.zeros_like(self.spreads), where=self.spreads > 0
        )


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per standardised input."""

    scale: ScalerStats
    intercept: float
    weights: np.ndarray

    def as_row(self) -> tuple:
        """Return the model as a tuple matching :data:`MODEL_FIELDS`."""
        scaler = self.scale
        arrays = (list(scaler.inputs), scaler.centers.tolist(), scaler.spreads.tolist())
        return (
            scaler.n_train,
            *arrays,
            scaler.target_mean,
            float(self.intercept),
            self.weights.tolist(),
        )

    def on_raw_inputs(self) -> tuple[float, dict[str, float]]:
        """Return the equivalent intercept and weights for unstandardised inputs."""
        weights = self.weights * self.scale.factors
        return float(self.intercept - weights @ self.scale.centers), dict(
            zip(self.scale.inputs, weights.tolist())
        )


@dataclass(frozen=True)
class Moments:
    """Mean cross-products of the terms (1, standardised inputs, centred target) over a set of examples."""

    scale: ScalerStats
    n_rows: int
    products: np.ndarray

    def fit_ridge(self, penalty: float, without: str | None = None) -> LinearModel:
        """Fit from training moments, minimising mean squared error plus ``penalty`` times the squared weights."""
        selected = np.array(
            [index for index, name in enumerate(self.scale.inputs) if name != without],
            dtype=int,
        )
        gram = self.products[np.ix_(selected + 1, selected + 1)] + penalty * np.eye(
            len(selected)
        )
        weights = np.zeros(len(self.scale.inputs))
        weights[selected] = np.linalg.solve(gram, self.products[selected + 1, -1])
        return LinearModel(self.scale, self.scale.target_mean, weights)

    def rmse(self, model: LinearModel) -> float:
        """Return the model's root mean squared error on these examples."""
        residual = np.array(
            [model.intercept - self.scale.target_mean, *model.weights, -1.0]
        )
        return math.sqrt(max(residual @ self.products @ residual, 0.0))


def fit_scales(
    dealt: DataFrame, inputs: Sequence[str], target: str
) -> dict[int, ScalerStats]:
    """Compute scaler statistics for each fold that has training examples."""
    input_cols = [as_double(name) for name in inputs]
    stddev_exprs = [
        when(F.min(col) < F.max(col), stddev_pop(col)).otherwise(0.0)
        for col in input_cols
    ]
    summary = (
        dealt.filter(has_role(TRAIN))
        .groupBy("fold_id")
        .agg(
            count("*"), array(*map(avg, input_cols)), array(*stddev_exprs), avg(target)
        )
    )
    return {
        fold: ScalerStats(
            n_train, tuple(inputs), np.array(means), np.array(stddevs), target_mean
        )
        for fold, n_train, means, stddevs, target_mean in summary.toLocalIterator()
    }


def fold_moments(
    dealt: DataFrame, inputs: Sequence[str], target: str
) -> dict[int, dict[str, Moments]]:
    """Compute each fold's training and test moments, standardising both with its training statistics."""
    scalers = fit_scales(dealt, inputs, target)
    standardised = _standardise_and_score(
        dealt.filter(F.col("role").isin(TRAIN, TEST)), inputs, _init_models(scalers)
    )
    terms = ["1D", *_term_names(inputs), "_target"]
    sums = (
        standardised.withColumn("_target", F.col(target) - F.col("_mean"))
        .groupBy("fold_id", "role")
        .agg(count("*"), _product_sums(terms))
    )
    moments: dict[int, dict[str, Moments]] = {fold: {} for fold in sorted(scalers)}
    for fold, role, n_rows, products in sums.toLocalIterator():
        moments[fold][role] = Moments(
            scalers[fold], n_rows, _to_symmetric_matrix(products, len(terms)) / n_rows
        )
    return moments


def fit_ridge(
    dealt: DataFrame, inputs: Sequence[str], target: str, penalty: float
) -> dict[int, LinearModel]:
    """Fit a ridge regression on the training examples of each fold."""
    moments = fold_moments(dealt.filter(has_role(TRAIN)), inputs, target)
    return {
        fold: moments_by_role[TRAIN].fit_ridge(penalty)
        for fold, moments_by_role in moments.items()
    }


def fit_logistic(
    dealt: DataFrame, inputs: Sequence[str], target: str, penalty: float
) -> dict[int, LinearModel]:
    """Minimise each fold's mean log loss plus ``penalty`` times the squared weights, using Newton's method.

    Each pass over the examples runs one iteration for every fold that has not converged. A fold with a single
    class gets an infinite intercept, so it always predicts that class.
    """
    scalers = fit_scales(dealt, inputs, target)
    solvers = {fold: _NewtonSolver(scaler, penalty) for fold, scaler in scalers.items()}
    terms = ["1D", *_term_names(inputs)]
    score = F.col("score")
    probability = logistic(F.col("score"))
    derivatives = {
        "_error": probability - F.col(target),
        "_curvature": probability * (1 - probability),
    }
    log_loss = (
        greatest(score, lit(0.0)) + log1p(exp(-F.abs(score))) - F.col(target) * score
    )
    gradient = array(*(expr(f"sum(_error * {term})") for term in terms))
    agg_exprs = [F.sum(log_loss), gradient, _product_sums(terms, weight="_curvature")]

    for _ in range(_MAX_NEWTON_PASSES):
        trial_models = {
            fold: solver.model
            for fold, solver in solvers.items()
            if not solver.converged
        }
        if not trial_models:
            return {fold: solver.model for fold, solver in solvers.items()}
        scored = _standardise_and_score(
            dealt.filter(has_role(TRAIN)), inputs, trial_models
        ).withColumns(derivatives)
        for fold, loss_sum, gradient_sum, hessian_sum in (
            scored.groupBy("fold_id").agg(*agg_exprs).toLocalIterator()
        ):
            solvers[fold].advance(
                loss_sum,
                np.array(gradient_sum),
                _to_symmetric_matrix(hessian_sum, len(terms)),
            )
    raise RuntimeError(
        f"logistic regression did not converge in {_MAX_NEWTON_PASSES} passes"
    )


def with_score(
    dealt: DataFrame, inputs: Sequence[str], models: Mapping[int, LinearModel]
) -> DataFrame:
    """Add a ``score`` column using each fold's model, dropping folds that have no model."""
    return _standardise_and_score(dealt, inputs, models).select(*dealt.columns, "score")


def model_table(spark: SparkSession, models: Mapping[int, LinearModel]) -> DataFrame:
    """Return one row per fold with its model's coefficients and scaler statistics."""
    rows = [(fold, *model.as_row()) for fold, model in models.items()]
    return create_local_table(spark, rows, f"fold_id bigint, {MODEL_FIELDS}")


class _NewtonSolver:
    """Newton solver for one fold's logistic model. Backtracks by halving any step that increases the loss."""

    def __init__(self, scaler: ScalerStats, penalty: float) -> None:
        self._scale = scaler
        self._penalties = np.array([0.0] + [penalty] * len(scaler.inputs))
        base_rate = scaler.target_mean
        self.converged = base_rate in (0.0, 1.0)
        log_odds = (
            math.copysign(math.inf, base_rate - 0.5)
            if self.converged
            else math.log(base_rate / (1 - base_rate))
        )
        self._best = np.array([log_odds] + [0.0] * len(scaler.inputs))
        self._best_loss = math.inf
        self._step = np.zeros_like(self._best)

    @property
    def model(self) -> LinearModel:
        """The next model to evaluate, or the final model once converged."""
        trial = self._best + self._step
        return LinearModel(self._scale, trial[0], trial[1:])

    def advance(
        self, loss_sum: float, gradient_sum: np.ndarray, hessian_sum: np.ndarray
    ) -> None:
        """Run one iteration, given the loss, gradient and Hessian at :attr:`model` summed over the training set."""
        trial = self._best + self._step
        n_train = self._scale.n_train
        loss = loss_sum / n_train + self._penalties @ trial**2
        if loss > self._best_loss and not math.isclose(
            loss, self._best_loss, rel_tol=1e-11
        ):
            self._step /= 2
            return
        gradient = gradient_sum / n_train + 2 * self._penalties * trial
        hessian = hessian_sum / n_train + 2 * np.diag(self._penalties)
        self._best, self._best_loss, self._step = (
            trial,
            loss,
            -np.linalg.solve(hessian, gradient),
        )
        self.converged = bool(np.abs(self._step).max() < _NEWTON_TOLERANCE)


def _init_models(scalers: Mapping[int, ScalerStats]) -> dict[int, LinearModel]:
    return {
        fold: LinearModel(scaler, 0.0, np.zeros(len(scaler.inputs)))
        for fold, scaler in scalers.items()
    }


def _term_names(inputs: Sequence[str]) -> list[str]:
    return [f"_z{index}" for index in range(len(inputs))]


def _standardise_and_score(
    dealt: DataFrame, inputs: Sequence[str], models: Mapping[int, LinearModel]
) -> DataFrame:
    """Join each example to its fold's model and add the standardised inputs and the ``score``."""
    terms = _term_names(inputs)
    fields = [
        "_mean",
        "_intercept",
        *(
            f"{term}_{suffix}"
            for suffix in ("center", "factor", "weight")
            for term in terms
        ),
    ]
    rows = [
        (
            fold,
            model.scale.target_mean,
            model.intercept,
            *model.scale.centers,
            *model.scale.factors,
            *model.weights,
        )
        for fold, model in models.items()
    ]
    params = create_local_table(
        dealt.sparkSession,
        rows,
        ", ".join(["fold_id bigint", *(f"{name} double" for name in fields)]),
    )
    standardised = {
        term: (as_double(name) - F.col(f"{term}_center")) * F.col(f"{term}_factor")
        for term, name in zip(terms, inputs)
    }
    score = expr(
        " + ".join(["_intercept", *(f"{term}_weight * {term}" for term in terms)])
    )
    return (
        join_lookup(dealt, params, ["fold_id"], size=len(rows))
        .withColumns(standardised)
        .withColumn("score", score)
    )


def _product_sums(terms: Sequence[str], weight: str = "1D") -> Column:
    """Aggregate the upper triangle of the weighted cross-product matrix, in row-major order."""
    sums = (
        f"sum({weight} * {left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    )
    return expr(f"array({', '.join(sums)})").alias("products")


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
