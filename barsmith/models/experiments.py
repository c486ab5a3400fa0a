"""Experiments on the linear volatility model. All runs of an experiment reuse the same sufficient statistics."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    min_by,
    regr_intercept,
    regr_slope,
    stddev_pop,
    struct,
)

from barsmith.models.examples import TEST, TRAIN, has_role
from barsmith.models.linear import MODEL_FIELDS, fold_moments
from barsmith.operators.joins import join_lookup
from barsmith.operators.small_tables import create_local_table
from barsmith.schemas import ABS_RETURN_LABEL
from barsmith.storage.scratch import materialize

NO_ABLATION = "none"

_RUN_SCHEMA = (
    "fold_id bigint, penalty double, left_out string, n_test bigint, train_rmse double, test_rmse double, "
    + MODEL_FIELDS
)


def run_ridge_experiments(
    fold_examples: DataFrame,
    features: Sequence[str],
    penalties: Sequence[float],
    ablated_features: Sequence[str | None] = (None,),
    *,
    keep_untested: bool = False,
) -> DataFrame:
    """Fit a ridge model for every fold, penalty and ablated feature, and return the weights and errors.

    Folds without training examples are skipped, as are those without test examples unless ``keep_untested`` is set.
    """
    runs = []
    for fold, moments_by_role in fold_moments(
        fold_examples, features, ABS_RETURN_LABEL
    ).items():
        if TEST not in moments_by_role and not keep_untested:
            continue
        train = moments_by_role[TRAIN]
        test = moments_by_role.get(TEST)
        for penalty, feature in product(penalties, ablated_features):
            model = train.fit_ridge(penalty, without=feature)
            metrics = (
                test.n_rows if test else 0,
                train.rmse(model),
                test.rmse(model) if test else None,
            )
            runs.append(
                (
                    fold,
                    float(penalty),
                    feature or NO_ABLATION,
                    *metrics,
                    *model.as_row(),
                )
            )
    return create_local_table(fold_examples.sparkSession, runs, _RUN_SCHEMA)


def search_penalty(
    fold_examples: DataFrame, features: Sequence[str], penalties: Sequence[float]
) -> DataFrame:
    """Grid search over ``penalties``. ``best`` flags the lowest mean test RMSE; ties go to the larger penalty."""
    runs = run_ridge_experiments(fold_examples, features, penalties)
    errors = runs.groupBy("penalty").agg(avg("test_rmse").alias("error"))
    best_penalty = errors.agg(
        min_by("penalty", struct("error", -col("penalty")))
    ).first()[0]
    return runs.withColumn("best", col("penalty").eqNullSafe(best_penalty))


def ablate_features(
    fold_examples: DataFrame, features: Sequence[str], penalty: float
) -> DataFrame:
    """Fit with all features, then without each in turn. The increase in error measures the feature's importance."""
    return run_ridge_experiments(fold_examples, features, [penalty], [None, *features])


def fit_per_symbol_regressions(
    fold_examples: DataFrame,
    feature: str,
    min_examples: int = 30,
    min_stddev: float = 1e-9,
) -> DataFrame:
    """Fit and evaluate an OLS regression of the next absolute return on one feature, per fold and symbol.

    Both steps are distributed aggregations, so a long series is never collected into a single task.
    """
    keys = ["fold_id", "symbol"]
    x, y = col(feature), col(ABS_RETURN_LABEL)
    fits = (
        fold_examples.filter(has_role(TRAIN))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_train"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("slope"),
            stddev_pop(x).alias("deviation"),
        )
    )
    is_valid = (col("n_train") >= min_examples) & (col("deviation") > min_stddev)
    models = materialize(fits.filter(is_valid).drop("deviation"))
    abs_error = F.abs(col("intercept") + col("slope") * x - y)
    test_metrics = (
        join_lookup(
            fold_examples.filter(has_role(TEST)).select(*keys, x, y), models, keys
        )
        .groupBy(*keys)
        .agg(count("*").alias("n_test"), avg(abs_error).alias("test_mae"))
    )
    return models.join(test_metrics, keys, "left").fillna({"n_test": 0})
