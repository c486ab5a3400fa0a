"""Compare a point-in-time backtest with a hindsight backtest to measure the effect of late and restated bars."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    get,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from barsmith.contracts.acceptance import get_bar_versions, filter_valid_bars
from barsmith.features.definitions import POINT_IN_TIME_FEATURES, FeatureSet
from barsmith.functions.scalar import any_of, column, null_to_false
from barsmith.models.examples import (
    TEST,
    TRAIN,
    assign_folds,
    build_examples_single_pass,
    has_role,
)
from barsmith.models.experiments import run_ridge_experiments
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import VersionedRows
from barsmith.schemas import ABS_RETURN_LABEL, BAR_KEY, BAR_PRECEDENCE
from barsmith.storage.scratch import materialize, scratch_scope
from barsmith.storage.warehouse import Warehouse

BACKTEST_MODELS = "backtest/models"
KNOWN, HINDSIGHT = "known", "hindsight"

_COUNTS = ("n_known", "n_hindsight", "n_added", "n_removed", "n_changed", "n_test")


def run_backtest(
    deliveries: DataFrame,
    folds: DataFrame,
    warehouse: Warehouse,
    feature_set: FeatureSet = POINT_IN_TIME_FEATURES,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit ridge models on each fold's point-in-time and hindsight examples, and evaluate both on the same test set.

    Model weights and errors are saved to ``backtest/models``. The result has one row per fold, with the counts from
    :func:`training_set_changes` and both test errors. An error is null if there are no training or test examples.

    Only :func:`revised_symbols` are rebuilt and compared, starting at their first late bar. All other bars before a
    test period were final when it began, so their point-in-time and hindsight examples are identical.
    """
    with scratch_scope(warehouse.spark):
        revised = materialize(revised_symbols(deliveries, folds))
        examples = join_lookup(
            build_examples_single_pass(get_bar_versions(deliveries), feature_set),
            revised,
            ["symbol"],
            "left",
        )
        fold_examples = assign_folds(materialize(examples.drop("by_start")), folds)
        fold_index = array_position("by_fold.fold_id", col("fold_id")).cast("int") - 1
        is_revised = null_to_false(
            col("label_ts") >= get("by_fold.first_late", fold_index)
        )
        hindsight = fold_examples.drop("by_fold")
        train_set = fold_examples.filter(has_role(TRAIN))
        unaffected, affected = (
            train_set.filter(condition).drop("by_fold")
            for condition in (~is_revised, is_revised)
        )
        rebuilt = materialize(
            known_training_examples(deliveries, folds, feature_set, only=revised)
        )
        point_in_time = rebuilt.unionByName(unaffected)
        test_set = hindsight.filter(has_role(TEST))
        runs = (
            run_ridge_experiments(
                dataset, feature_set.names, [penalty], keep_untested=True
            ).withColumn("basis", lit(basis))
            for basis, dataset in {
                KNOWN: point_in_time.unionByName(test_set),
                HINDSIGHT: hindsight,
            }.items()
        )
        models = warehouse.save(BACKTEST_MODELS, reduce(DataFrame.union, runs))
        metrics = [
            training_set_changes(
                rebuilt, affected, [*feature_set.names, ABS_RETURN_LABEL]
            ),
            unaffected.groupBy("fold_id").agg(count("*").alias("n_settled")),
            test_set.groupBy("fold_id").agg(count("*").alias("n_test")),
            models.groupBy("fold_id")
            .pivot("basis", [KNOWN, HINDSIGHT])
            .agg(first("test_rmse")),
        ]
        report = reduce(
            lambda left, right: left.join(right, "fold_id", "left"),
            metrics,
            folds.select("fold_id"),
        )
        rmse_cols = (col(basis).alias(f"{basis}_rmse") for basis in (KNOWN, HINDSIGHT))
        train_sizes = {
            name: col(name) + col("n_settled") for name in ("n_known", "n_hindsight")
        }
        report = report.fillna(0, [*_COUNTS, "n_settled"]).withColumns(train_sizes)
        return warehouse.save(
            "backtest/report", report.select("fold_id", *_COUNTS, *rmse_cols)
        )


def revised_symbols(deliveries: DataFrame, folds: DataFrame) -> DataFrame:
    """Return ``first_late``, the event time of the earliest late bar, for each symbol and test period.

    A bar is late if it precedes the test start but was ingested after it. The times are collected per symbol in
    the ``by_fold`` and ``by_start`` arrays. Symbols and test periods without late bars are omitted.
    """
    test_start = col("test_start")
    first_late_times = (
        filter_valid_bars(deliveries)
        .withColumn("test_start", explode(_test_starts(folds)))
        .filter((col("event_ts") < test_start) & (col("ingested_at") > test_start))
        .groupBy("symbol", test_start)
        .agg(F.min("event_ts").alias("first_late"))
    )
    array_keys = {"by_fold": "fold_id", "by_start": "test_start"}
    return (
        join_lookup(
            first_late_times, folds.select("fold_id", test_start), ["test_start"]
        )
        .groupBy("symbol")
        .agg(
            *(
                collect_set(struct(key_col, "first_late")).alias(name)
                for name, key_col in array_keys.items()
            )
        )
    )


def known_training_examples(
    deliveries: DataFrame,
    folds: DataFrame,
    feature_set: FeatureSet,
    only: DataFrame | None = None,
) -> DataFrame:
    """Build each fold's point-in-time training examples from the rows ingested by its test start.

    Each test start gets its own series, and all are built in one shuffle. Bars at or after the test start are
    excluded, since their labels would not be available in time. If ``only`` is the result of
    :func:`revised_symbols`, return just the examples whose label time is at or after the first late bar.
    """
    valid_bars = filter_valid_bars(deliveries)
    test_start = col("test_start")
    if only is None:
        exploded = valid_bars.withColumn("test_start", explode(_test_starts(folds)))
        exploded = exploded.withColumn("first_late", lit(None).cast("timestamp"))
    else:
        exploded = join_lookup(
            valid_bars, only.select("symbol", "by_start"), ["symbol"]
        )
        exploded = exploded.select("*", inline("by_start")).drop("by_start")
    versions = exploded.filter(
        (col("ingested_at") <= test_start) & (col("event_ts") < test_start)
    )
    group_cols = ["test_start", "first_late"]
    examples = build_examples_single_pass(
        VersionedRows(versions, [*group_cols, *BAR_KEY], BAR_PRECEDENCE),
        feature_set,
        within=group_cols,
    )
    return (
        join_lookup(
            examples,
            folds.select("fold_id", "train_start", "test_start"),
            ["test_start"],
        )
        .filter(
            (col("event_ts") >= col("train_start"))
            & ~null_to_false(col("label_ts") < col("first_late"))
        )
        .withColumn("role", lit(TRAIN))
        .drop("train_start", *group_cols)
    )


def training_set_changes(
    point_in_time: DataFrame,
    hindsight: DataFrame,
    value_cols: Sequence[str],
    atol: float = 1e-8,
    rtol: float = 1e-5,
) -> DataFrame:
    """Count, per fold, the examples in each set and those that hindsight adds, removes or changes in ``value_cols``."""
    join_keys = ["fold_id", *BAR_KEY]
    old = col(KNOWN)
    new = col(HINDSIGHT)
    value_struct = struct(*map(column, value_cols))
    is_changed = any_of(
        F.abs(new[name] - old[name]) > atol + rtol * F.abs(old[name])
        for name in value_cols
    )
    joined = point_in_time.select(*join_keys, value_struct.alias(KNOWN)).join(
        hindsight.select(*join_keys, value_struct.alias(HINDSIGHT)), join_keys, "full"
    )
    return joined.groupBy("fold_id").agg(
        count(old).alias("n_known"),
        count(new).alias("n_hindsight"),
        count_if(old.isNull()).alias("n_added"),
        count_if(new.isNull()).alias("n_removed"),
        count_if(is_changed).alias("n_changed"),
    )


def _test_starts(folds: DataFrame) -> Column:
    starts = sorted(
        start
        for (start,) in folds.select(unix_micros("test_start")).distinct().collect()
    )
    return array(*(timestamp_micros(lit(start)) for start in starts)).cast(
        "array<timestamp_ltz>"
    )
