"""Tests for backtesting, model promotion and staged serving against NumPy ridge models fitted to SQL-built examples."""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest

from barsmith import FeatureSet
from barsmith.cli import main
from barsmith.features.definitions import intraday_return
from barsmith.plans.predictions import run_batch_inference
from barsmith.plans.staged_serving import BARS, PREDICTIONS, StagedServingPipeline
from barsmith.plans.succession import ChampionChallenger
from barsmith.queries import shared_sql as sql
from barsmith.queries.serving import champion_succession, serve_from_feature_store
from barsmith.queries.training import as_known_backtest
from barsmith.schemas import ABS_RETURN_LABEL, DIRECTION_LABEL
from tests.building import (
    SNAPSHOT_SCHEMA,
    day,
    delivery,
    feature_row,
    make_rising_bars,
    make_dataframe,
)
from tests.comparing import collect_rows, run_sql
from tests.crashing import Crash, crash_before_publishing

FEATURES = list(sql.PIT_NAMES)
KEY = ["symbol", "event_ts"]


def load_examples(data_dir: str, as_of: pd.Timestamp | None = None) -> pd.DataFrame:
    bars_sql = (
        "market_bars"
        if as_of is None
        else f"(FROM market_bars WHERE ingested_at <= TIMESTAMPTZ '{as_of}')"
    )
    return run_sql(
        f"WITH {sql.EXAMPLES.replace('market_bars', bars_sql)} FROM examples", data_dir
    ).to_pandas()


def load_folds(data_dir: str) -> list:
    return list(
        run_sql("FROM eval_folds ORDER BY test_start, fold_id", data_dir)
        .to_pandas()
        .itertuples()
    )


def split(examples: pd.DataFrame, fold) -> tuple[pd.DataFrame, pd.DataFrame]:
    train_rows = examples[
        (examples.event_ts >= fold.train_start) & (examples.label_ts < fold.test_start)
    ]
    return (
        train_rows,
        examples[
            (examples.event_ts >= fold.test_start) & (examples.event_ts < fold.test_end)
        ],
    )


def fit_ridge(train_rows: pd.DataFrame) -> Callable[[pd.DataFrame], np.ndarray]:
    x = train_rows[FEATURES].to_numpy()
    y = train_rows[ABS_RETURN_LABEL].to_numpy()
    mean = x.mean(0)
    std = np.where(np.ptp(x, axis=0) > 0, x.std(0), np.inf)
    z = (x - mean) / std
    weights = np.linalg.solve(
        z.T @ z / len(z) + 0.01 * np.eye(len(FEATURES)), z.T @ (y - y.mean()) / len(z)
    )
    return lambda rows: y.mean() + (rows[FEATURES].to_numpy() - mean) / std @ weights


def mse(train_rows: pd.DataFrame, test_rows: pd.DataFrame) -> float:
    return float(
        np.mean((fit_ridge(train_rows)(test_rows) - test_rows[ABS_RETURN_LABEL]) ** 2)
    )


def assert_close(actual, expected: list[tuple]) -> None:
    def approx_if_float(value: object) -> object:
        return pytest.approx(value, rel=1e-7) if isinstance(value, float) else value

    assert sorted(collect_rows(actual)) == [
        tuple(map(approx_if_float, row)) for row in sorted(expected)
    ]


def test_backtest_matches_per_fold_rebuild(spark, tiny_slices, odd_dir):
    all_examples = load_examples(odd_dir)
    value_columns = [*FEATURES, ABS_RETURN_LABEL]
    expected = []
    for fold in load_folds(odd_dir):
        hindsight_rows, test_rows = split(all_examples, fold)
        as_of_rows, _ = split(load_examples(odd_dir, fold.test_start), fold)
        matched = as_of_rows.merge(hindsight_rows, on=KEY)
        old, new = (
            matched[[name + suffix for name in value_columns]].to_numpy()
            for suffix in ("_x", "_y")
        )
        change_counts = (
            len(hindsight_rows) - len(matched),
            len(as_of_rows) - len(matched),
            (~np.isclose(new, old)).any(axis=1).sum(),
        )
        rmses = (
            mse(rows, test_rows) ** 0.5 if len(rows) and len(test_rows) else None
            for rows in (as_of_rows, hindsight_rows)
        )
        expected.append(
            (
                fold.fold_id,
                len(as_of_rows),
                len(hindsight_rows),
                *change_counts,
                len(test_rows),
                *rmses,
            )
        )

    assert all(any(row[index] for row in expected) for index in (3, 4, 5))
    assert_close(as_known_backtest(spark, odd_dir), expected)


def test_promotions_match_sequential_champion_challenger_evaluation(spark, odd_dir):
    all_examples, decisions, champion_id, champion_rows = (
        load_examples(odd_dir),
        [],
        None,
        None,
    )
    for fold in load_folds(odd_dir):
        train_rows, test_rows = split(all_examples, fold)
        if len(train_rows) and len(test_rows):
            challenger_mse = mse(train_rows, test_rows)
            champion_mse = (
                None if champion_id is None else mse(champion_rows, test_rows)
            )
            promoted = champion_id is None or (
                len(test_rows) >= 30 and challenger_mse < 0.999999 * champion_mse
            )
            decisions.append(
                (
                    fold.fold_id,
                    champion_id,
                    len(test_rows),
                    challenger_mse,
                    champion_mse,
                    promoted,
                )
            )
            if promoted:
                champion_id, champion_rows = fold.fold_id, train_rows
    stages = (
        (
            "production"
            if row[0] == champion_id
            else "archived" if row[-1] else "candidate"
        )
        for row in decisions
    )

    assert_close(
        champion_succession(spark, odd_dir),
        [(*row, stage) for row, stage in zip(decisions, stages)],
    )


def test_served_predictions_match_reference_model(spark, odd_dir):
    cutoff = pd.Timestamp("2025-10-01T00:00:00Z")
    examples = load_examples(odd_dir)
    rows = run_sql(
        f"WITH {sql.ACCEPTED} {sql.finite_only(sql.pit_features('accepted'))}", odd_dir
    ).to_pandas()
    rows = rows[rows.event_ts >= cutoff]
    keys = rows[
        ["event_ts", "symbol", "snapshot_id", "feature_set_version"]
    ].itertuples(index=False, name=None)
    expected = dict(zip(keys, fit_ridge(examples[examples.label_ts < cutoff])(rows)))

    actual = collect_rows(serve_from_feature_store(spark, odd_dir))
    assert len(actual) == len(expected) > 0
    assert {row[:4]: row[4] for row in actual} == pytest.approx(
        expected, rel=1e-7, abs=1e-10
    )


def test_ties_and_small_test_sets_keep_champion_and_rerun_is_idempotent(
    spark, warehouse
):
    rng = random.Random(1)
    rows = [feature_row(index, signal=rng.random()) for index in range(140)]
    # The label equals the signal for the first 40 days and 1 - signal afterwards.
    labels = (
        row
        | {
            "label_ts": day(index + 1),
            ABS_RETURN_LABEL: row["signal"] if index < 40 else 1 - row["signal"],
        }
        for index, row in enumerate(rows)
    )
    label_columns_ddl = (
        f"label_ts timestamp, {ABS_RETURN_LABEL} double, {DIRECTION_LABEL} bigint"
    )
    periods = {
        1: (0, 40, 80),
        2: (0, 40, 80),
        3: (40, 80, 109),
        4: (40, 80, 110),
        5: (0, 200, 300),
    }
    boundary_columns = ("train_start", "test_start", "test_end")
    folds = (
        {"fold_id": fold} | dict(zip(boundary_columns, map(day, period)))
        for fold, period in periods.items()
    )
    tables = (
        make_dataframe(spark, rows, SNAPSHOT_SCHEMA),
        make_dataframe(
            spark, labels, f"event_ts timestamp, symbol string, {label_columns_ddl}"
        ),
        make_dataframe(
            spark,
            folds,
            f"fold_id bigint, {sql.render_each('$ timestamp', boundary_columns)}",
        ),
    )
    job = ChampionChallenger(
        warehouse, FeatureSet("v1", {"signal": lambda bars: intraday_return()})
    )

    with crash_before_publishing("succession/registry", after=3), pytest.raises(Crash):
        job.run(*tables)
    assert collect_rows(job.registry.production().select("model_id")) == [(1,)]

    job.run(*tables)
    decisions = job.run(*tables).select(
        "fold_id", "promoted", "champion_new_stage", "final_stage"
    )
    assert sorted(collect_rows(decisions)) == [
        (1, True, None, "archived"),
        (2, False, "production", "candidate"),
        (3, False, "production", "candidate"),
        (4, True, "archived", "production"),
    ]
    assert job.registry.table.current().number == 4
    assert (
        run_batch_inference(
            warehouse.save("rows", tables[0]), job.registry.production(), warehouse
        ).count()
        == 140
    )


def test_serving_stages_run_independently_and_emit_no_predictions_without_model(
    spark, warehouse
):
    early_cutoff_pipeline = StagedServingPipeline(warehouse, day(5))
    early_cutoff_pipeline.store_bars(delivery(spark, make_rising_bars(20)))
    early_cutoff_pipeline.run()
    assert len(warehouse.read(BARS).inputFiles()) > 1
    assert warehouse.read(PREDICTIONS).isEmpty()

    for stage in ("train", "predict"):
        assert (
            main(
                [
                    "serve",
                    "--warehouse",
                    warehouse.root,
                    "--cutoff",
                    "2025-01-16",
                    "--stages",
                    stage,
                ],
                spark,
            )
            == 0
        )
    assert sorted(collect_rows(warehouse.read(PREDICTIONS).select("event_ts"))) == [
        (day(n),) for n in range(15, 20)
    ]
