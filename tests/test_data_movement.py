"""Test how many rows the jobs shuffle and write. All symbols and prices are synthetic."""

from __future__ import annotations

import random

import numpy
import pytest

from barsmith import POINT_IN_TIME_FEATURES, Warehouse, settings
from barsmith.audits.diff import diff_snapshots, drop_matching_buckets
from barsmith.contracts.acceptance import get_accepted_bars
from barsmith.features.builders import finite_feature_rows
from barsmith.features.labels import compute_labels
from barsmith.models.inference import REGISTRY_SCHEMA
from barsmith.monitoring.drift import ks_drift
from barsmith.operators.joins import bloom_prefilter, anti_join_keys
from barsmith.operators.small_tables import create_local_table
from barsmith.plans.backfill import Backfill
from barsmith.plans.backtest import run_backtest
from barsmith.plans.csv_snapshots import CsvSnapshots
from barsmith.plans.current_bars import CurrentBarStore
from barsmith.plans.refresh import live_features, live_labels
from barsmith.schemas import (
    ABS_RETURN_LABEL,
    BAR_KEY,
    BAR_PRECEDENCE,
    PREDICTION_SCHEMA,
)
from barsmith.sources.csv_files import ExportGranularity, scan_lines
from barsmith.storage.upserts import upsert_latest
from barsmith.streaming import csv_arrivals, ledger, predictions
from barsmith.streaming.batches import run_available_now
from barsmith.streaming.replay import ReplaySource, run_replay
from tests.building import (
    CSV_HEADER,
    SNAPSHOT_SCHEMA,
    GENERATED_AT,
    bar,
    make_bars_df,
    configured,
    day,
    delivery,
    feature_row,
    make_dataframe,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.traffic import recorded_traffic


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_market_bars(days=range(50), n_symbols: int = 10) -> list[dict]:
    rng = random.Random(1)
    keys = [
        (f"S{symbol_index}", day_offset)
        for symbol_index in range(n_symbols)
        for day_offset in days
    ]
    return [
        bar(day_offset, rng.uniform(90, 110), rng.randint(1, 999), symbol=symbol)
        for symbol, day_offset in keys
    ]


def restated(*days: float) -> list[dict]:
    return [
        bar(day_offset, 77.0, symbol="S3", ingested_at=day(400)) for day_offset in days
    ]


@pytest.mark.parametrize("broadcast_rows", ["200000", "8"])
def test_refresh_does_not_shuffle_unchanged_features(spark, warehouse, broadcast_rows):
    features = live_features(warehouse, POINT_IN_TIME_FEATURES, GENERATED_AT)
    features.take(delivery(spark, make_market_bars()))
    updates = restated(25) + make_market_bars(range(60, 80))
    with configured(
        spark, {settings.MAX_BROADCAST_ROWS: broadcast_rows}
    ), recorded_traffic() as metrics:
        features.take(delivery(spark, updates, first_row_id=500))

    assert 0 < metrics.shuffled["return_5d"] <= 60
    bars_df = get_accepted_bars(delivery(spark, make_market_bars() + updates))
    assert_same_rows(
        features.table.read(),
        finite_feature_rows(bars_df, POINT_IN_TIME_FEATURES, GENERATED_AT),
    )


@pytest.mark.parametrize("broadcast_rows", ["1000", "20", "0"])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, broadcast_rows
):
    pairs = [(name, number) for name in ("a", None) for number in (None, *range(200))]
    df = create_local_table(spark, pairs * 2, "name string, number int")
    keys_df = create_local_table(
        spark, [*pairs[::3], *pairs[::6], ("a", 2**40)], "name string, number bigint"
    )
    with configured(spark, {settings.MAX_BROADCAST_ROWS: broadcast_rows}):
        assert_same_rows(
            anti_join_keys(df, keys_df),
            [pair for pair in pairs * 2 if pair not in pairs[::3]],
        )
        assert set(pairs[::3]) <= set(
            collect_rows(bloom_prefilter(df, keys_df, keys_df.columns))
        )


def test_large_rewrite_scales_tasks_by_row_count_and_restores_config(spark, warehouse):
    table = warehouse.dated_table("bars")
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    bars_df = make_bars_df(spark, make_market_bars(range(n_tasks)))
    original_partitions = settings.get_shuffle_partitions(spark)
    with configured(spark, {settings.MAX_TASK_ROWS: "10"}):
        with settings.tasks_for(spark, bars_df.count()):
            assert bars_df.distinct().rdd.getNumPartitions() == n_tasks
        table.rewrite(bars_df.distinct(), table.sizes_of(bars_df))

    assert (
        settings.get_shuffle_partitions(spark),
        bars_df.distinct().rdd.getNumPartitions(),
    ) == (original_partitions, 1)
    assert_same_rows(table.read(), bars_df)


def test_daily_errors_shuffle_only_labels_for_predicted_months_and_symbols(
    spark, warehouse
):
    prediction = {
        "prediction_id": 1,
        "model_id": 1,
        "symbol": "S0",
        "event_ts": day(40),
        "predicted": 0.0,
    }
    prediction_source = ReplaySource(
        make_dataframe(spark, [prediction | {"scored_at": day(41)}], PREDICTION_SCHEMA),
        "prediction_id",
    )
    bar_source = ReplaySource(delivery(spark, make_market_bars()), "row_id")
    registry_df = make_dataframe(
        spark, [{"model_id": 1, "target": "volatility"}], REGISTRY_SCHEMA
    )
    job = predictions.track_daily_errors(
        prediction_source.stream(), bar_source.stream(), registry_df, warehouse
    )
    with recorded_traffic() as metrics:
        run_replay(job, prediction_source, bar_source, deliveries=1)

    assert metrics.shuffled[ABS_RETURN_LABEL] == len(range(31, 49))
    abs_return = abs(
        make_market_bars()[41]["close"] / make_market_bars()[40]["close"] - 1
    )
    assert_same_rows(
        warehouse.read(predictions.DAILY_ERRORS),
        [(1, day(40).date(), 1, 0.0, abs_return, abs_return)],
    )


def test_refresh_shuffles_input_bars_once(spark, warehouse):
    history = make_market_bars() + [
        bar(index / 4, 50.0 + index, symbol="S3") for index in range(41, 60, 2)
    ]
    updates = restated(11.25, 13.5, -20100) + make_market_bars(range(60, 140))
    labels = live_labels(warehouse)
    updates_df = delivery(spark, updates, first_row_id=len(history))
    labels.take(delivery(spark, history))
    labels.bars.absorb(updates_df)
    with recorded_traffic() as metrics:
        labels.refresh(updates_df)

    assert len(updates) <= metrics.shuffled["close"] <= len(updates) + 30
    assert_same_rows(
        labels.table.read(),
        compute_labels(get_accepted_bars(delivery(spark, history + updates))),
    )


@pytest.mark.parametrize(("scale", "most_ranked"), [(1.0, 1000), (1e-9, 4000)])
def test_ks_drift_ranks_only_values_near_max_cdf_difference(spark, scale, most_ranked):
    rng = random.Random(2)
    shared_values = [rng.gauss(0, 1) for _ in range(3000)]
    samples = [
        shared_values + [0.3 + scale * rng.gauss(shift, 1) for _ in range(size)]
        for shift, size in ((0, 700), (1, 800))
    ]
    rows = [
        feature_row(day_offset, signal=value)
        for day_offset, sample in enumerate(samples)
        for value in sample
    ]
    with recorded_traffic() as metrics:
        drift_df = ks_drift(make_dataframe(spark, rows, SNAPSHOT_SCHEMA), day(1))

    assert metrics.written["value"] <= most_ranked
    reference_cdf, current_cdf = (
        numpy.searchsorted(sorted(sample), samples[0] + samples[1], "right")
        / len(sample)
        for sample in samples
    )
    means = [sum(sample) / len(sample) for sample in samples]
    assert_same_rows(
        drift_df,
        [
            (
                "v1",
                "signal",
                3700,
                3800,
                *means,
                float(abs(reference_cdf - current_cdf).max()),
            )
        ],
    )


def test_ledger_shuffles_stored_bars_only_for_redelivered_keys(
    spark, warehouse, tmp_path
):
    def ingest_export(export_id: int, bars: list[dict]) -> None:
        make_bars_df(spark, bars).write.parquet(
            f"{tmp_path}/exports/export_id={export_id}"
        )
        ledger.publish_notifications(
            create_local_table(
                spark, [(export_id, day(export_id))], ledger.NOTIFICATION_SCHEMA
            ),
            str(tmp_path),
        )
        run_available_now(ledger.maintain_delivery_ledger(str(tmp_path), warehouse))

    ingest_export(1, make_market_bars())
    with recorded_traffic() as metrics:
        ingest_export(2, restated(5, 40, 70))

    assert 0 < metrics.shuffled["close"] <= 20
    assert_same_rows(
        warehouse.read(ledger.LEDGER),
        [(1, 1, 500, 0, 0, 500, 0, 0, 0), (2, 2, 3, 0, 0, 1, 0, 2, 0)],
    )


def test_initial_build_writes_features_once_without_shuffling_them(spark, warehouse):
    features = live_features(warehouse, POINT_IN_TIME_FEATURES, GENERATED_AT)
    with configured(
        spark, {settings.MAX_PARTITION_ROWS: "100"}
    ), recorded_traffic() as metrics:
        features.take(delivery(spark, make_market_bars()))

    assert (metrics.written["return_5d"], metrics.shuffled["return_5d"]) == (410, 0)
    assert len(features.table.partitions()) > 2
    expected_df = finite_feature_rows(
        make_bars_df(spark, make_market_bars()), POINT_IN_TIME_FEATURES, GENERATED_AT
    )
    assert_same_rows(features.table.read(), expected_df)


def test_upsert_shuffles_and_writes_bars_for_new_month_once(spark, warehouse):
    table = warehouse.dated_table("bars")
    updates = restated(5) + make_market_bars(range(60, 110))
    with recorded_traffic() as metrics:
        upsert_latest(
            table, delivery(spark, make_market_bars()), BAR_KEY, BAR_PRECEDENCE
        )
        upsert_latest(
            table, delivery(spark, updates, first_row_id=500), BAR_KEY, BAR_PRECEDENCE
        )

    assert 1000 <= metrics.shuffled["row_id"] <= 1010
    assert metrics.written["close"] == 1000 + 1 + len(make_market_bars(range(31)))
    assert_same_rows(
        table.read(), get_accepted_bars(delivery(spark, make_market_bars() + updates))
    )


def test_backtest_writes_and_compares_only_examples_affected_by_late_bars(
    spark, warehouse
):
    folds = [
        (fold_id, day(0), day(start), day(start + 5))
        for fold_id, start in enumerate((30, 35, 40))
    ]
    schema = "fold_id bigint, train_start timestamp, test_start timestamp, test_end timestamp"
    with recorded_traffic() as metrics:
        report_df = run_backtest(
            delivery(spark, make_market_bars() + restated(32)),
            create_local_table(spark, folds, schema),
            warehouse,
        )

    assert metrics.written["return_5d"] == 400 + 3 + 8
    assert metrics.shuffled["return_5d"] == 2 * (3 + 8)
    expected_counts = [
        (0, 200, 200, 0, 0, 0, 50),
        (1, 250, 250, 0, 0, 3, 50),
        (2, 300, 300, 0, 0, 8, 50),
    ]
    assert_same_rows(report_df.drop("known_rmse", "hindsight_rmse"), expected_counts)


def test_backfill_publish_reads_only_rows_for_target_month(
    spark, warehouse, monkeypatch
):
    backfill = Backfill(warehouse, POINT_IN_TIME_FEATURES)
    rows_read = []
    backfill.take(delivery(spark, make_market_bars(range(70))), "history")
    original_publish = backfill.table.publish

    def count_and_publish(df, **options) -> None:
        rows_read.append(spark.read.parquet(*df.inputFiles()).count())
        original_publish(df, **options)

    monkeypatch.setattr(backfill.table, "publish", count_and_publish)
    backfill.run(GENERATED_AT, months_per_step=3)
    assert rows_read == [220, 280, 110]


def test_dropping_matching_buckets_preserves_snapshot_diff(spark):
    unchanged_rows = [
        *(feature_row(day_offset) for day_offset in range(10, 200)),
        feature_row(4, symbol=None),
    ]
    old_rows = [feature_row(0), feature_row(1), feature_row(2, signal=None, other=1.0)]
    new_rows = [feature_row(1, signal=9.0), feature_row(2, signal=1.0), feature_row(3)]
    snapshots = [
        make_dataframe(spark, unchanged_rows + rows, f"{SNAPSHOT_SCHEMA}, other double")
        for rows in (old_rows, new_rows)
    ]
    pruned_snapshots = drop_matching_buckets(*snapshots)

    assert (
        pruned_snapshots[0].count() < 10
        and diff_snapshots(*pruned_snapshots).count() == 6
    )
    assert_same_rows(diff_snapshots(*pruned_snapshots), diff_snapshots(*snapshots))


def test_csv_validation_avoids_sorting_records_and_shuffling_per_row_paths(
    spark, warehouse
):
    snapshots = CsvSnapshots(warehouse, rows_per_file=200)
    with recorded_traffic() as metrics:
        snapshots.export(make_bars_df(spark, make_market_bars()))

    assert metrics.shuffled["file_id"] < 50 and "cells" not in metrics.sorted_fields
    assert snapshots.bars().count() == 500


def test_index_is_written_once_and_matches_bar_partitions_after_split(spark, warehouse):
    bar_store = CurrentBarStore(warehouse)
    bar_store.absorb(delivery(spark, make_market_bars()))
    with configured(
        spark, {settings.MAX_PARTITION_ROWS: "200"}
    ), recorded_traffic() as metrics:
        bar_store.absorb(delivery(spark, restated(5.5), first_row_id=500))

    assert metrics.written["n_bars"] == len(make_market_bars(range(31)))
    assert (
        sorted(bar_store.index.partitions()) == sorted(bar_store.table.partitions())
        and len(bar_store.index.partitions()) == 3
    )
    keys = [(row["symbol"], row["event_ts"]) for row in make_market_bars()]
    assert_same_rows(
        bar_store.index.read(),
        [(*key, 2 if key == ("S3", day(5)) else 1) for key in keys],
    )


def test_watched_folder_listing_avoids_one_task_per_export(spark, tmp_path):
    for file_id in range(300):
        (export_dir := tmp_path / "landing" / f"file_id={file_id}").mkdir(parents=True)
        (export_dir / "bars.csv").write_text(CSV_HEADER)
    session = spark.newSession()
    landing_path = f"{tmp_path}/landing"
    sc = spark.sparkContext
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "32")
    csv_arrivals.watch_csv_folder(
        landing_path,
        Warehouse(session, f"{tmp_path}/warehouse"),
        ExportGranularity.NUMBERED_FOLDERS,
    )

    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        assert scan_lines(session, landing_path).count() == 300
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    (listing_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup("listing"))
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == max(
        sc.defaultParallelism, 32
    )
