"""Tests for the operational behaviour of batch jobs: quarantining, strict mode, idempotency and crash recovery."""

from __future__ import annotations

import math
import random
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    substring_index,
    when,
)

from barsmith import BASIC_FEATURES, POINT_IN_TIME_FEATURES, settings
from barsmith.audits.builders import (
    audit_future_append,
    audit_future_change,
    audit_reproducibility,
)
from barsmith.audits.diff import diff_snapshots
from barsmith.cli import main
from barsmith.contracts.acceptance import get_accepted_bars
from barsmith.features.builders import finite_feature_rows
from barsmith.features.labels import compute_labels
from barsmith.plans.backfill import Backfill
from barsmith.plans.current_bars import CurrentBarStore
from barsmith.plans.feature_store import FeatureStore
from barsmith.plans.intake import BarHistory
from barsmith.plans.predictions import PredictionStore, run_batch_inference
from barsmith.plans.refresh import live_features, live_labels
from barsmith.plans.retraining import RetrainingPipeline
from barsmith.plans.snapshots import (
    features_from_csv,
    features_from_deliveries,
    features_from_view,
)
from barsmith.queries.inputs import InputTables
from barsmith.queries.serving import PREDICTION_STORE_UPSERT_SQL
from barsmith.schemas import DIRECTION_LABEL, PREDICTION_KEY
from barsmith.sources.csv_bars import read_csv_exports
from barsmith.storage import scratch
from barsmith.storage.scratch import materialize
from tests.building import (
    CSV_HEADER,
    SNAPSHOT_SCHEMA,
    GENERATED_AT,
    bar,
    make_bars_df,
    configured,
    day,
    delivery,
    raises_contract_violation,
    feature_row,
    make_rising_bars,
    make_dataframe,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.crashing import Crash, crash_before_publishing


def make_random_bars(days, seed: int = 1, **overrides) -> list[dict]:
    rng = random.Random(seed)
    return [
        bar(day_offset, rng.uniform(90, 110), rng.randint(1, 999), **overrides)
        for day_offset in days
    ]


def test_invalid_rows_are_quarantined_and_rerun_preserves_other_feature_sets(
    spark, warehouse
):
    deliveries = delivery(
        spark, [bar(0), bar(1, volume=0), bar(2), bar(3, source=" ", volume=-1), bar(4)]
    )
    features_from_deliveries(
        deliveries, warehouse, BASIC_FEATURES, feature_set_version="other"
    )
    for _ in range(2):
        snapshot = features_from_deliveries(deliveries, warehouse, BASIC_FEATURES)

    assert_same_rows(snapshot.select("event_ts"), [(day(1),), (day(4),)])
    assert FeatureStore(warehouse).read().count() == 4
    assert_same_rows(
        warehouse.read("quarantine/bars").select("row_id", "reasons"),
        [(3, ["blank", "negative_volume"])],
    )
    assert_same_rows(
        warehouse.read("quarantine/features").select(
            "feature_set_version", "event_ts", "volume_change_1d"
        ),
        [("basic_v1", day(2), math.inf), ("other", day(2), math.inf)],
    )


@pytest.mark.parametrize(
    ("bars", "message"),
    [
        ([bar(0, high=1.0), bar(1)], "invalid OHLC relationship"),
        ([bar(0, volume=0), bar(1)], "volume_change_1d must contain finite values"),
    ],
)
def test_strict_and_view_builds_do_not_publish_on_validation_failure(
    spark, warehouse, bars, message
):
    make_bars_df(spark, bars).createOrReplaceTempView("flawed_bars")
    with raises_contract_violation(message):
        features_from_deliveries(
            delivery(spark, bars), warehouse, BASIC_FEATURES, strict=True
        )
    with raises_contract_violation(message):
        features_from_view("flawed_bars", warehouse, BASIC_FEATURES)
    assert not FeatureStore(warehouse).table.exists()


def test_rejected_csv_files_are_recorded_without_blocking_valid_files(
    spark, warehouse, tmp_path
):
    (tmp_path / "exports").mkdir()
    for name, volumes in {
        "good": (5, 10),
        "halted": (0, 10),
        "fraction": (5, 1.5),
    }.items():
        lines = [
            f"2025-01-0{n},AAA,9,9,9,9,{volume},feed,s1,2025-02-01"
            for n, volume in enumerate(volumes, 1)
        ]
        (tmp_path / "exports" / f"{name}.csv").write_text(
            "\n".join([CSV_HEADER, *lines])
        )
    file_name = substring_index("file_id", "/", -1)

    features = features_from_csv(
        read_csv_exports(spark, str(tmp_path / "exports")), warehouse, BASIC_FEATURES
    )

    assert_same_rows(
        features.select(file_name, "volume_change_1d"), [("good.csv", 1.0)]
    )
    assert_same_rows(
        warehouse.read("rejected_files").select(file_name, "message"),
        [
            ("halted.csv", "volume_change_1d must contain finite values"),
            ("fraction.csv", "volume must be integer"),
        ],
    )


def test_csv_build_materializes_input_once(spark, warehouse, tmp_path):
    lines = [f"2025-01-0{n},AAA,99,102,98,100,{n},feed,s1,2025-02-01" for n in (1, 2)]
    (tmp_path / "bars.csv").write_text("\n".join([CSV_HEADER, *lines]))
    with patch.object(scratch, "_store", wraps=scratch._store) as store_spy:
        features = features_from_csv(
            read_csv_exports(spark, f"{tmp_path}/bars.csv"), warehouse, BASIC_FEATURES
        )
    assert features.count() == 1
    assert (
        sum(
            bool({"close", "line_text"} & set(call.args[0].columns))
            for call in store_spy.call_args_list
        )
        == 1
    )


def test_history_merge_is_crash_safe_and_idempotent(spark, warehouse):
    history = BarHistory(warehouse)
    history.start_from(make_bars_df(spark, [bar(0), bar(1)]))
    deliveries = delivery(
        spark,
        [bar(0, 7.0), bar(1, 8.0, ingested_at=day(9)), bar(40, 9.0), bar(2, high=1.0)],
    )

    with crash_before_publishing("bars/history"), pytest.raises(Crash):
        history.merge(deliveries, "monday")
    assert_same_rows(history.read(), make_bars_df(spark, [bar(0), bar(1)]))

    merged = history.merge(deliveries, "monday").select("close", "action")
    assert_same_rows(merged, [(100.0, "kept"), (8.0, "updated"), (9.0, "inserted")])
    replayed = history.merge(deliveries, "monday").select("close", "action")
    assert_same_rows(replayed, merged.withColumn("action", lit("kept")))
    assert_same_rows(
        warehouse.read("quarantine/history").select("reasons"), [(["ohlc"],)]
    )


def test_adjacent_bar_lookup_spans_trading_halts_and_prunes_partitions(
    spark, warehouse
):
    bar_store = CurrentBarStore(warehouse)
    bar_store.absorb(
        delivery(
            spark,
            make_random_bars([*range(40), 100, 200, 230, 300])
            + make_random_bars([200], symbol="BBB"),
        )
    )

    context_bars = bar_store.around(make_bars_df(spark, [bar(200)]), before=9, after=1)

    assert_same_rows(
        context_bars.select("event_ts"),
        [(day(day_offset),) for day_offset in [*range(32, 40), 100, 200, 230]],
    )
    assert len(context_bars.inputFiles()) == 4 + 1


def count_rewritten_rows(table, apply_change) -> int:
    previous_version = table.current().number
    apply_change()
    return table.read(table.partitions_written_after(previous_version)).count()


@pytest.mark.parametrize(("n_symbols", "n_days"), [(10, 12), (150, 20)])
def test_late_bar_write_amplification_is_bounded_regardless_of_table_size(
    spark, warehouse, n_symbols, n_days
):
    history = [
        row
        for symbol in range(n_symbols)
        for row in make_random_bars(range(n_days), symbol=f"S{symbol}")
    ]
    late_delivery = delivery(
        spark, [bar(5, symbol="S3", ingested_at=day(99))], first_row_id=len(history)
    )
    bar_store = CurrentBarStore(warehouse)
    labels = live_labels(warehouse)
    with configured(spark, {settings.MAX_PARTITION_ROWS: "50"}):
        labels.take(delivery(spark, history))
        assert (
            0
            < count_rewritten_rows(
                bar_store.table, lambda: bar_store.absorb(late_delivery)
            )
            <= 100
        )
        assert (
            0
            < count_rewritten_rows(labels.table, lambda: labels.refresh(late_delivery))
            <= 200
        )
        assert (
            count_rewritten_rows(
                bar_store.table, lambda: bar_store.absorb(delivery(spark, history[::9]))
            )
            == 0
        )

    assert_same_rows(
        labels.table.read(),
        compute_labels(
            get_accepted_bars(delivery(spark, history).union(late_delivery))
        ),
    )
    pruned_bars = bar_store.table.read(bar_store.table.partitions_on([day(5).date()]))
    assert (
        pruned_bars.filter(col("event_ts") == day(5)).count() == n_symbols
        and pruned_bars.count() <= 150
    )


@pytest.mark.parametrize("partition_rows", ["1000", "8"])
def test_incremental_refresh_matches_full_rebuild_and_rerun_is_noop(
    spark, warehouse, partition_rows, request
):
    spark.conf.set(settings.MAX_PARTITION_ROWS, partition_rows)
    request.addfinalizer(lambda: spark.conf.unset(settings.MAX_PARTITION_ROWS))
    history = make_random_bars(range(0, 300, 6)) + make_random_bars(
        range(30), symbol="BBB"
    )
    new_bars = [
        bar(63),
        bar(180, volume=0, ingested_at=day(400)),
        bar(301),
        bar(-5),
        bar(20, symbol="BBB", low=-1.0),
    ]
    features = live_features(warehouse, POINT_IN_TIME_FEATURES, GENERATED_AT)
    labels = live_labels(warehouse)
    features.take(delivery(spark, history))
    labels.refresh(delivery(spark, history))

    late_delivery = delivery(spark, new_bars, first_row_id=len(history))
    changes = features.take(late_delivery)
    labels.refresh(late_delivery)

    bars = get_accepted_bars(delivery(spark, history + new_bars))
    change_types = changes.select("symbol", "change").dropna().distinct()
    assert_same_rows(
        change_types, [("AAA", "insert"), ("AAA", "update"), ("AAA", "delete")]
    )
    assert_same_rows(
        features.table.read(),
        finite_feature_rows(bars, POINT_IN_TIME_FEATURES, GENERATED_AT),
    )
    assert_same_rows(labels.table.read(), compute_labels(bars))

    published_version = features.table.current()
    assert (
        live_features(warehouse, POINT_IN_TIME_FEATURES)
        .take(late_delivery)
        .filter("change IS NOT NULL")
        .isEmpty()
    )
    assert features.table.current() == published_version


def test_backfill_skips_completed_months_and_retries_uncommitted_month(
    spark, warehouse
):
    deliveries = delivery(spark, make_random_bars(range(25, 110, 2)))
    CurrentBarStore(warehouse).absorb(deliveries)
    backfill = Backfill(warehouse, POINT_IN_TIME_FEATURES)

    with crash_before_publishing("features/backfill", after=2), pytest.raises(Crash):
        backfill.run(GENERATED_AT)
    committed_files = backfill.table.read().inputFiles()
    assert backfill.open_months() == ["by_month=2025-03-01", "by_month=2025-04-01"]
    assert [folder.rsplit("/", 1)[1] for folder in backfill.table.unused_folders()] == [
        "by_month=2025-03-01"
    ]

    Backfill(warehouse, POINT_IN_TIME_FEATURES).run()
    assert_same_rows(
        backfill.table.read(),
        finite_feature_rows(deliveries, POINT_IN_TIME_FEATURES, GENERATED_AT),
    )
    assert set(committed_files) < set(backfill.table.read().inputFiles())


def test_prediction_upsert_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, warehouse
):
    log = InputTables(spark, odd_dir).prediction_log()
    batches = {
        "late": log.filter(col("scored_at") >= day(181)),
        "early": log.filter(col("scored_at") < day(181)),
    }
    store = PredictionStore(warehouse)
    for name in ("late", "early", "late"):
        store.load(batches[name], name)

    assert_same_rows(store.table.read(), run_sql(PREDICTION_STORE_UPSERT_SQL, odd_dir))
    invalid_ids_sql = "SELECT DISTINCT prediction_id FROM prediction_log WHERE NOT coalesce(isfinite(predicted), false)"
    assert_same_rows(
        warehouse.read("quarantine/predictions").select("prediction_id"),
        run_sql(invalid_ids_sql, odd_dir),
    )


def test_batch_inference_reports_unusable_models(spark, odd_dir, warehouse):
    inputs = InputTables(spark, odd_dir)
    run_batch_inference(inputs.feature_rows(), inputs.registry(), warehouse)

    assert dict(
        collect_rows(warehouse.read("models/unusable").select("model_id", "problem"))
    ) == {
        **dict.fromkeys([4, 6, 7], "nonfinite_weight"),
        **dict.fromkeys([5, 8, 108], "unknown_feature"),
        9: "nonfinite_intercept",
    }


def test_retraining_resumes_after_crash_and_publishes_servable_registry(
    spark, odd_dir, warehouse
):
    inputs = InputTables(spark, odd_dir)
    registry = inputs.registry().filter("stage = 'production' AND model_id > 100")
    # Give the volatility champion a huge error and the direction champion none, so only one candidate is promoted.
    predicted = (
        when(col("target") == "direction", col(DIRECTION_LABEL))
        .otherwise(1e6)
        .alias("predicted")
    )
    champions = array(
        *(struct(lit(row.model_id), lit(row.target)) for row in registry.collect())
    )
    outcomes = compute_labels(inputs.bars()).select(
        "*", inline(champions).alias("model_id", "target")
    )
    log = outcomes.select(
        lit(1).alias("prediction_id"),
        *PREDICTION_KEY,
        predicted,
        lit(day(0)).alias("scored_at"),
    )
    tables = (inputs.deliveries(), inputs.folds(), registry, materialize(log))
    job = RetrainingPipeline(*tables, warehouse, GENERATED_AT, [inputs.feature_rows()])
    with crash_before_publishing("retraining/decisions"), pytest.raises(Crash):
        job.run()

    report = job.run().collect()

    assert warehouse.table("retraining/examples").current().number == 1
    assert {(row.target, row.stage, row.promote) for row in report} == {
        ("volatility", "production", True),
        ("direction", "candidate", False),
        ("direction", "production", None),
    }
    assert all(row.n_scored > 0 and 0 < row.mean_predicted < 1 for row in report)
    stages = dict(
        collect_rows(warehouse.read("retraining/registry").select("model_id", "stage"))
    )
    for row in (row for row in report if row.promote is not None):
        assert row.promote == (
            row.n_common >= 30 and row.candidate_mse < row.champion_mse
        )
        assert stages[row.champion_id] == ("archived" if row.promote else "production")

    input_args = [
        "--features",
        warehouse.path("features/store"),
        "--registry",
        warehouse.path("retraining/registry"),
    ]
    assert main(["score", *input_args, "--warehouse", warehouse.root], spark) == 0
    assert warehouse.read("models/unusable").isEmpty()
    assert_same_rows(
        warehouse.read("predictions/batch").select("model_id").distinct(),
        [row[:1] for row in report],
    )


@pytest.mark.parametrize(
    ("audit", "flawed_feature"),
    [
        (audit_reproducibility, lambda: monotonically_increasing_id()),
        (
            partial(audit_future_append, cutoff=day(6)),
            lambda: avg("close").over(Window.partitionBy("symbol")),
        ),
        (
            partial(audit_future_change, cutoff=day(6)),
            lambda: F.sum("volume").over(Window.partitionBy("symbol")),
        ),
    ],
    ids=["reproducibility", "append", "change"],
)
def test_audits_detect_nondeterminism_and_data_leakage(spark, audit, flawed_feature):
    def build_flawed_features(bars):
        return bars.select("event_ts", "symbol", flawed_feature().alias("x"))

    comparison = audit(make_bars_df(spark, make_rising_bars()), build_flawed_features)
    assert collect_rows(
        comparison.differences.select("change", "changed_features").distinct()
    ) == [("changed", ["x"])]


def test_diff_tolerates_rounding_but_flags_changed_or_missing_values(spark):
    pairs = [(1.0, 1.000001), (math.nan, math.nan), (None, None)]
    pairs += [(1.0, 1.001), (math.nan, 1.0), (math.inf, 1.0), (1.0, None)]
    old, new = (
        make_dataframe(
            spark,
            [feature_row(index, signal=value) for index, value in enumerate(values)],
            SNAPSHOT_SCHEMA,
        )
        for values in zip(*pairs)
    )
    assert_same_rows(
        diff_snapshots(old, new),
        [(day(index), "AAA", "changed", ["signal"]) for index in range(3, 7)],
    )
