"""Test the command-line interface."""

from __future__ import annotations

import pytest

from barsmith.cli import main
from barsmith.plans.feature_store import FeatureStore
from tests.building import bar, make_bars_df, day, delivery, make_rising_bars
from tests.comparing import collect_rows


@pytest.fixture
def stored(tmp_path):
    def write_parquet(df, name: str = "bars", files: int = 1) -> str:
        df.coalesce(files).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


def test_reports_violation_with_exit_status_1(spark, stored, capsys):
    assert (
        main(
            [
                "validate-bars",
                "--parquet",
                stored(make_bars_df(spark, [bar(1), bar(0)])),
            ],
            spark,
        )
        == 1
    )
    assert "rows must be ordered by symbol and event_ts" in capsys.readouterr().err


def test_builds_features_from_files_without_row_ids(spark, stored, warehouse):
    bars_path = stored(make_bars_df(spark, [*make_rising_bars(2), bar(1, 150.0)]))
    options = [
        "--set",
        "basic",
        "--feature-set-version",
        "v7",
        "--generated-at",
        "2025-01-03",
    ]

    assert (
        main(
            [
                "build-features",
                "--parquet",
                bars_path,
                "--warehouse",
                warehouse.root,
                *options,
            ],
            spark,
        )
        == 0
    )
    assert collect_rows(
        FeatureStore(warehouse).read("v7").select("generated_at", "return_1d")
    ) == [(day(2), 0.5)]
    assert (
        main(
            ["validate-features", "--features", warehouse.path("features/store")], spark
        )
        == 0
    )


def test_empty_csv_file_fails_validation(spark, tmp_path, capsys):
    (tmp_path / "no bars.csv").touch()
    assert main(["validate-bars", "--csv", str(tmp_path)], spark) == 1
    assert "Missing required columns" in capsys.readouterr().err


def test_stream_preserves_file_order_without_row_ids(spark, stored, warehouse):
    landing_path = stored(make_bars_df(spark, make_rising_bars(600)), files=4)
    options = ["--parquet", landing_path, "--set", "basic"]
    assert (
        main(["stream-features-once", *options, "--warehouse", warehouse.root], spark)
        == 0
    )
    assert warehouse.read("append_only/features").count() == 599


def test_correction_in_later_delivery_takes_precedence_on_tie(spark, stored, warehouse):
    initial_path = stored(make_bars_df(spark, make_rising_bars(3)), "first")
    correction_path = stored(make_bars_df(spark, [bar(2, 500.0)]), "second")
    for path in (initial_path, correction_path, initial_path):
        options = ["--parquet", path, "--delivery", path, "--set", "basic"]
        assert main(["refresh", *options, "--warehouse", warehouse.root], spark) == 0
    assert sorted(collect_rows(warehouse.read("bars/current").select("close"))) == [
        (100.0,),
        (101.0,),
        (500.0,),
    ]
    assert (
        main(["validate-bars", "--parquet", warehouse.path("bars/current")], spark) == 0
    )


def test_second_backfill_ingests_new_bars(spark, stored, warehouse):
    deliveries = {
        "first": [bar(0), bar(1), bar(70, 200.0)],
        "more": [bar(40, 400.0), bar(100), bar(5, low=-1.0)],
    }
    for name, bars in deliveries.items():
        options = [
            "--parquet",
            stored(make_bars_df(spark, bars), name),
            "--set",
            "basic",
            "--months-per-step",
            "6",
        ]
        assert main(["backfill", *options, "--warehouse", warehouse.root], spark) == 0

    returns_df = warehouse.read("features/backfill/basic_v1").select(
        "event_ts", "return_1d"
    )
    assert sorted(collect_rows(returns_df)) == [
        (day(1), 0.0),
        (day(40), 3.0),
        (day(70), -0.5),
        (day(100), -0.5),
    ]
    assert warehouse.read("quarantine/backfill").count() == 1


def test_stream_processes_available_data_and_stops(spark, stored, warehouse):
    landing_path = stored(delivery(spark, make_rising_bars(3)))
    assert (
        main(
            ["stream-labels", "--parquet", landing_path, "--warehouse", warehouse.root],
            spark,
        )
        == 0
    )
    assert warehouse.read("labels/live").count() == 2


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        main(
            [
                "query",
                "--name",
                "bar_contract_report",
                "--data",
                odd_dir,
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 26


def test_exactly_one_input_is_required(spark):
    with pytest.raises(SystemExit):
        main(["validate-bars", "--csv", "a", "--view", "b"], spark)
