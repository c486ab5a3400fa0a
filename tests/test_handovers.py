"""Hand-computed test cases for daily bars, CSV snapshots, the delivery ledger and prediction coverage."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from barsmith import ContractViolation
from barsmith.contracts.csv_exports import ValidatedExports
from barsmith.models.inference import REGISTRY_SCHEMA
from barsmith.operators.small_tables import create_local_table
from barsmith.plans.csv_snapshots import CsvSnapshots
from barsmith.plans.daily_bars import DAY_QUARANTINE, store_daily_bars
from barsmith.plans.predictions import monitor_coverage
from barsmith.schemas import BAR_COLUMNS, PREDICTION_SCHEMA
from barsmith.sources.csv_bars import parse_records, scan_records
from barsmith.streaming import ledger
from barsmith.streaming.batches import run_available_now
from tests.building import (
    CSV_HEADER,
    SNAPSHOT_SCHEMA,
    bar,
    make_bars_df,
    configured,
    day,
    delivery,
    feature_row,
    make_dataframe,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.crashing import crash_before_publishing

MAX_VOLUME = 2**63 - 1


def test_daily_bars_aggregate_in_time_order_and_quarantine_volume_overflow(
    spark, warehouse
):
    bars = [
        bar(0.75, 90.0, 5, source="late", snapshot_id="s2"),
        bar(0.25, 100.0, 7, ingested_at=day(9)),
        bar(0.5, 120.0, -1),
        bar(2, volume=MAX_VOLUME),
        bar(3, volume=MAX_VOLUME),
        bar(3.5, volume=1),
    ]
    expected_daily_bar = (
        day(0),
        "AAA",
        99.0,
        102.0,
        88.0,
        90.0,
        12,
        "late",
        "s2",
        day(9),
        2,
    )

    assert_same_rows(
        store_daily_bars(delivery(spark, bars), warehouse),
        [expected_daily_bar, (*bars[3].values(), 1)],
    )
    quarantined = warehouse.read(DAY_QUARANTINE).select("event_ts", "volume", "reasons")
    assert collect_rows(quarantined) == [(day(3), 2**63, ["volume_overflow"])]


def test_csv_snapshots_round_trip_and_only_valid_exports_overwrite(spark, warehouse):
    # Synthetic identifiers that CSV writers or readers are likely to alter.
    identifiers = [
        "a,b",
        'say "hi"',
        '"',
        '""',
        '",',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\nx\n",
        " pad\t",
        "back\\",
        'b\\"c',
    ]
    identifiers += [
        "ü📈",
        "NaN",
        "007",
        "1e3",
        "null",
        "#note",
        "\ufeffmark",
        "nul\0",
        "\0",
        "event_ts",
    ]
    bars = [
        bar(
            index,
            1e15 / 3,
            MAX_VOLUME,
            symbol=identifier,
            source=identifier,
            snapshot_id="007",
            low=5e-324,
        )
        for index, identifier in enumerate(identifiers)
    ]
    # 02:30 on this date falls in New York's daylight saving time gap.
    bars.append(
        bar(
            0,
            event_ts=day(67) + timedelta(hours=2.5, milliseconds=250),
            snapshot_id="NaN",
        )
    )
    snapshots = CsvSnapshots(warehouse, rows_per_file=5)

    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        snapshots.export(make_bars_df(spark, bars))
        assert sorted(collect_rows(snapshots.bars().select(*BAR_COLUMNS))) == sorted(
            tuple(row.values()) for row in bars
        )
        raw_timestamps = snapshots.bars("NaN").select(
            "event_ts_text", "ingested_at_text"
        )
        assert collect_rows(raw_timestamps) == [
            ("2025-03-09 02:30:00.250000+00:00", "2025-01-01 23:00:00+00:00")
        ]

    with pytest.raises(ContractViolation, match="Volume must be non-negative"):
        snapshots.export(make_bars_df(spark, [bar(0, volume=-1)]))
    assert len(snapshots.folders()) == 2
    snapshots.export(make_bars_df(spark, []))
    assert snapshots.bars().isEmpty()


def test_reports_missing_columns_and_type_errors_in_quoted_csv(spark, tmp_path):
    line = '2025-01-01 23:00:00+01:00,"A\nB",10,12,9,{},5,feed,007,2025-01-02T00:00:00.5Z\n'
    (tmp_path / "a.csv").write_text(
        f"{CSV_HEADER.replace('close', 'Close')}\n{line.format(11)}"
    )
    (tmp_path / "b.csv").write_text(f"{CSV_HEADER}\n{line.format('abc')}")
    (tmp_path / "c.csv").write_text(f"{CSV_HEADER}\n{line.format(11)}")

    validation_results = ValidatedExports(
        parse_records(scan_records(spark, [str(tmp_path)]))
    ).verdicts.orderBy("file_id")
    messages = [
        message for (message,) in collect_rows(validation_results.select("message"))
    ]
    assert messages == [
        "Missing required columns: ['close']",
        "close must be number",
        None,
    ]


def test_ledger_counts_each_row_exactly_once_after_stream_failure(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")

    def publish_exports(*exports: tuple[int, int, list[dict]]) -> None:
        for export_id, _, bars in exports:
            make_bars_df(spark, bars).write.mode("ignore").parquet(
                f"{landing_dir}/exports/export_id={export_id}"
            )
        notifications = [
            (export_id, day(arrival_day)) for export_id, arrival_day, _ in exports
        ]
        ledger.publish_notifications(
            create_local_table(spark, notifications, ledger.NOTIFICATION_SCHEMA),
            landing_dir,
        )

    first_export = (9, 5, [bar(0, 50.0), bar(0), bar(1), bar(2, volume=-1)])
    publish_exports(first_export)
    job = ledger.maintain_delivery_ledger(landing_dir, warehouse)
    run_available_now(job)
    second_export = (
        7,
        6,
        [bar(0), bar(1, 70.0, ingested_at=day(1)), bar(3), bar(4, symbol=" ")],
    )
    publish_exports((3, 7, [bar(0, 60.0), bar(1), bar(3)]), second_export, first_export)
    with crash_before_publishing(ledger.LEDGER_BARS), pytest.raises(
        StreamingQueryException
    ):
        run_available_now(job)
    run_available_now(job)

    expected_entries = [
        (9, 1, 4, 1, 1, 2, 0, 0, 0),
        (7, 2, 4, 1, 0, 1, 1, 0, 1),
        (3, 3, 3, 0, 0, 0, 0, 1, 2),
    ]
    assert_same_rows(warehouse.read(ledger.LEDGER), expected_entries)
    closes = warehouse.read(ledger.LEDGER_BARS).select("event_ts", "close")
    assert_same_rows(closes, [(day(0), 60.0), (day(1), 100.0), (day(3), 100.0)])
    quarantined = warehouse.read(ledger.LEDGER_QUARANTINE).select(
        "export_id", "reasons"
    )
    assert_same_rows(quarantined, [(9, ["negative_volume"]), (7, ["blank"])])


def test_coverage_counts_distinct_keys_and_reports_unscored_rows(spark, warehouse):
    features = [
        *map(feature_row, (0, 1, 1, 1.25, 1.5)),
        feature_row(1.75, signal=math.nan),
    ]
    base_model = {"feature_set_version": "v1", "registered_at": day(1)}
    models = [
        base_model | {"model_id": 1, "stage": "candidate"},
        base_model | {"model_id": 2, "stage": "archived"},
    ]
    predictions = [
        (1, 0, 0.5),
        (1, 1, math.nan),
        (1, 1, 0.5),
        (1, 1.25, None),
        (1, 1.25, math.inf),
        (1, 1.75, None),
    ]
    prediction_log = [
        {
            "model_id": model_id,
            "symbol": "AAA",
            "event_ts": day(day_offset),
            "predicted": value,
        }
        for model_id, day_offset, value in [*predictions, (2, 1, 0.5), (3, 1, 0.5)]
    ]
    tables = (
        make_dataframe(spark, prediction_log, PREDICTION_SCHEMA),
        make_dataframe(spark, models, REGISTRY_SCHEMA),
    )

    report = monitor_coverage(
        [make_dataframe(spark, features, SNAPSHOT_SCHEMA)], *tables, warehouse
    )
    assert_same_rows(
        report,
        [
            (1, day(0).date(), 0, 0, 0, 0, 1, None),
            (1, day(1).date(), 3, 1, 1, 1, 1, 1 / 3),
        ],
    )
    unscored = warehouse.read("monitoring/unscored").select("event_ts", "status")
    assert_same_rows(unscored, [(day(1.25), "failed"), (day(1.5), "missing")])
