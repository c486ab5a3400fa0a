"""Tests for reading bars from CSV, Parquet and views. The file contents, including corrupt values, are synthetic."""

from __future__ import annotations

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit

from barsmith import (
    read_bars_csv,
    read_bars_parquet,
    read_bars_view,
    validate_market_bars,
)
from barsmith.queries.inputs import InputTables
from barsmith.sources.csv_bars import read_csv_exports
from barsmith.sources.csv_files import (
    ExportGranularity,
    restore_csv_files,
    scan_lines,
    materialize_with_line_numbers,
    with_archived_line_numbers,
)
from barsmith.sources.parquet import BarSnapshots
from tests.building import (
    CSV_HEADER,
    bar,
    make_bars_df,
    configured,
    day,
    raises_contract_violation,
    get_physical_plan,
    make_rising_bars,
)
from tests.comparing import assert_same_rows


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    standard_csv = (
        f"{CSV_HEADER}\n2025-01-01,AAA,99,102,98,100,1000,feed,s1,2025-01-01T23:00:00Z"
    )
    reordered_csv = (
        '\ufeff"volume",note,symbol,event_ts,close,low,high,open,source,snapshot_id,ingested_at\r\n\r\n'
        '1200.0,"x,y","B,""B""",2025-01-02,oops,,NaN,inf,feed,007,2025-02-30\r\n'
    )
    (tmp_path / "plain.csv.gz").write_bytes(gzip.compress(standard_csv.encode()))
    (tmp_path / "from a spreadsheet.csv").write_bytes(reordered_csv.encode())

    assert_same_rows(
        read_csv_exports(spark, str(tmp_path)).bars.drop("file_id"),
        [
            (2, *bar(0).values()),
            (
                3,
                day(1),
                'B,"B"',
                float("inf"),
                None,
                None,
                None,
                None,
                "feed",
                "007",
                None,
            ),
        ],
    )


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        ("close", "last", "Missing required columns: ['close']"),
        (",101,", ",,", "Required columns contain null values."),
        (",101,", ",abc,", "close must be number"),
        (",2000,", ",5.5,", "volume must be integer"),
        ("2025-01-02,", "soon,", "event_ts must be datetime"),
        ("AAA", "7", "symbol must be string"),
        ("2025-01-02,", "2024-01-02,", "rows must be ordered by symbol and event_ts"),
    ],
)
def test_csv_validation_reports_specific_violation(spark, tmp_path, old, new, message):
    lines = [
        f"2025-01-0{i},AAA,99,102,98,{99 + i},{i}000,feed,s1,2025-02-01" for i in (1, 2)
    ]
    (tmp_path / "bars.csv").write_text(
        "\n".join([CSV_HEADER, *lines]).replace(old, new)
    )
    with raises_contract_violation(message):
        validate_market_bars(read_bars_csv(spark, str(tmp_path)))


def test_parses_common_iso_timestamp_formats(spark, tmp_path):
    timestamps = [
        "2025-01-01 23:00:00+00:00",
        "2025-01-01T23:00:00",
        "2025-01-01T18:00:00.000-05:00",
    ]
    lines = [
        f"2025-01-0{i},AAA,99,102,98,100,1000,feed,s1,{timestamp}"
        for i, timestamp in enumerate(timestamps, 1)
    ]
    (tmp_path / "bars.csv").write_text("\n".join([CSV_HEADER, *lines]))
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        bars_df = read_bars_csv(spark, str(tmp_path))

    validate_market_bars(bars_df)
    assert_same_rows(bars_df.select("ingested_at"), [(bar(0)["ingested_at"],)] * 3)


def test_sorted_parquet_files_pass_default_validation(spark, tmp_path):
    # Spark reads the largest file first, which here is the last one.
    for name, rows in {
        "a": make_rising_bars(60)[:5],
        "b": make_rising_bars(60)[5:20],
        "c": make_rising_bars(60)[20:],
    }.items():
        pq.write_table(
            make_bars_df(spark, rows).toArrow(), tmp_path / f"{name}.parquet"
        )
    bars_df = read_bars_parquet(spark, str(tmp_path), "s1")

    validate_market_bars(bars_df)
    with raises_contract_violation("rows must be ordered by symbol and event_ts"):
        validate_market_bars(bars_df.orderBy(desc("event_ts")))


def test_large_file_is_read_in_splits_with_exact_line_numbers(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "".join(f"{number}\n" for number in range(1, 20_001))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "7001"}):
        lines_df = materialize_with_line_numbers(scan_lines(spark, str(tmp_path)))

    assert len(lines_df.inputFiles()) > 10
    assert_same_rows(
        lines_df.drop("file_id"), [(number, str(number)) for number in range(1, 20_001)]
    )


def test_archived_lines_round_trip_through_csv_files(spark, odd_dir, tmp_path):
    archive_df = InputTables(spark, odd_dir).table("csv_lines")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        restore_csv_files(archive_df, str(tmp_path))
    restored_df = materialize_with_line_numbers(
        scan_lines(spark, str(tmp_path), ExportGranularity.NUMBERED_FOLDERS)
    )

    assert (
        max(len(list(folder.glob("part-*"))) for folder in tmp_path.glob("file_id=*"))
        > 1
    )
    assert_same_rows(with_archived_line_numbers(restored_df, archive_df), archive_df)


def test_snapshot_filter_is_pushed_down_to_parquet_scan(spark, tmp_path):
    make_bars_df(spark, [bar(0), bar(1, snapshot_id="s2")]).write.parquet(
        str(tmp_path / "bars")
    )
    snapshot_df = read_bars_parquet(spark, str(tmp_path / "bars"), "s2")

    assert [row.snapshot_id for row in snapshot_df.collect()] == ["s2"]
    assert "EqualTo(snapshot_id,s2)" in get_physical_plan(snapshot_df)


def test_loading_snapshot_reads_only_its_partition(spark, tmp_path):
    snapshot_ids = ["s1", None, "", " "]
    snapshots = BarSnapshots(spark, str(tmp_path))
    snapshots.store(
        make_bars_df(
            spark, [bar(0, snapshot_id=snapshot_id) for snapshot_id in snapshot_ids]
        )
    )

    for snapshot_id in snapshot_ids:
        snapshot_df = snapshots.load(snapshot_id)
        assert [row.snapshot_id for row in snapshot_df.collect()] == [snapshot_id]
        assert len(snapshot_df.inputFiles()) == 1
    assert snapshots.load("unknown").isEmpty()


def test_rejects_view_with_wrong_column_type(spark):
    make_bars_df(spark, []).withColumn("volume", lit(1.0)).createOrReplaceTempView(
        "retyped_bars"
    )
    with raises_contract_violation("volume must be integer"):
        read_bars_view(spark, "retyped_bars")
