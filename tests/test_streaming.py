"""Streaming jobs converge to the batch result despite out-of-order rows and a partially failed micro-batch."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from barsmith import BASIC_FEATURES, POINT_IN_TIME_FEATURES
from barsmith.plans.refresh import live_features
from barsmith.queries import shared_sql as sql
from barsmith.queries import streams
from barsmith.queries.inputs import GENERATED_AT, InputTables
from barsmith.streaming import append_only, bars, csv_arrivals, predictions
from barsmith.streaming.batches import run_available_now
from barsmith.streaming.replay import ReplaySource
from tests.building import CSV_HEADER, bar, delivery, make_rising_bars
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.crashing import Crash, crash_before_publishing

INVALID_ROWS_SQL = f"SELECT row_id FROM market_bars WHERE NOT {sql.IS_VALID_BAR}"


@pytest.fixture
def inputs(spark, odd_dir) -> InputTables:
    return InputTables(spark, odd_dir)


def make_out_of_order_source(df) -> ReplaySource:
    return ReplaySource(df.withColumn("turn", F.hash("*")), "turn")


def run_with_crash_recovery(
    writer, sources: list[ReplaySource], failing_table: str
) -> None:
    """Process two input batches, crashing the second just before it publishes `failing_table`, then restarting."""
    batches = zip(*(source.deliveries(2) for source in sources))
    next(batches)
    run_available_now(writer)
    next(batches)
    with crash_before_publishing(failing_table), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_available_now(writer)
    run_available_now(writer)


def test_retry_updates_features_when_bars_are_already_committed(inputs, warehouse):
    source = make_out_of_order_source(inputs.deliveries())
    writer = bars.maintain_live_features(
        source.stream(), warehouse, POINT_IN_TIME_FEATURES, GENERATED_AT
    )
    run_with_crash_recovery(writer, [source], "features/live")

    features_df = live_features(warehouse, POINT_IN_TIME_FEATURES).table.read()
    assert_same_rows(
        features_df, run_sql(streams.STREAM_PIT_FEATURES_SQL, inputs.data_dir)
    )
    quarantined_df = warehouse.read("quarantine/streams/features-pit_features_v1")
    assert_same_rows(
        quarantined_df.select("row_id"), run_sql(INVALID_ROWS_SQL, inputs.data_dir)
    )


def test_retry_updates_daily_errors_when_labels_are_already_committed(
    inputs, warehouse
):
    prediction_source = make_out_of_order_source(inputs.prediction_log())
    bar_source = make_out_of_order_source(inputs.deliveries())
    writer = predictions.track_daily_errors(
        prediction_source.stream(), bar_source.stream(), inputs.registry(), warehouse
    )
    run_with_crash_recovery(
        writer, [prediction_source, bar_source], predictions.DAILY_ERRORS
    )

    expected = run_sql(streams.STREAM_PREDICTION_ERRORS_SQL, inputs.data_dir)
    assert_same_rows(warehouse.read(predictions.DAILY_ERRORS), expected)


def test_retry_does_not_double_count(inputs, warehouse):
    source = make_out_of_order_source(inputs.deliveries())
    run_with_crash_recovery(
        bars.monitor_deliveries(source.stream(), warehouse),
        [source],
        bars.DELIVERY_COUNTS,
    )
    expected = run_sql(streams.STREAM_CONTRACT_MONITOR_SQL, inputs.data_dir)
    assert_same_rows(warehouse.read(bars.DELIVERY_COUNTS), expected)


def test_features_are_emitted_exactly_once_and_committed_batch_is_skipped(
    inputs, warehouse
):
    source = ReplaySource(inputs.deliveries(), "row_id")
    writer = append_only.emit_features_once(source.stream(), warehouse, BASIC_FEATURES)
    run_with_crash_recovery(writer, [source], append_only.RECENT_BARS)
    append_only.emit_batch(inputs.deliveries(), 1, warehouse, BASIC_FEATURES)

    emitted_df = warehouse.read(append_only.EMITTED_FEATURES).drop("generated_at")
    late_rows_sql = f"""WITH {sql.ACCEPTED} SELECT row_id FROM valid v WHERE EXISTS (
        SELECT 1 FROM valid e WHERE e.symbol = v.symbol AND e.row_id < v.row_id AND e.event_ts >= v.event_ts)"""
    assert_same_rows(
        emitted_df, run_sql(streams.STREAM_BASIC_FEATURES_SQL, inputs.data_dir)
    )
    assert_same_rows(
        warehouse.read(append_only.INVALID_BARS).select("row_id"),
        run_sql(INVALID_ROWS_SQL, inputs.data_dir),
    )
    assert_same_rows(
        warehouse.read(append_only.LATE_BARS).select("row_id"),
        run_sql(late_rows_sql, inputs.data_dir),
    )


def test_retry_leaves_emitted_rows_unchanged(spark, warehouse):
    batch_df = delivery(spark, make_rising_bars(3))
    with crash_before_publishing(append_only.RECENT_BARS), pytest.raises(Crash):
        append_only.emit_batch(batch_df, 0, warehouse, BASIC_FEATURES)
    published_rows = collect_rows(warehouse.read(append_only.EMITTED_FEATURES))

    append_only.emit_batch(batch_df, 0, warehouse, BASIC_FEATURES)
    assert len(published_rows) == 2
    assert_same_rows(warehouse.read(append_only.EMITTED_FEATURES), published_rows)
    with pytest.raises(ValueError, match="needs a row_id"):
        append_only.emit_batch(
            delivery(spark, [bar(9, row_id=None)]), 1, warehouse, BASIC_FEATURES
        )


def test_each_incoming_csv_file_gets_one_validation_result(warehouse, tmp_path):
    def write_landing_file(name: str, close: str, ingested_at: str) -> None:
        line = f"2025-01-01,AAA,9,20,1,{close},5,feed,s1,{ingested_at}"
        (tmp_path / "landing" / name).write_text(f"{CSV_HEADER}\n{line}\n")

    (tmp_path / "landing").mkdir()
    writer = csv_arrivals.watch_csv_folder(
        str(tmp_path / "landing"), warehouse, files_per_batch=2
    )
    write_landing_file("restated [2].csv", "12", "2025-03-01")
    write_landing_file("bad.csv", "99", "2025-04-01")
    with crash_before_publishing(csv_arrivals.CSV_VALIDATION_RESULTS), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_available_now(writer)
    write_landing_file("original.csv", "11", "2025-02-01")
    (tmp_path / "landing" / "no bars.csv").touch()
    run_available_now(writer)

    assert_same_rows(warehouse.read(csv_arrivals.CSV_BARS).select("close"), [(12.0,)])
    assert_same_rows(
        warehouse.read(csv_arrivals.CSV_VALIDATION_RESULTS).select("passed"),
        [(True,), (False,)] * 2,
    )
