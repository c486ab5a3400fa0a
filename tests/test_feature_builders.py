"""Tests for the feature builders against hand-computed values."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, greatest, lit, to_date

from barsmith import (
    FeatureSet,
    RowOrder,
    build_basic_feature_snapshot,
    build_feature_snapshot,
    build_snapshot,
    validate_feature_snapshot,
)
from barsmith.features import definitions
from tests.building import (
    GENERATED_AT,
    bar,
    make_bars_df,
    day,
    raises_contract_violation,
    make_rising_bars,
)
from tests.comparing import assert_same_rows, collect_rows

GENERATED_AT_DATETIME = datetime(2026, 1, 6, tzinfo=timezone.utc)
RISING_BARS_ZSCORE = 2 / 2.5**0.5


def make_expected_feature_row(
    index: int, volatility: float, symbol: str = "AAA"
) -> tuple:
    close = 100 + index
    trend = (
        1 / (close - 1),
        5 / (close - 5),
        close / (close - 2),
        close / (close - 4.5),
    )
    return (
        day(index),
        symbol,
        "s1",
        "pit_features_v1",
        GENERATED_AT_DATETIME,
        *trend,
        volatility,
        4.0,
        trend[0],
        RISING_BARS_ZSCORE,
    )


EXPECTED_FEATURE_ROWS = [
    make_expected_feature_row(9, 0.000140772161),
    make_expected_feature_row(10, 0.000138152263),
    make_expected_feature_row(11, 0.000135604837),
]


def build_unvalidated_features(spark, bars):
    return build_feature_snapshot(
        make_bars_df(spark, bars), generated_at=GENERATED_AT, validate=False
    )


def make_bars_with_volumes(*volumes: int) -> list[dict]:
    return [bar(index, 100.0 + index, volume) for index, volume in enumerate(volumes)]


def test_basic_features(spark):
    bars = [
        bar(0, 104.0, 1000, open=100.0, high=105.0, low=99.0),
        bar(1, 102.0, 1200, open=105.0, high=106.0, low=101.0),
        bar(0, 50.0, 90, symbol="BBB"),
        bar(
            1, 60.0, 45, symbol="BBB", open=48.0, high=63.0, low=48.0, snapshot_id="s2"
        ),
    ]
    snapshot = build_basic_feature_snapshot(
        make_bars_df(spark, bars), generated_at=GENERATED_AT
    )

    assert snapshot.columns[5:] == [
        "return_1d",
        "volume_change_1d",
        "intraday_return",
        "high_low_range",
    ]
    assert_same_rows(
        snapshot,
        [
            (
                day(1),
                "AAA",
                "s1",
                "basic_v1",
                GENERATED_AT_DATETIME,
                -2 / 104,
                0.2,
                -3 / 105,
                5 / 102,
            ),
            (
                day(1),
                "BBB",
                "s2",
                "basic_v1",
                GENERATED_AT_DATETIME,
                0.2,
                -0.5,
                0.25,
                0.25,
            ),
        ],
    )


def test_point_in_time_features_handle_unsorted_bars(spark):
    snapshot = build_feature_snapshot(
        make_bars_df(spark, make_rising_bars()[::-1]), generated_at=GENERATED_AT
    )

    assert_same_rows(snapshot, EXPECTED_FEATURE_ROWS)
    validate_feature_snapshot(snapshot)


def test_rejects_unsorted_bars_when_order_check_is_enabled(spark):
    with raises_contract_violation("rows must be ordered by symbol and event_ts"):
        build_feature_snapshot(
            make_bars_df(spark, make_rising_bars()[::-1]), position=RowOrder.COLLECTED
        )


@pytest.mark.parametrize(
    "build", [build_basic_feature_snapshot, build_feature_snapshot]
)
def test_rejects_invalid_bars(spark, build):
    with raises_contract_violation("Price column must be positive: close"):
        build(make_bars_df(spark, [bar(-1) | {"close": -1.0}, *make_rising_bars()]))


def test_future_bars_and_other_symbols_do_not_affect_features(spark):
    extra_bars = [
        bar(12, 122.0, 2_000_000),
        *(bar(n, 900.0 - n**2, n + 1, symbol="BBB") for n in range(12)),
    ]
    snapshot = build_unvalidated_features(spark, make_rising_bars() + extra_bars)
    assert_same_rows(
        snapshot.filter("symbol = 'AAA'").filter(col("event_ts") < day(12)),
        EXPECTED_FEATURE_ROWS,
    )


def test_windows_span_time_gaps_and_snapshot_ids(spark):
    shifted_bars = [
        row | {"event_ts": day(7 * index - 90), "snapshot_id": "s0"}
        for index, row in enumerate(make_rising_bars(9))
    ]
    assert_same_rows(
        build_unvalidated_features(spark, shifted_bars + make_rising_bars()[9:]),
        EXPECTED_FEATURE_ROWS,
    )


@pytest.mark.parametrize(("length", "n_rows"), [(0, 0), (9, 0), (10, 1)])
def test_short_history_does_not_raise(spark, length, n_rows):
    assert (
        build_feature_snapshot(make_bars_df(spark, make_rising_bars(length))).count()
        == n_rows
    )


def test_constant_volume_window_drops_row_mid_series(spark):
    snapshot = build_unvalidated_features(
        spark, make_bars_with_volumes(1, 2, 3, 4, 5, 6, 9, 9, 9, 9, 9, 8)
    )
    assert [row[0] for row in collect_rows(snapshot)] == [day(9), day(11)]


def test_drops_undefined_volume_change_from_zero_to_zero(spark):
    snapshot = build_basic_feature_snapshot(
        make_bars_df(spark, make_bars_with_volumes(5, 0, 0))
    )
    assert collect_rows(snapshot.select("volume_change_1d")) == [(-1.0,)]


def test_infinite_volume_change_fails_build_unless_dropped(spark):
    bars = make_bars_df(spark, make_bars_with_volumes(5, 0, 7))
    with raises_contract_violation("volume_change_1d must contain finite values"):
        build_basic_feature_snapshot(bars)
    assert build_basic_feature_snapshot(bars, on_infinite="drop").count() == 1


def test_ignores_infinite_values_in_warm_up_period(spark):
    assert (
        build_feature_snapshot(
            make_bars_df(spark, make_bars_with_volumes(5, 0, *range(1, 11)))
        ).count()
        == 3
    )


def test_accepts_integer_prices_date_type_and_extra_columns(spark):
    column_overrides = {
        "event_ts": to_date("event_ts"),
        "close": col("close").cast("int"),
        "return_1d": lit("stale"),
    }
    snapshot = build_feature_snapshot(
        make_bars_df(spark, make_rising_bars()).withColumns(column_overrides),
        generated_at=GENERATED_AT,
        validate=False,
    )
    assert_same_rows(
        snapshot, [(row[0].date(), *row[1:]) for row in EXPECTED_FEATURE_ROWS]
    )


def test_default_generated_at_is_constant_within_a_build(spark):
    started_at = datetime.now(timezone.utc)
    snapshot = build_basic_feature_snapshot(
        make_bars_df(spark, make_rising_bars()),
        feature_set_version="v9",
        validate=False,
    )
    metadata = snapshot.select("feature_set_version", "generated_at")

    ((version, generated_at),) = set(collect_rows(metadata)) | set(
        collect_rows(metadata.distinct())
    )
    assert version == "v9"
    assert started_at <= generated_at <= datetime.now(timezone.utc)


def test_rejects_blank_feature_set_version(spark):
    with raises_contract_violation("feature_set_version cannot contain blank values"):
        build_basic_feature_snapshot(
            make_bars_df(spark, make_rising_bars(2)), feature_set_version=" "
        )


def test_builds_custom_feature(spark, tiny_slices):
    def three_bar_high(bars):
        return greatest(*(bars.back("high", offset) for offset in range(3)))

    feature_set = FeatureSet(
        "own", {"top.3": three_bar_high, "return_2d": definitions.trailing_return(2)}
    )
    bars = [bar(index, 200.0 - index) for index in range(80)]

    snapshot = build_snapshot(make_bars_df(spark, bars), feature_set)
    assert [row[5] for row in collect_rows(snapshot)] == [
        202.0 - index for index in range(78)
    ]


def test_rejects_lookahead_feature(spark):
    with pytest.raises(ValueError, match="tomorrow looks ahead"):
        build_snapshot(
            make_bars_df(spark, []),
            FeatureSet("leaky", {"tomorrow": lambda bars: bars.ahead("close")}),
        )


def test_rejects_invalid_feature_sets():
    with pytest.raises(ValueError, match="at least one feature"):
        FeatureSet("empty", {})
    with pytest.raises(ValueError, match="taken"):
        FeatureSet("shadowing", {"Close": definitions.trailing_return(1)})
    with pytest.raises(ValueError, match="at least 1"):
        definitions.trailing_return(-1)
