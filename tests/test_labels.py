"""Tests for the label builders."""

from __future__ import annotations

import math

import pytest

from barsmith import build_next_day_direction_labels, build_next_day_volatility_labels
from tests.building import bar, make_bars_df, day, delivery, raises_contract_violation
from tests.comparing import assert_same_rows, collect_rows


def make_bars_with_closes(*closes: float | None) -> list[dict]:
    return [bar(index) | {"close": close} for index, close in enumerate(closes)]


def test_volatility_labels_are_keyed_by_earlier_bar(spark):
    bars = [
        bar(0, 100.0),
        bar(1, 110.0, snapshot_id="s2"),
        bar(40, 105.0, snapshot_id="s3"),
        bar(41, symbol="BBB"),
    ]
    labels = build_next_day_volatility_labels(make_bars_df(spark, bars))

    assert labels.columns == [
        "event_ts",
        "symbol",
        "snapshot_id",
        "target_next_day_abs_return",
    ]
    assert_same_rows(
        labels, [(day(0), "AAA", "s1", 0.1), (day(1), "AAA", "s2", 5 / 110)]
    )


def test_volatility_labels_require_valid_bars(spark):
    with raises_contract_violation("Volume must be non-negative."):
        build_next_day_volatility_labels(make_bars_df(spark, [bar(0, volume=-1)]))


@pytest.mark.parametrize(
    ("closes", "labels"),
    [
        ((100.0, 110.0, 105.0), [1, 0]),
        ((10.0, 10.0, 11.0), [0, 1]),
        ((0.0, 5.0, math.nan, 6.0), [1]),
        ((0.0, 0.0, -2.0, None, 1.0), [0]),
        ((math.inf, math.inf, 1.0), [0]),
    ],
)
def test_direction_labels_require_only_four_columns_and_skip_value_validation(
    spark, closes, labels
):
    bars = make_bars_df(spark, make_bars_with_closes(*closes)).select(
        "event_ts", "symbol", "snapshot_id", "close"
    )
    assert [
        row[3] for row in collect_rows(build_next_day_direction_labels(bars))
    ] == labels


def test_null_timestamps_sort_last_and_position_breaks_ties(spark):
    bars = [
        bar(0, 9.0, event_ts=None),
        bar(0, 7.0),
        bar(0, 5.0),
        bar(0, 3.0, event_ts=None),
        bar(1, symbol=None),
    ]
    labels = build_next_day_direction_labels(delivery(spark, bars), position="row_id")
    assert [(row[0], row[3]) for row in collect_rows(labels)] == [
        (day(0), 0),
        (day(0), 1),
        (None, 0),
    ]
