"""Tests for scalar expressions against Python and NumPy reference results."""

from __future__ import annotations

import math
import sys
from datetime import date, datetime, timezone
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from barsmith.functions.scalar import divide, is_less_than, is_blank, is_finite
from barsmith.functions.times import (
    timestamp_literal,
    to_utc_datetime,
    utc_date,
    utc_month,
)
from barsmith.operators.small_tables import create_local_table
from tests.building import configured
from tests.comparing import assert_same_rows

SPECIAL_NUMBERS = (0.0, -0.0, 2.0, -3.0, math.inf, -math.inf, math.nan)


def test_is_blank_matches_python_strip(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code < 0x3100 or chr(code).isspace()
    ]
    texts = ["", " \n", " x", "x ", "~~", "\ufeff", *characters]
    blank_df = create_local_table(spark, zip(texts), "text string").where(
        is_blank(col("text"))
    )
    assert {row.text for row in blank_df.collect()} == {
        text for text in texts if not text.strip()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_arithmetic_and_comparison_follow_ieee(spark, ansi):
    pairs = [
        (index, *pair) for index, pair in enumerate(product(SPECIAL_NUMBERS, repeat=2))
    ]
    with np.errstate(all="ignore"):
        expected = [
            (index, float(np.divide(a, b)), a < b, math.isfinite(a))
            for index, a, b in pairs
        ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        a, b = col("a"), col("b")
        df = create_local_table(spark, pairs, "index int, a double, b double")
        assert_same_rows(
            df.select("index", divide(a, b), is_less_than(a, b), is_finite(a)), expected
        )


@pytest.mark.parametrize(
    "moment",
    [
        "2026-01-06",
        "2026-01-06T02:00:00+02:00",
        date(2026, 1, 6),
        datetime(2026, 1, 6),
        pd.Timestamp("2026-01-06"),
    ],
)
def test_naive_timestamps_default_to_utc(moment):
    assert to_utc_datetime(moment) == datetime(2026, 1, 6, tzinfo=timezone.utc)


def test_utc_date_and_month_ignore_session_time_zone(spark):
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        year_end_ts = timestamp_literal("1969-12-31T23:59:59.999999Z")
        assert spark.range(1).select(
            utc_date(year_end_ts), utc_month(year_end_ts)
        ).first() == (date(1969, 12, 31), date(1969, 12, 1))
