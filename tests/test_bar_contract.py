"""Test bar contract validation. The corrupt values are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, expr, lit, to_date

from barsmith import RowOrder, validate_market_bars
from barsmith.contracts.acceptance import get_accepted_bars, get_rejected_bars
from barsmith.contracts.bars import BAR_CONTRACT, is_invalid_bar
from barsmith.contracts.reports import build_schema_report
from barsmith.contracts.verdicts import verdicts
from barsmith.functions.scalar import any_of, null_to_false
from barsmith.queries.bar_quality import schema_contract_report
from barsmith.queries.inputs import InputTables
from barsmith.schemas import (
    BAR_COLUMNS,
    BAR_STRING_COLUMNS,
    BAR_TIMESTAMP_COLUMNS,
    PRICE_COLUMNS,
)
from tests.building import (
    bar,
    make_bars_df,
    delivery,
    raises_contract_violation,
    make_rising_bars,
)

NULL_VALUES_ERROR = "Required columns contain null values."
DUPLICATE_KEY_ERROR = "Duplicate primary key found: event_ts + symbol."
SORT_ORDER_ERROR = "rows must be ordered by symbol and event_ts"
NEGATIVE_VOLUME_ERROR = "Volume must be non-negative."
INVALID_OHLC_ERROR = "invalid OHLC relationship"


def make_bars_overriding_first(**overrides) -> list[dict]:
    return [bar(0) | overrides, bar(1)]


VALUE_CASES = {
    "sound": (make_rising_bars(3) + make_rising_bars(2, symbol="BBB"), None),
    "four equal prices": (
        make_bars_overriding_first(open=5.0, high=5.0, low=5.0, close=5.0),
        None,
    ),
    "zero volume": (make_bars_overriding_first(volume=0), None),
    "padded text": (make_bars_overriding_first(source=" feed "), None),
    **{
        f"null {column}": (
            make_bars_overriding_first(**{column: None}),
            NULL_VALUES_ERROR,
        )
        for column in BAR_COLUMNS
    },
    "NaN price": (make_bars_overriding_first(close=math.nan), NULL_VALUES_ERROR),
    "adjacent repeat": ([bar(0), bar(0, 7.0)], DUPLICATE_KEY_ERROR),
    "repeat that also breaks the order": (
        [bar(0), bar(1), bar(0)],
        DUPLICATE_KEY_ERROR,
    ),
    **{
        f"{column} {text!r}": (
            make_bars_overriding_first(**{column: text}),
            f"{column} must be not null",
        )
        for column in BAR_STRING_COLUMNS
        for text in ("", "\t", "\xa0 ")
    },
    **{
        f"{column} {value}": (
            make_bars_overriding_first(**{column: value}),
            f"{column} must contain finite values",
        )
        for column in PRICE_COLUMNS
        for value in (math.inf, -math.inf)
    },
    "negative close": (
        make_bars_overriding_first(close=-1.0),
        "Price column must be positive: close",
    ),
    "zero open before infinite high": (
        make_bars_overriding_first(open=0.0, high=math.inf),
        "Price column must be positive: open",
    ),
    "time goes back": ([bar(1), bar(0)], SORT_ORDER_ERROR),
    "symbols unsorted": ([bar(0, symbol="BBB"), bar(0)], SORT_ORDER_ERROR),
    "negative volume": (make_bars_overriding_first(volume=-100), NEGATIVE_VOLUME_ERROR),
    "time order outranks volume": (
        [bar(1, volume=-1), bar(0, symbol="BBB"), bar(0)],
        SORT_ORDER_ERROR,
    ),
    "volume outranks symbol order": (
        [bar(0, volume=-1, symbol="BBB"), bar(0)],
        NEGATIVE_VOLUME_ERROR,
    ),
    "high too low": (make_bars_overriding_first(high=50.0), INVALID_OHLC_ERROR),
    "low too high": (make_bars_overriding_first(low=200.0), INVALID_OHLC_ERROR),
}


@pytest.fixture(scope="module")
def case_messages(spark):
    """Validate all cases in one run, each under its own export ID, and return the error message for each case."""
    rows = [
        row | {"export_id": export_id}
        for export_id, (bars, _) in enumerate(VALUE_CASES.values())
        for row in bars
    ]
    results = verdicts(
        delivery(spark, rows), BAR_CONTRACT, position="row_id", by=["export_id"]
    ).collect()
    return {list(VALUE_CASES)[row.export_id]: row.message for row in results}


@pytest.mark.parametrize("case", VALUE_CASES)
def test_reports_first_failed_value_rule(case_messages, case):
    assert case_messages[case] == VALUE_CASES[case][1]


def test_valid_bars_pass_with_extra_columns_and_compatible_types(spark):
    column_exprs = {
        "event_ts": to_date("event_ts"),
        "open": col("open").cast("int"),
        "note": lit("x"),
    }
    column_exprs |= {
        "high": col("high").cast("decimal(9,2)"),
        "ingested_at": col("ingested_at").cast("timestamp_ntz"),
    }
    validate_market_bars(
        make_bars_df(spark, make_rising_bars()).withColumns(column_exprs)
    )


def test_empty_table_passes_validation(spark):
    validate_market_bars(make_bars_df(spark, []))


def test_violation_raises_value_error(spark):
    with pytest.raises(ValueError, match=SORT_ORDER_ERROR):
        validate_market_bars(make_bars_df(spark, [bar(1), bar(0)]))


def test_reports_missing_columns_case_sensitively(spark):
    with raises_contract_violation("Missing required columns: ['open', 'close']"):
        validate_market_bars(
            make_bars_df(spark, []).drop("open").withColumnRenamed("close", "Close")
        )


@pytest.mark.parametrize(
    ("name", "value", "expected"),
    [
        *(
            (name, f"CAST({name} AS STRING)", "datetime")
            for name in BAR_TIMESTAMP_COLUMNS
        ),
        *((name, "7", "string") for name in BAR_STRING_COLUMNS),
        *((name, "'text'", "number") for name in PRICE_COLUMNS),
        ("volume", "CAST(volume AS DOUBLE)", "integer"),
    ],
)
def test_rejects_wrong_column_type(spark, name, value, expected):
    with raises_contract_violation(f"{name} must be {expected}"):
        validate_market_bars(
            make_bars_df(spark, make_rising_bars(2)).withColumn(name, expr(value))
        )


def test_earlier_value_rule_takes_precedence_over_later_type_rule(spark):
    with raises_contract_violation("Price column must be positive: open"):
        validate_market_bars(
            make_bars_df(spark, make_bars_overriding_first(open=-1.0)).withColumn(
                "high", lit("text")
            )
        )


def test_without_position_skips_order_check_but_rejects_duplicate_keys(spark):
    validate_market_bars(make_bars_df(spark, [bar(1), bar(0)]), position=None)
    with raises_contract_violation(DUPLICATE_KEY_ERROR):
        validate_market_bars(
            make_bars_df(spark, [bar(1), bar(0), bar(1)]), position=None
        )


def test_validates_sort_order_across_files(spark, tiny_slices, tmp_path):
    def write_and_read(name: str, *day_ranges: range):
        for file_index, days in enumerate(day_ranges):
            make_bars_df(spark, map(bar, days)).coalesce(1).write.parquet(
                str(tmp_path / name / f"piece-{file_index}")
            )
        return spark.read.parquet(str(tmp_path / name), recursiveFileLookup=True)

    validate_market_bars(
        write_and_read("sorted", range(3), range(3, 90), range(90, 99)),
        position=RowOrder.FILES,
    )
    with raises_contract_violation(SORT_ORDER_ERROR):
        validate_market_bars(
            write_and_read("swapped", range(50, 99), range(50)), position=RowOrder.FILES
        )


def test_validity_filter_matches_row_rules(spark, odd_dir):
    deliveries_df = InputTables(spark, odd_dir).deliveries()
    violates_any_rule = null_to_false(
        any_of(rule.broken for rule in BAR_CONTRACT.row_rules(deliveries_df))
    )
    assert deliveries_df.filter(is_invalid_bar() != violates_any_rule).isEmpty()


def test_every_row_is_either_accepted_or_rejected(spark, odd_dir):
    deliveries_df = InputTables(spark, odd_dir).deliveries()
    classified_df = (
        get_accepted_bars(deliveries_df)
        .select("row_id")
        .union(get_rejected_bars(deliveries_df).select("row_id"))
    )
    assert sorted(classified_df.collect()) == sorted(
        deliveries_df.select("row_id").collect()
    )


def test_schema_report_covers_input_tables(spark, odd_dir):
    report = {
        row[:3]: row[3:] for row in schema_contract_report(spark, odd_dir).collect()
    }

    assert len(report) == 3 * 10 + 2 * 12 + 11
    assert report["market_bars", "bars", "volume"] == ("integer", "ok")
    assert report["feature_rows", "bars", "close"] == ("numeric", "missing")
    assert report["curated_bars", "features", "source"] == ("numeric", "wrong_type")
    assert ("feature_rows", "features", "batch_id") not in report


def test_schema_report_requires_at_least_one_feature_column(spark):
    report_df = build_schema_report(
        spark, {"keys": make_bars_df(spark, []).select("event_ts", "symbol")}
    )
    assert ("keys", "features", "*", "numeric", "missing") in report_df.collect()
