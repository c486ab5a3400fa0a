"""Tests for the feature snapshot contract. The corrupt values are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import dayofyear, expr, lit

from barsmith import validate_feature_snapshot
from barsmith.contracts.snapshots import SNAPSHOT_CONTRACT
from barsmith.contracts.verdicts import verdicts
from barsmith.schemas import SNAPSHOT_STRING_COLUMNS, SNAPSHOT_TIMESTAMP_COLUMNS
from tests.building import (
    SNAPSHOT_SCHEMA,
    raises_contract_violation,
    feature_row,
    make_dataframe,
)

NONFINITE_ERROR = "signal must contain finite values"

VALUE_CASES = {
    "sound": ([feature_row(0), feature_row(1)], None),
    "two versions of one bar": (
        [feature_row(0, feature_set_version="v2"), feature_row(0)],
        None,
    ),
    "nulls in two columns": (
        [feature_row(0, generated_at=None), feature_row(1, symbol=None)],
        "null required values: ['symbol', 'generated_at']",
    ),
    "repeated key": (
        [feature_row(0), feature_row(0, snapshot_id="s2"), feature_row(0)],
        "duplicate primary keys",
    ),
    **{
        f"blank {name}": (
            [feature_row(0, **{name: "   "})],
            f"{name} cannot contain blank values",
        )
        for name in SNAPSHOT_STRING_COLUMNS
    },
    "order outranks values": (
        [feature_row(1, signal=None), feature_row(0)],
        "rows must be ordered by symbol and event_ts",
    ),
    **{
        str(value): ([feature_row(0, signal=value)], NONFINITE_ERROR)
        for value in (None, math.nan, math.inf, -math.inf)
    },
}


@pytest.fixture(scope="module")
def case_messages(spark):
    """Validate all cases in a single run, one batch per case, and return the error messages by case name."""
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, (batch, _) in enumerate(VALUE_CASES.values())
        for row in batch
    ]
    rows_with_ids = (row | {"row_id": row_id} for row_id, row in enumerate(rows))
    batches_df = make_dataframe(
        spark, rows_with_ids, f"row_id bigint, batch_id bigint, {SNAPSHOT_SCHEMA}"
    )
    results = verdicts(
        batches_df, SNAPSHOT_CONTRACT, position="row_id", by=["batch_id"]
    ).collect()
    return {list(VALUE_CASES)[row.batch_id]: row.message for row in results}


@pytest.fixture
def snapshot(spark):
    return make_dataframe(spark, [feature_row(0), feature_row(1)], SNAPSHOT_SCHEMA)


@pytest.mark.parametrize("case", VALUE_CASES)
def test_value_checks_report_first_violation(case_messages, case):
    assert case_messages[case] == VALUE_CASES[case][1]


def test_features_may_have_any_name_and_numeric_type(snapshot):
    validate_feature_snapshot(
        snapshot.withColumns({"is.`odd` name": lit(True), "count": lit(3)})
    )


def test_position_column_is_not_a_feature(snapshot):
    with raises_contract_violation("at least one feature column is required"):
        validate_feature_snapshot(
            snapshot.withColumn("signal", dayofyear("event_ts")), position="signal"
        )


def test_load_columns_are_treated_as_features_unless_declared(snapshot):
    loaded_df = snapshot.withColumns(
        {"file_id": lit("a.csv"), "export_id": lit(math.nan)}
    )
    with raises_contract_violation("file_id must be numeric"):
        validate_feature_snapshot(loaded_df)
    with raises_contract_violation("export_id must contain finite values"):
        validate_feature_snapshot(loaded_df, load_columns=["file_id"])
    validate_feature_snapshot(loaded_df, load_columns=["file_id", "export_id"])


def test_rejects_missing_metadata_column(snapshot):
    with raises_contract_violation("missing required columns: ['feature_set_version']"):
        validate_feature_snapshot(snapshot.drop("feature_set_version"))


@pytest.mark.parametrize(
    ("name", "value", "complaint"),
    [
        *(
            (name, f"CAST({name} AS STRING)", "must be datetime")
            for name in SNAPSHOT_TIMESTAMP_COLUMNS
        ),
        *(
            (name, "7", "must contain string values")
            for name in SNAPSHOT_STRING_COLUMNS
        ),
        ("signal", "'text'", "must be numeric"),
    ],
)
def test_rejects_wrong_column_type(snapshot, name, value, complaint):
    with raises_contract_violation(f"{name} {complaint}"):
        validate_feature_snapshot(snapshot.withColumn(name, expr(value)))
