"""Data contract for feature snapshots: five metadata columns and one or more numeric features."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, col
from pyspark.sql.types import StructType

from barsmith.contracts.rules import (
    ANY_COLUMN,
    DUPLICATE_KEY,
    ROW_ORDER,
    SCHEMA,
    Contract,
    Rule,
    check_column_type,
)
from barsmith.functions.scalar import (
    all_of,
    column,
    is_blank,
    is_finite,
    is_missing,
    listing,
    names_where,
)
from barsmith.schemas import (
    SNAPSHOT_KEY,
    SNAPSHOT_METADATA_COLUMNS,
    SNAPSHOT_STRING_COLUMNS,
    SNAPSHOT_TIMESTAMP_COLUMNS,
    feature_columns,
)

# Error messages in validation order. Callers match on the exact text.
MESSAGES = {
    "absent": "missing required columns: {}",
    "missing": "null required values: {}",
    "duplicate": "duplicate primary keys",
    "datetime": "{} must be datetime",
    "string": "{} must contain string values",
    "blank": "{} cannot contain blank values",
    "order": "rows must be ordered by symbol and event_ts",
    "no_features": "at least one feature column is required",
    "numeric": "{} must be numeric",
    "nonfinite": "{} must contain finite values",
}


def is_valid_feature_row(schema: StructType) -> Column:
    """Return a predicate that is true if metadata is complete and all features are finite, else false or null."""
    return all_of(
        [
            *(col(name).isNotNull() for name in SNAPSHOT_TIMESTAMP_COLUMNS),
            *(~is_blank(col(name)) for name in SNAPSHOT_STRING_COLUMNS),
            *(is_finite(column(name)) for name in feature_columns(schema)),
        ]
    )


def _expected_columns(schema: StructType) -> dict[str, str]:
    metadata_types = {
        name: "datetime" if name in SNAPSHOT_TIMESTAMP_COLUMNS else "string"
        for name in SNAPSHOT_METADATA_COLUMNS
    }
    return metadata_types | dict.fromkeys(
        feature_columns(schema) or [ANY_COLUMN], "numeric"
    )


def _build_snapshot_rules(schema: StructType) -> Iterator[Rule]:
    if missing_columns := [
        name for name in SNAPSHOT_METADATA_COLUMNS if name not in schema.names
    ]:
        yield Rule(SCHEMA, ANY_COLUMN, MESSAGES["absent"].format(missing_columns))
        return

    def check_type(name: str, family: str) -> list[Rule]:
        return check_column_type(schema, name, family, MESSAGES[family].format(name))

    null_checks = {
        name: is_missing(col(name), schema[name].dataType)
        for name in SNAPSHOT_METADATA_COLUMNS
    }
    null_columns = names_where(
        {name: bool_or(condition) for name, condition in null_checks.items()}
    )
    null_message = listing(MESSAGES["missing"], null_columns)
    for name, condition in null_checks.items():
        yield Rule("missing", name, null_message, condition)
    yield Rule(DUPLICATE_KEY, ANY_COLUMN, MESSAGES["duplicate"])
    for name in SNAPSHOT_TIMESTAMP_COLUMNS:
        yield from check_type(name, "datetime")
    for name in SNAPSHOT_STRING_COLUMNS:
        yield from check_type(name, "string")
        yield Rule("blank", name, MESSAGES["blank"].format(name), is_blank(col(name)))
    yield Rule(ROW_ORDER, ANY_COLUMN, MESSAGES["order"])
    if not feature_columns(schema):
        yield Rule(SCHEMA, ANY_COLUMN, MESSAGES["no_features"])
    for name in feature_columns(schema):
        yield from check_type(name, "numeric")
        yield Rule(
            "nonfinite",
            name,
            MESSAGES["nonfinite"].format(name),
            ~is_finite(column(name)),
        )


SNAPSHOT_CONTRACT = Contract(
    name="features",
    key=SNAPSHOT_KEY,
    expected_columns=_expected_columns,
    rules=lambda schema: list(_build_snapshot_rules(schema)),
    is_valid_row=is_valid_feature_row,
)
