"""Data contract for price bar tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barsmith.contracts.rules import (
    ANY_COLUMN,
    DUPLICATE_KEY,
    ROW_ORDER,
    SCHEMA,
    TIME_ORDER,
    Contract,
    Rule,
    check_column_type,
)
from barsmith.functions.scalar import (
    all_of,
    any_of,
    as_double,
    null_to_false,
    is_less_than,
    is_blank,
    is_infinite,
    is_missing,
)
from barsmith.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_STRING_COLUMNS,
    BAR_TIMESTAMP_COLUMNS,
    PRICE_COLUMNS,
)

BAR_TYPE_FAMILIES = {
    "event_ts": "datetime",
    "symbol": "string",
    "open": "numeric",
    "high": "numeric",
    "low": "numeric",
    "close": "numeric",
    "volume": "integer",
    "source": "string",
    "snapshot_id": "string",
    "ingested_at": "datetime",
}

# Error messages, in rule evaluation order. Callers match on the exact text.
MESSAGES = {
    "absent": "Missing required columns: {}",
    "missing": "Required columns contain null values.",
    "datetime": "{} must be datetime",
    "duplicate": "Duplicate primary key found: event_ts + symbol.",
    "string": "{} must be string",
    "blank": "{} must be not null",
    "numeric": "{} must be number",
    "infinite": "{} must contain finite values",
    "nonpositive": "Price column must be positive: {}",
    "order": "rows must be ordered by symbol and event_ts",
    "integer": "{} must be integer",
    "negative": "Volume must be non-negative.",
    "ohlc": "invalid OHLC relationship",
}


def high_too_low() -> Column:
    """True if the high is less than any other price in the bar."""
    return any_of(
        is_less_than(as_double("high"), as_double(name))
        for name in PRICE_COLUMNS
        if name != "high"
    )


def low_too_high() -> Column:
    """True if the low is greater than any other price in the bar."""
    return any_of(
        is_less_than(as_double(name), as_double("low"))
        for name in PRICE_COLUMNS
        if name != "low"
    )


def is_valid_bar() -> Column:
    """True if a row passes all row-level rules; otherwise false or null.

    The predicate is a plain conjunction, so most of it is pushed down to the Parquet reader. A positive
    low and a finite high bound the other two prices.
    """
    low, high = as_double("low"), as_double("high")
    return all_of(
        [
            *(col(name).isNotNull() for name in BAR_TIMESTAMP_COLUMNS),
            low > 0,
            high < math.inf,
            as_double("open").between(low, high),
            as_double("close").between(low, high),
            col("volume") >= 0,
            *(~is_blank(col(name)) for name in BAR_STRING_COLUMNS),
        ]
    )


def is_invalid_bar() -> Column:
    """True if :func:`is_valid_bar` is false or null; never null itself."""
    return ~null_to_false(is_valid_bar())


def build_bar_rules(
    missing: Callable[[str], Column], type_rules: Callable[[str, str, str], list[Rule]]
) -> Iterator[Rule]:
    """Yield the validation rules for bars that have all ten required columns.

    Typed tables and text files represent missing values and type mismatches differently, so the caller
    supplies those checks: ``missing(name)`` and ``type_rules(name, family, message)``.
    """

    def get_type_rules(name: str) -> list[Rule]:
        family = BAR_TYPE_FAMILIES[name]
        return type_rules(name, family, MESSAGES[family].format(name))

    def build_row_rule(kind: str, name: str, is_violated: Column) -> Rule:
        return Rule(kind, name, MESSAGES[kind].format(name), is_violated)

    for name in BAR_COLUMNS:
        yield build_row_rule("missing", name, missing(name))
    for name in BAR_TIMESTAMP_COLUMNS:
        yield from get_type_rules(name)
    yield Rule(DUPLICATE_KEY, ANY_COLUMN, MESSAGES["duplicate"])
    for name in BAR_STRING_COLUMNS:
        yield from get_type_rules(name)
        yield build_row_rule("blank", name, is_blank(col(name)))
    for name in PRICE_COLUMNS:
        yield from get_type_rules(name)
        yield build_row_rule("infinite", name, is_infinite(as_double(name)))
        yield build_row_rule("nonpositive", name, as_double(name) <= 0)
    yield Rule(TIME_ORDER, ANY_COLUMN, MESSAGES["order"])
    yield from get_type_rules("volume")
    yield build_row_rule("negative", "volume", col("volume") < 0)
    yield Rule(ROW_ORDER, ANY_COLUMN, MESSAGES["order"])
    yield build_row_rule("ohlc", ANY_COLUMN, high_too_low() | low_too_high())


def _build_table_rules(schema: StructType) -> list[Rule]:
    if missing_columns := [name for name in BAR_COLUMNS if name not in schema.names]:
        return [Rule(SCHEMA, ANY_COLUMN, MESSAGES["absent"].format(missing_columns))]
    rules = build_bar_rules(
        missing=lambda name: is_missing(col(name), schema[name].dataType),
        type_rules=lambda name, family, message: check_column_type(
            schema, name, family, message
        ),
    )
    return list(rules)


BAR_CONTRACT = Contract(
    name="bars",
    key=BAR_KEY,
    expected_columns=lambda schema: BAR_TYPE_FAMILIES,
    rules=_build_table_rules,
    is_valid_row=lambda schema: is_valid_bar(),
)
