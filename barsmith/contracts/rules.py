"""Core data contract definitions: type families, validation rules and the violation exception."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from barsmith.functions.scalar import any_of, names_where

TYPE_FAMILIES = {
    "datetime": (TimestampType, TimestampNTZType, DateType),
    "string": (StringType,),
    "numeric": (NumericType, BooleanType),
    "integer": (IntegralType,),
}

# Cross-row rules.
DUPLICATE_KEY = "duplicate_key"
TIME_ORDER = "time_order"
ROW_ORDER = "row_order"
# A violation already detected from the schema alone.
SCHEMA = "schema"

ANY_COLUMN = "*"


class ContractViolation(ValueError):
    """Raised when a table violates its contract, with the message of the first violated rule."""


@dataclass(frozen=True)
class Rule:
    """A validation rule. Rule order in the contract determines which failure is reported first."""

    name: str
    column: str
    message: str | Column
    """The error message, or an aggregate expression that builds it."""
    broken: Column | None = None
    """For row-level rules, a predicate that is true for each violating row."""
    fails: Column | None = None
    """For delivery-level rules, an aggregate that is true if the delivery fails."""

    def failure(self) -> Column | None:
        """Return an aggregate that is true if a delivery fails, or ``None`` for cross-row rules."""
        if self.name == SCHEMA:
            return lit(True)
        return self.fails if self.broken is None else bool_or(self.broken)


@dataclass(frozen=True)
class Contract:
    """The expected columns and ordered validation rules for a table type."""

    name: str
    key: tuple[str, ...]
    expected_columns: Callable[[StructType], Mapping[str, str]]
    """Returns the required columns and their type families for a given schema."""
    rules: Callable[[StructType], Sequence[Rule]]
    is_valid_row: Callable[[StructType], Column]
    """Builds a single compact predicate covering all row-level rules."""

    def fits(self, schema: StructType) -> bool:
        """Return whether all expected columns exist and match their type family."""
        return all(
            get_column_status(schema, *expected) == "ok"
            for expected in self.expected_columns(schema).items()
        )

    def require_schema(self, df: DataFrame) -> None:
        """Raise :class:`ContractViolation` for the first missing or mistyped column, without reading data."""
        if not self.fits(df.schema):
            raise ContractViolation(
                next(
                    rule.message
                    for rule in self.rules(df.schema)
                    if rule.name == SCHEMA
                )
            )

    def row_rules(self, df: DataFrame) -> list[Rule]:
        """Validate the schema and return the row-level rules."""
        self.require_schema(df)
        return [rule for rule in self.rules(df.schema) if rule.broken is not None]


def get_column_status(schema: StructType, name: str, family: str) -> str:
    """Return ``ok``, ``missing`` or ``wrong_type`` for a column. Names are case-sensitive."""
    if name not in schema.names:
        return "missing"
    return (
        "ok"
        if isinstance(schema[name].dataType, TYPE_FAMILIES[family])
        else "wrong_type"
    )


def check_column_type(
    schema: StructType, name: str, family: str, message: str
) -> list[Rule]:
    """Return a list with one failing schema rule if the column is missing or mistyped, else an empty list."""
    return (
        []
        if get_column_status(schema, name, family) == "ok"
        else [Rule(SCHEMA, name, message)]
    )


def violated_rule_names(
    rules: Sequence[Rule], aliases: Mapping[str, str] | None = None
) -> Column:
    """Return an array column with the distinct names of the rules a row violates, in contract order."""
    names = dict.fromkeys(rule.name for rule in rules)
    return names_where(
        {
            (aliases or {}).get(name, name): any_of(
                rule.broken for rule in rules if rule.name == name
            )
            for name in names
        }
    )
