"""Scalar expressions whose results do not depend on ANSI mode or on Spark's NaN ordering."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    exp,
    format_string,
    inline,
    isnan,
    lit,
    nanvl,
    struct,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

# Matches strings containing only Unicode whitespace and the four ASCII information separators.
BLANK_PATTERN = r"(?U)\A[\s\x1c-\x1f]*\z"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_double(name: str) -> Column:
    """Cast the named numeric column to double."""
    return column(name).cast("double")


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive ``select`` expressions in a generator to block predicate pushdown.

    Pushing a filter through a projection duplicates the whole expression for every reference to its column.
    Generator output is never duplicated this way.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return null_to_false(F.abs(value.cast("double")) < math.inf)


def is_infinite(value: Column) -> Column:
    """Return true for positive or negative infinity."""
    return F.abs(value) == math.inf


def is_missing(value: Column, data_type: DataType) -> Column:
    """Return true for null and, in a floating-point column, for NaN."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()


def is_blank(text: Column) -> Column:
    """Return true for empty or whitespace-only text, and null for null.

    Nearly all text starts with a printable ASCII character, so the range check usually short-circuits the regex.
    """
    return ~text.between("!", "~") & text.rlike(BLANK_PATTERN)


def is_less_than(left: Column, right: Column) -> Column:
    """Evaluate IEEE ``left < right``: false for null or NaN, which Spark would order above every number."""
    return null_to_false((left < right) & ~isnan(right))


def divide(dividend: Column, divisor: Column) -> Column:
    """Divide with IEEE semantics: a non-zero number over zero is signed infinity and 0/0 is NaN."""
    return when(divisor == 0, dividend * F.pow(divisor, -1)).otherwise(
        dividend / divisor
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def logistic(score: Column) -> Column:
    """Convert a log-odds score to a probability."""
    return 1 / (1 + exp(-score))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def first_name_where(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def listing(template: str, names: Column) -> Column:
    """Fill the template's ``{}`` placeholder with an array of names, formatted as ``['a', 'b']``."""
    return format_string(template.format("['%s']"), array_join(names, "', '"))
