"""Data quality reports listing all violations: counts per rule, invalid values and duplicate keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnan,
    lit,
    struct,
)

from barsmith.contracts.bars import (
    BAR_CONTRACT,
    high_too_low,
    is_invalid_bar,
    low_too_high,
)
from barsmith.contracts.order import row_order_breaks, time_order_breaks
from barsmith.contracts.rules import (
    DUPLICATE_KEY,
    ROW_ORDER,
    TIME_ORDER,
    Contract,
    Rule,
    get_column_status,
)
from barsmith.contracts.snapshots import SNAPSHOT_CONTRACT
from barsmith.functions.scalar import (
    all_of,
    any_of,
    as_double,
    first_name_where,
    is_finite,
    names_where,
)
from barsmith.operators.joins import join_lookup
from barsmith.operators.keys import repeated_keys, drop_null_keys
from barsmith.operators.small_tables import create_local_table
from barsmith.schemas import BAR_COLUMNS, feature_columns
from barsmith.storage.scratch import materialize


def build_schema_report(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each table's column statuses against the bar and snapshot contracts, without reading data."""
    rows = [
        (
            table_name,
            contract.name,
            name,
            family,
            get_column_status(df.schema, name, family),
        )
        for table_name, df in tables.items()
        for contract in (BAR_CONTRACT, SNAPSHOT_CONTRACT)
        for name, family in contract.expected_columns(df.schema).items()
    ]
    schema = "table_name string, contract string, column_name string, expected string, status string"
    return create_local_table(spark, rows, schema)


def count_violations(
    df: DataFrame,
    contract: Contract,
    *,
    position: str = "row_id",
    ordered_within: Sequence[str] = (),
) -> DataFrame:
    """Count violating rows (``n_bad``) per rule and column, including zero counts.

    Key uniqueness is checked across the whole table; ordering is checked per ``ordered_within`` group.
    """
    data_df = df.drop(position)
    contract.require_schema(data_df)
    rules = contract.rules(data_df.schema)

    def build_report_columns(rule: Rule, count: Column) -> list[Column]:
        return [
            lit(rule.name).alias("rule"),
            lit(rule.column).alias("column_name"),
            count.alias("n_bad"),
        ]

    row_rule_counts = [
        struct(*build_report_columns(rule, count_if(rule.broken)))
        for rule in rules
        if rule.broken is not None
    ]
    count_dfs = [df.agg(array(*row_rule_counts).alias("lines")).select(inline("lines"))]
    for rule in rules:
        if rule.name == DUPLICATE_KEY:
            duplicate_keys_df = repeated_keys(
                drop_null_keys(df, contract.key), contract.key
            )
            count_dfs.append(
                duplicate_keys_df.agg(
                    *build_report_columns(
                        rule, coalesce(F.sum(col("n_rows") - 1), lit(0))
                    )
                )
            )
        elif rule.name in (TIME_ORDER, ROW_ORDER):
            find_violations = (
                time_order_breaks if rule.name == TIME_ORDER else row_order_breaks
            )
            count_dfs.append(
                find_violations(df, [position], ordered_within).agg(
                    *build_report_columns(rule, F.count("*"))
                )
            )
    return reduce(DataFrame.union, count_dfs)


def find_duplicate_keys(
    df: DataFrame,
    key_columns: Sequence[str],
    distinct_counts: Mapping[str, Column],
    position: str = "row_id",
) -> DataFrame:
    """Return each duplicate key with its row count, requested distinct counts, and first and last position.

    Duplicates are detected using only the key columns, so full rows are shuffled only for duplicate keys.
    """
    duplicate_keys_df = materialize(
        repeated_keys(drop_null_keys(df, key_columns), key_columns).select(*key_columns)
    )
    return (
        join_lookup(df, duplicate_keys_df, key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                count_distinct(value).alias(name)
                for name, value in distinct_counts.items()
            ),
            F.min(position).alias(f"first_{position}"),
            F.max(position).alias(f"last_{position}"),
        )
    )


def find_invalid_bar_cells(bars: DataFrame) -> DataFrame:
    """Return one bar row per invalid cell, with its ``column_name`` and the first ``rule`` it violates."""
    rules = BAR_CONTRACT.row_rules(bars)
    first_violations = {
        name: first_name_where(
            {rule.name: rule.broken for rule in rules if rule.column == name}
        )
        for name in BAR_COLUMNS
    }
    return _explode_violations(
        bars.filter(is_invalid_bar()), first_violations, "column_name", "rule"
    )


def find_inconsistent_bars(bars: DataFrame) -> DataFrame:
    """Return the bars flagged ``high_too_low`` or ``low_too_high``."""
    flagged_df = bars.withColumns(
        {"high_too_low": high_too_low(), "low_too_high": low_too_high()}
    )
    return flagged_df.filter(col("high_too_low") | col("low_too_high"))


def find_invalid_metadata(snapshot: DataFrame) -> DataFrame:
    """Return feature rows with null or blank metadata, adding ``null_columns`` and ``blank_columns``."""
    rules = [
        rule
        for rule in SNAPSHOT_CONTRACT.row_rules(snapshot)
        if rule.name in ("missing", "blank")
    ]

    def get_invalid_columns(rule_name: str) -> Column:
        return names_where(
            {rule.column: rule.broken for rule in rules if rule.name == rule_name}
        )

    invalid_df = snapshot.filter(any_of(rule.broken for rule in rules))
    return invalid_df.withColumns(
        {
            "null_columns": get_invalid_columns("missing"),
            "blank_columns": get_invalid_columns("blank"),
        }
    )


def find_nonfinite_values(snapshot: DataFrame) -> DataFrame:
    """Return one snapshot row per non-finite value, with the ``feature`` name and the ``kind`` of value."""
    SNAPSHOT_CONTRACT.require_schema(snapshot)
    values = {name: as_double(name) for name in feature_columns(snapshot.schema)}
    kinds = {
        name: first_name_where(
            {
                "null": value.isNull(),
                "nan": isnan(value),
                "positive_infinity": value == math.inf,
                "negative_infinity": value == -math.inf,
            }
        )
        for name, value in values.items()
    }
    return _explode_violations(
        snapshot.filter(~all_of(map(is_finite, values.values()))),
        kinds,
        "feature",
        "kind",
    )


def _explode_violations(
    df: DataFrame, violations: Mapping[str, Column], name_column: str, value_column: str
) -> DataFrame:
    """Explode each input row into one row per non-null entry in ``violations``."""
    cells = [
        struct(lit(name).alias(name_column), value.alias(value_column))
        for name, value in violations.items()
    ]
    return df.select("*", inline(array(*cells))).filter(col(value_column).isNotNull())
