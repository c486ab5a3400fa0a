"""Data quality queries for delivered bars, from export-level validation to cell-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from barsmith.contracts import reports
from barsmith.contracts.bars import BAR_CONTRACT
from barsmith.contracts.order import row_order_breaks, time_order_breaks
from barsmith.contracts.verdicts import verdicts
from barsmith.queries import shared_sql as sql
from barsmith.queries.inputs import InputTables
from barsmith.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS, tag_load_columns

_KEYED_BARS = "keyed AS (SELECT * FROM market_bars WHERE symbol IS NOT NULL AND event_ts IS NOT NULL)"

_CELL_CHECKS = [
    (
        "missing",
        "$ IS NULL",
        [name for name in sql.BAR_NAMES if name not in sql.PRICE_NAMES],
    ),
    ("missing", "$ IS NULL OR isnan($)", sql.PRICE_NAMES),
    ("blank", sql.blank("$"), sql.TEXT_NAMES),
    ("infinite", "isinf($)", sql.PRICE_NAMES),
    ("nonpositive", "$ <= 0", sql.PRICE_NAMES),
    ("negative", "$ < 0", ["volume"]),
]


def _cell_checks_sql(select_list: str) -> str:
    """Build a UNION ALL query with one SELECT over the violating rows for each rule and column."""
    return " UNION ALL ".join(
        f"""SELECT '{rule}' AS rule, '{name}' AS column_name, {rank} AS rank, {select_list}
            FROM market_bars WHERE {predicate.replace("$", name)}"""
        for rank, (rule, predicate, column_names) in enumerate(_CELL_CHECKS)
        for name in column_names
    )


def bar_export_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each Parquet export against the bar contract and report its first failed rule, if any."""
    return verdicts(
        InputTables(spark, data_dir).deliveries(),
        BAR_CONTRACT,
        position="row_id",
        by=["export_id"],
    )


BAR_EXPORT_VERDICTS_SQL = f"""
SELECT export_id, n_rows, message IS NULL AS passed, message
FROM (SELECT export_id, count(*) AS n_rows, CASE {sql.bar_failures(sql.HAS_MISSING_VALUE)} END AS message
      FROM ({sql.with_order_flags("market_bars", "export_id", "row_id")}) GROUP BY export_id)"""


def bar_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each bar contract rule across all exports."""
    return reports.count_violations(
        InputTables(spark, data_dir).deliveries(), BAR_CONTRACT
    )


BAR_CONTRACT_REPORT_SQL = f"""
WITH {_KEYED_BARS}, flagged AS ({sql.with_order_flags("keyed", "true", "row_id")})
SELECT rule, column_name, n_bad FROM ({_cell_checks_sql("count(*) AS n_bad")})
UNION ALL SELECT 'ohlc', '*', count(*) FROM market_bars WHERE {sql.HIGH_TOO_LOW} OR {sql.LOW_TOO_HIGH}
UNION ALL SELECT 'duplicate_key', '*', count(*) - count(DISTINCT (symbol, event_ts)) FROM keyed
UNION ALL SELECT 'time_order', '*', count(*) FROM flagged WHERE goes_back
UNION ALL SELECT 'row_order', '*', count(*) FROM flagged WHERE descends"""


def bar_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column of each missing, blank, infinite, non-positive or negative value."""
    invalid_cells_df = reports.find_invalid_bar_cells(
        InputTables(spark, data_dir).deliveries()
    )
    return invalid_cells_df.select("row_id", "export_id", "column_name", "rule")


BAR_BAD_CELLS_SQL = f"""
SELECT row_id, export_id, column_name, arg_min(rule, rank) AS rule
FROM ({_cell_checks_sql("row_id, export_id")}) GROUP BY ALL"""


def bar_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bar keys. ``n_variants > 1`` means the duplicates have conflicting values."""
    distinct_exprs = {
        "n_snapshots": col("snapshot_id"),
        "n_variants": struct(*BAR_VALUE_COLUMNS),
    }
    return reports.find_duplicate_keys(
        InputTables(spark, data_dir).deliveries(),
        ["event_ts", "symbol"],
        distinct_exprs,
    )


BAR_DUPLICATE_KEYS_SQL = f"""
WITH {_KEYED_BARS}
SELECT event_ts, symbol, count(*) AS n_rows, count(DISTINCT snapshot_id) AS n_snapshots,
       count(DISTINCT (open, high, low, close, volume)) AS n_variants,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM keyed GROUP BY ALL HAVING count(*) > 1"""


def bar_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose timestamp decreases within a symbol, each with that symbol's previous row."""
    violations_df = time_order_breaks(
        InputTables(spark, data_dir).deliveries(), also=["row_id"]
    )
    return violations_df.select(
        "row_id", "event_ts", "symbol", "previous_row_id", "previous_event_ts"
    )


BAR_TIME_ORDER_SQL = f"""
WITH {_KEYED_BARS}
SELECT row_id, event_ts, symbol, lag(row_id) OVER w AS previous_row_id, lag(event_ts) OVER w AS previous_event_ts
FROM keyed WINDOW w AS (PARTITION BY symbol ORDER BY row_id) QUALIFY event_ts < previous_event_ts"""


def bar_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that violate the table-wide ``(symbol, event_ts)`` sort order, within or across exports."""
    violations_df = row_order_breaks(
        InputTables(spark, data_dir).deliveries(), also=["row_id", "export_id"]
    )
    same_export = (col("export_id") == col("previous_export_id")).alias("same_export")
    return violations_df.select(
        "row_id",
        "event_ts",
        "symbol",
        "previous_row_id",
        "previous_event_ts",
        "previous_symbol",
        same_export,
    )


BAR_ROW_ORDER_SQL = f"""
WITH {_KEYED_BARS}
SELECT row_id, event_ts, symbol, lag(row_id) OVER w AS previous_row_id, lag(event_ts) OVER w AS previous_event_ts,
       lag(symbol) OVER w AS previous_symbol, export_id = lag(export_id) OVER w AS same_export
FROM keyed WINDOW w AS (ORDER BY row_id)
QUALIFY symbol < previous_symbol OR (symbol = previous_symbol AND event_ts < previous_event_ts)"""


def bar_invalid_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose high or low is inconsistent with their other OHLC prices."""
    invalid_df = reports.find_inconsistent_bars(
        InputTables(spark, data_dir).deliveries()
    )
    return invalid_df.select(
        "row_id", "event_ts", "symbol", *PRICE_COLUMNS, "high_too_low", "low_too_high"
    )


BAR_INVALID_OHLC_SQL = f"""
SELECT row_id, event_ts, symbol, open, high, low, close,
       {sql.HIGH_TOO_LOW} AS high_too_low, {sql.LOW_TOO_HIGH} AS low_too_high
FROM market_bars WHERE high_too_low OR low_too_high"""


def schema_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored table schemas against both contracts. Run this check before a large job."""
    inputs = InputTables(spark, data_dir)
    table_names = ("market_bars", "curated_bars", "feature_rows")
    tables = {
        name: tag_load_columns(inputs.table(name), "row_id", "export_id", "batch_id")
        for name in table_names
    }
    return reports.build_schema_report(spark, tables)
