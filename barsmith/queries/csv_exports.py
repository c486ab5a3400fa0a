"""Queries that parse and validate CSV bar exports and build features from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.contracts.csv_exports import ValidatedExports
from barsmith.features.definitions import BASIC_FEATURES, POINT_IN_TIME_FEATURES
from barsmith.plans.snapshots import features_from_csv
from barsmith.queries import shared_sql as sql
from barsmith.queries.inputs import GENERATED_AT, InputTables
from barsmith.sources.csv_bars import (
    detect_header_drift,
    parse_exports,
    find_unparseable_cells,
)
from barsmith.sources.csv_files import with_archived_line_numbers
from barsmith.storage.warehouse import Warehouse

_TIME_NAMES = ("event_ts", "ingested_at")
_IS_NUMBER = r"regexp_full_match($_cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf')"
_PARSE_TIMESTAMP = r"""CASE WHEN $_cell NOT LIKE '0000%'
    AND regexp_full_match($_cell, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ)?')
    THEN to_timestamp(epoch(try_cast(rtrim($_cell, 'Z') AS TIMESTAMP))) END AS $"""
_CELLS = r"""list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""

CSV_ROWS = f"""
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN line_text = '' THEN [] ELSE {_CELLS} END AS cells
    FROM csv_lines),
headers AS (
    SELECT file_id, cells AS names, {sql.names_where("NOT list_contains(cells, '$')", sql.BAR_NAMES)} AS absent
    FROM split_lines WHERE is_header),
bound_cells AS (
    SELECT file_id, line_no,
           {sql.render_each("nullif(nullif(cells[list_position(names, '$')], ''), 'NaN') AS $_cell", sql.BAR_NAMES)}
    FROM split_lines JOIN headers USING (file_id) WHERE NOT is_header AND line_text <> ''),
csv_rows AS (
    SELECT *, {sql.render_each("$_cell AS $", sql.TEXT_NAMES)}, {sql.render_each(_PARSE_TIMESTAMP, _TIME_NAMES)},
           {sql.render_each(f"CASE WHEN {_IS_NUMBER} THEN try_cast($_cell AS DOUBLE) END AS $", sql.PRICE_NAMES)},
           CASE WHEN regexp_full_match(volume_cell, '[+-]?[0-9]+') THEN try_cast(volume_cell AS BIGINT) END AS volume
    FROM bound_cells)"""

_IS_UNPARSEABLE = "$ IS NULL AND $_cell IS NOT NULL"
_TYPE_CHECKS = {
    name: f"WHEN {predicate} THEN '$ must be {expected_type}'".replace("$", name)
    for expected_type, predicate, column_names in [
        ("datetime", f"bool_or({_IS_UNPARSEABLE})", _TIME_NAMES),
        ("string", f"bool_and({_IS_NUMBER})", sql.TEXT_NAMES),
        ("number", f"bool_or({_IS_UNPARSEABLE})", sql.PRICE_NAMES),
        ("integer", f"bool_or({_IS_UNPARSEABLE})", ["volume"]),
    ]
    for name in column_names
}
_FIRST_FAILURE = sql.bar_failures(
    sql.render_each("$_cell IS NULL", sql.BAR_NAMES, " OR "), _TYPE_CHECKS
)

CSV_VERDICTS = f"""{CSV_ROWS},
judged AS (
    SELECT file_id, count(*) AS n_rows, CASE {_FIRST_FAILURE} END AS failure
    FROM ({sql.with_order_flags("csv_rows", "file_id", "line_no")}) GROUP BY file_id),
file_verdicts AS (
    SELECT file_id, coalesce(n_rows, 0) AS n_rows, len(absent) = 0 AND failure IS NULL AS passed,
           CASE WHEN len(absent) > 0 THEN 'Missing required columns: ' || {sql.quoted_list("absent")}
                ELSE failure END AS message
    FROM headers LEFT JOIN judged USING (file_id)),
passing_bars AS (
    SELECT file_id, {sql.column_list(sql.BAR_NAMES)} FROM csv_rows JOIN file_verdicts USING (file_id) WHERE passed)"""

_FINITE_FILES_ONLY = "SELECT * FROM built QUALIFY bool_and(isfinite(volume_change_1d)) OVER (PARTITION BY file_id)"


def csv_bar_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV data line into a typed bar. Unparseable values become null; no data lines are dropped."""
    inputs = InputTables(spark, data_dir)
    return with_archived_line_numbers(
        inputs.csv_exports().bars, inputs.table("csv_lines")
    )


CSV_BAR_SCAN_SQL = f"WITH {CSV_ROWS} SELECT file_id, line_no, {sql.column_list(sql.BAR_NAMES)} FROM csv_rows"


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in each export: missing, extra or reordered columns."""
    return detect_header_drift(
        parse_exports(InputTables(spark, data_dir).table("csv_lines"))
    )


CSV_HEADER_CHECK_SQL = f"""
WITH {CSV_ROWS},
placed AS (
    SELECT *, list_filter([{sql.render_each("list_position(names, '$')", sql.BAR_NAMES)}], lambda place: place > 0) AS places
    FROM headers)
SELECT file_id, absent AS missing_columns,
       list_filter(names, lambda name: name NOT IN ({sql.render_each("'$'", sql.BAR_NAMES)})) AS extra_columns,
       places <> list_sort(places) AS reordered,
       (SELECT count(*) FROM csv_rows WHERE csv_rows.file_id = placed.file_id) AS n_data_lines
FROM placed"""


def csv_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells that cannot be parsed as their column's data type."""
    return find_unparseable_cells(
        parse_exports(InputTables(spark, data_dir).table("csv_lines"))
    )


_TYPE_ERROR_TEMPLATE = f"""SELECT file_id, line_no, '$' AS column_name, '{{}}' AS expected, $_cell AS cell_text
FROM csv_rows WHERE {_IS_UNPARSEABLE}"""

CSV_TYPE_ERRORS_SQL = f"""
WITH {CSV_ROWS}
{sql.render_each(_TYPE_ERROR_TEMPLATE.format("datetime"), _TIME_NAMES, " UNION ALL ")} UNION ALL
{sql.render_each(_TYPE_ERROR_TEMPLATE.format("number"), sql.PRICE_NAMES, " UNION ALL ")} UNION ALL
{sql.render_each(_TYPE_ERROR_TEMPLATE.format("integer"), ["volume"])}"""


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export against the bar contract, including its schema, and report the first failure, if any."""
    return ValidatedExports(InputTables(spark, data_dir).csv_exports()).verdicts


CSV_FILE_VERDICTS_SQL = f"WITH {CSV_VERDICTS} SELECT * FROM file_verdicts"


def csv_to_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build basic features independently for each export that passes the bar and snapshot contracts."""
    exports = InputTables(spark, data_dir).csv_exports()
    return features_from_csv(
        exports, Warehouse.temporary(spark), BASIC_FEATURES, generated_at=GENERATED_AT
    )


CSV_TO_BASIC_FEATURES_SQL = f"""
WITH {CSV_VERDICTS}, built AS ({sql.basic_features("passing_bars", "file_id,")}) {_FINITE_FILES_ONLY}"""


def csv_to_pit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features independently for each export that passes the bar and snapshot contracts."""
    exports = InputTables(spark, data_dir).csv_exports()
    return features_from_csv(
        exports,
        Warehouse.temporary(spark),
        POINT_IN_TIME_FEATURES,
        generated_at=GENERATED_AT,
    )


CSV_TO_PIT_FEATURES_SQL = f"""
WITH {CSV_VERDICTS}, built AS ({sql.pit_features("passing_bars", "file_id,")}) {_FINITE_FILES_ONLY}"""
