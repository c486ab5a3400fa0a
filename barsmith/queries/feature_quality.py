"""Data quality queries for feature snapshots delivered by an upstream team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from barsmith.contracts import reports
from barsmith.contracts.order import row_order_breaks
from barsmith.contracts.snapshots import SNAPSHOT_CONTRACT
from barsmith.contracts.verdicts import verdicts
from barsmith.functions.scalar import column
from barsmith.queries import shared_sql as sql
from barsmith.queries.inputs import InputTables
from barsmith.schemas import SNAPSHOT_KEY, feature_columns

_KEY = "event_ts, symbol, snapshot_id, feature_set_version"
_KEYED_ROWS = f"(SELECT * FROM feature_rows WHERE {sql.render_each('$ IS NOT NULL', _KEY.split(', '), ' AND ')})"
_SORTABLE_ROWS = (
    "(SELECT * FROM feature_rows WHERE symbol IS NOT NULL AND event_ts IS NOT NULL)"
)


def feature_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered batch against the snapshot contract and report its first failed rule, if any."""
    return verdicts(
        InputTables(spark, data_dir).feature_rows(),
        SNAPSHOT_CONTRACT,
        position="row_id",
        by=["batch_id"],
    )


_WHEN_BLANK = f"WHEN bool_or({sql.blank('$')}) THEN '$ cannot contain blank values'"
_WHEN_NONFINITE = "WHEN bool_or($ IS NULL OR NOT isfinite($::DOUBLE)) THEN '$ must contain finite values'"

FEATURE_BATCH_VERDICTS_SQL = f"""
SELECT batch_id, n_rows, message IS NULL AS passed, message FROM (
    SELECT batch_id, count(*) AS n_rows, {sql.names_where("bool_or($ IS NULL)", sql.METADATA_NAMES)} AS nulls,
           CASE WHEN len(nulls) > 0 THEN 'null required values: ' || {sql.quoted_list("nulls")}
                WHEN count(DISTINCT ({_KEY})) < count(*) THEN 'duplicate primary keys'
                {sql.render_each(_WHEN_BLANK, sql.IDENTIFIER_NAMES, " ")}
                WHEN bool_or(descends) THEN 'rows must be ordered by symbol and event_ts'
                {sql.render_each(_WHEN_NONFINITE, sql.DESK_NAMES, " ")}
           END AS message
    FROM ({sql.with_order_flags("feature_rows", "batch_id", "row_id")}) GROUP BY batch_id)"""


def feature_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each snapshot contract rule across all batches."""
    features_df = InputTables(spark, data_dir).feature_rows()
    return reports.count_violations(
        features_df, SNAPSHOT_CONTRACT, ordered_within=["batch_id"]
    )


_COUNT_WHERE = "SELECT '{}' AS rule, '$' AS column_name, count(*) AS n_bad FROM feature_rows WHERE {} UNION ALL "

FEATURE_CONTRACT_REPORT_SQL = f"""
{sql.render_each(_COUNT_WHERE.format("missing", "$ IS NULL"), sql.METADATA_NAMES, "")}
{sql.render_each(_COUNT_WHERE.format("blank", sql.blank("$")), sql.IDENTIFIER_NAMES, "")}
{sql.render_each(_COUNT_WHERE.format("nonfinite", "$ IS NULL OR NOT isfinite($::DOUBLE)"), sql.DESK_NAMES, "")}
SELECT 'duplicate_key', '*', count(*) - count(DISTINCT ({_KEY})) FROM {_KEYED_ROWS} UNION ALL
SELECT 'row_order', '*', count(*) FROM ({sql.with_order_flags(_SORTABLE_ROWS, "batch_id", "row_id")}) WHERE descends"""


def feature_bad_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with null or blank lineage metadata, listing the affected columns."""
    invalid_df = reports.find_invalid_metadata(
        InputTables(spark, data_dir).feature_rows()
    )
    return invalid_df.select("row_id", "batch_id", "null_columns", "blank_columns")


FEATURE_BAD_METADATA_SQL = f"""
SELECT row_id, batch_id, {sql.names_where("$ IS NULL", sql.METADATA_NAMES)} AS null_columns,
       {sql.names_where(sql.blank("$"), sql.IDENTIFIER_NAMES)} AS blank_columns
FROM feature_rows WHERE len(null_columns) + len(blank_columns) > 0"""


def feature_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate snapshot keys and count the distinct combinations of feature values for each."""
    features_df = InputTables(spark, data_dir).feature_rows()
    feature_struct = struct(*map(column, feature_columns(features_df.schema)))
    return reports.find_duplicate_keys(
        features_df, SNAPSHOT_KEY, {"n_variants": feature_struct}
    )


FEATURE_DUPLICATE_KEYS_SQL = f"""
SELECT {_KEY}, count(*) AS n_rows, count(DISTINCT ({sql.column_list(sql.DESK_NAMES)})) AS n_variants,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM {_KEYED_ROWS} GROUP BY ALL HAVING count(*) > 1"""


def feature_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that violate the ``(symbol, event_ts)`` sort order within a batch, each with its previous row."""
    violations_df = row_order_breaks(
        InputTables(spark, data_dir).feature_rows(), by=["batch_id"], also=["row_id"]
    )
    return violations_df.select(
        "row_id",
        "batch_id",
        "event_ts",
        "symbol",
        "previous_row_id",
        "previous_event_ts",
        "previous_symbol",
    )


FEATURE_ROW_ORDER_SQL = f"""
SELECT row_id, batch_id, event_ts, symbol, lag(row_id) OVER w AS previous_row_id,
       lag(event_ts) OVER w AS previous_event_ts, lag(symbol) OVER w AS previous_symbol
FROM {_SORTABLE_ROWS} WINDOW w AS (PARTITION BY batch_id ORDER BY row_id)
QUALIFY symbol < previous_symbol OR (symbol = previous_symbol AND event_ts < previous_event_ts)"""


def feature_nonfinite_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null, NaN or infinite feature value."""
    nonfinite_df = reports.find_nonfinite_values(
        InputTables(spark, data_dir).feature_rows()
    )
    return nonfinite_df.select(
        "row_id", "event_ts", "symbol", "feature_set_version", "feature", "kind"
    )


FEATURE_NONFINITE_VALUES_SQL = f"""
SELECT row_id, event_ts, symbol, feature_set_version, feature,
       CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan'
            WHEN value > 0 THEN 'positive_infinity' ELSE 'negative_infinity' END AS kind
FROM ({sql.unpivot_desk_features("feature_rows")}) WHERE value IS NULL OR NOT isfinite(value)"""
