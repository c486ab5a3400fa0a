"""Queries that build, store and refresh labels and join them to features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from barsmith.audits.diff import changed_columns
from barsmith.features.labels import with_next_bar
from barsmith.functions.times import TimestampLike, timestamp_literal
from barsmith.models.examples import build_examples_isolated
from barsmith.plans.labels import store_direction_labels, store_volatility_labels
from barsmith.plans.refresh import live_labels
from barsmith.queries import shared_sql as sql
from barsmith.queries.inputs import LAST_REFRESH, InputTables
from barsmith.schemas import ABS_RETURN_LABEL, DIRECTION_LABEL
from barsmith.storage.warehouse import Warehouse


def next_bar_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with the next bar's timestamp and close, and the signed forward return used by both labels."""
    returns_df = with_next_bar(InputTables(spark, data_dir).bars())
    return returns_df.select(
        "event_ts", "symbol", "close", "next_event_ts", "next_close", "next_day_return"
    )


NEXT_BAR_RETURN_SQL = f"""
WITH {sql.ACCEPTED}
SELECT event_ts, symbol, close, lead(event_ts) OVER w AS next_event_ts, lead(close) OVER w AS next_close,
       next_close / close - 1 AS next_day_return
FROM accepted WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)"""


def volatility_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the primary label (absolute next-bar return) for the accepted bars."""
    return store_volatility_labels(
        InputTables(spark, data_dir).deliveries(), Warehouse.temporary(spark)
    )


VOLATILITY_LABELS_SQL = f"""
WITH {sql.LABELS} SELECT event_ts, symbol, snapshot_id, target_next_day_abs_return FROM next_moves"""


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the secondary label (whether the next-bar return is positive) for the raw delivered rows."""
    return store_direction_labels(
        InputTables(spark, data_dir).deliveries(), Warehouse.temporary(spark)
    )


DIRECTION_LABELS_SQL = """
WITH paired AS (
    SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY event_ts NULLS LAST, row_id) AS next_close
    FROM market_bars WHERE symbol IS NOT NULL),
moves AS (
    SELECT *, CASE WHEN close <> 0 THEN next_close / close - 1
                   WHEN signbit(close) THEN next_close * '-inf'::DOUBLE
                   WHEN close = 0 THEN next_close * 'inf'::DOUBLE END AS r
    FROM paired)
SELECT event_ts, symbol, snapshot_id, (r > 0)::BIGINT AS target_next_day_direction FROM moves WHERE NOT isnan(r)"""


def labels_incremental(
    spark: SparkSession, data_dir: str, last_refresh: TimestampLike = LAST_REFRESH
) -> DataFrame:
    """Store labels as of the last refresh, apply later deliveries incrementally and return the changed labels."""
    deliveries_df = InputTables(spark, data_dir).deliveries()
    is_before_refresh = col("ingested_at") < timestamp_literal(last_refresh)
    label_table = live_labels(Warehouse.temporary(spark))
    label_table.take(deliveries_df.filter(is_before_refresh))
    refreshed_df = label_table.take(deliveries_df.filter(~is_before_refresh))

    return refreshed_df.filter(
        size(changed_columns([ABS_RETURN_LABEL], exact=[DIRECTION_LABEL])) > 0
    ).select(
        "event_ts",
        "symbol",
        "change",
        f"new.{ABS_RETURN_LABEL}",
        f"new.{DIRECTION_LABEL}",
        col("old")[ABS_RETURN_LABEL].alias("old_abs_return"),
        col("old")[DIRECTION_LABEL].alias("old_direction"),
    )


LABELS_INCREMENTAL_SQL = f"""
WITH {sql.LABELS}, {sql.EARLIER_BARS}, was AS ({sql.labels("earlier_bars")})
SELECT event_ts, symbol, CASE WHEN was.label_ts IS NULL THEN 'insert' ELSE 'update' END AS change,
       now.target_next_day_abs_return, now.target_next_day_direction,
       was.target_next_day_abs_return AS old_abs_return, was.target_next_day_direction AS old_direction
FROM next_moves now LEFT JOIN was USING (symbol, event_ts)
WHERE old_direction IS DISTINCT FROM now.target_next_day_direction
   OR {sql.beyond_tolerance("old_abs_return", "now.target_next_day_abs_return")}"""


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples by combining each point-in-time feature row with both of its labels."""
    return build_examples_isolated(InputTables(spark, data_dir).bars())


LABELLED_FEATURES_SQL = f"WITH {sql.EXAMPLES} SELECT * FROM examples"
