"""Queries that ingest delivered bars into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.contracts.acceptance import get_bars_as_of
from barsmith.functions.times import TimestampLike
from barsmith.plans.csv_snapshots import export_csv_snapshots
from barsmith.plans.daily_bars import store_daily_bars
from barsmith.plans.intake import (
    BarHistory,
    combine_inputs,
    quarantine_bars,
    run_intake,
    store_revisions,
)
from barsmith.queries import shared_sql as sql
from barsmith.queries.csv_exports import CSV_ROWS
from barsmith.queries.inputs import InputTables
from barsmith.schemas import BAR_COLUMNS
from barsmith.sources.parquet import BarSnapshots
from barsmith.sources.views import read_bars_view
from barsmith.storage.warehouse import Warehouse

_BAR_COLUMN_LIST = sql.column_list(sql.BAR_NAMES)


def parquet_snapshot_scan(
    spark: SparkSession, data_dir: str, snapshot_id: str = "snap-2025-06"
) -> DataFrame:
    """Write the exports as one Parquet version per snapshot and read the requested version back unchanged."""
    snapshots = BarSnapshots(spark, Warehouse.temporary(spark).path("bars/snapshots"))
    snapshots.store(InputTables(spark, data_dir).deliveries())
    return snapshots.load(snapshot_id)


PARQUET_SNAPSHOT_SCAN_SQL = (
    "SELECT * FROM market_bars WHERE snapshot_id = 'snap-2025-06'"
)


def bar_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries into a table that meets the bar contract, keeping the latest valid version of each bar."""
    return run_intake(
        InputTables(spark, data_dir).deliveries(), Warehouse.temporary(spark)
    )


BAR_INTAKE_SQL = f"WITH {sql.ACCEPTED} SELECT row_id, {_BAR_COLUMN_LIST} FROM accepted"


def bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows rejected during ingestion, with their rejection reasons."""
    rejected_df = quarantine_bars(
        InputTables(spark, data_dir).deliveries(), Warehouse.temporary(spark)
    )
    return rejected_df.select(
        "row_id", "export_id", "event_ts", "symbol", "reasons", "kept_row_id"
    )


BAR_QUARANTINE_SQL = f"""
WITH {sql.ACCEPTED}
SELECT v.row_id, v.export_id, event_ts, symbol, ['superseded'] AS reasons, a.row_id AS kept_row_id
FROM valid v JOIN accepted a USING (symbol, event_ts) WHERE v.row_id <> a.row_id
UNION ALL
SELECT row_id, export_id, event_ts, symbol, list_filter([
    CASE WHEN {sql.HAS_MISSING_VALUE} THEN 'missing' END,
    CASE WHEN {sql.render_each(sql.blank("$"), sql.TEXT_NAMES, " OR ")} THEN 'blank' END,
    CASE WHEN {sql.render_each("isinf($)", sql.PRICE_NAMES, " OR ")} THEN 'infinite' END,
    CASE WHEN {sql.render_each("$ <= 0", sql.PRICE_NAMES, " OR ")} THEN 'nonpositive' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END,
    CASE WHEN {sql.HIGH_TOO_LOW} OR {sql.LOW_TOO_HIGH} THEN 'ohlc' END], lambda reason: reason IS NOT NULL), NULL
FROM market_bars WHERE NOT {sql.IS_VALID_BAR}"""


def bar_inputs_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate bars from the curated view, Parquet and CSV exports, recording each bar's origin."""
    inputs = InputTables(spark, data_dir)
    with inputs.curated_view() as view_name:
        curated_df = read_bars_view(spark, view_name)
        return combine_inputs(
            curated_df,
            inputs.deliveries(),
            inputs.csv_exports().bars,
            Warehouse.temporary(spark),
        )


BAR_INPUTS_UNION_SQL = f"""
WITH {CSV_ROWS},
offers AS (
    SELECT {_BAR_COLUMN_LIST}, 'view' AS origin, 0 AS file_id, 0 AS place FROM curated_bars
    UNION ALL SELECT {_BAR_COLUMN_LIST}, 'parquet', 0, row_id FROM market_bars
    UNION ALL SELECT {_BAR_COLUMN_LIST}, 'csv', file_id, line_no FROM csv_rows),
candidates AS (SELECT * FROM offers WHERE {sql.IS_VALID_BAR})
SELECT {_BAR_COLUMN_LIST}, origin
FROM ({sql.latest("candidates", "symbol, event_ts", "ingested_at DESC, origin DESC, file_id DESC, place DESC")})"""


def bar_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the curated history and return each bar with its merge action."""
    inputs = InputTables(spark, data_dir)
    history = BarHistory(Warehouse.temporary(spark))
    history.start_from(inputs.table("curated_bars"))
    return history.merge(inputs.deliveries(), delivery="exports")


BAR_HISTORY_MERGE_SQL = f"""
WITH {sql.ACCEPTED},
versions AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, event_ts) AS n_versions
    FROM (SELECT {_BAR_COLUMN_LIST}, false AS incoming FROM curated_bars UNION ALL SELECT {_BAR_COLUMN_LIST}, true FROM accepted))
SELECT {_BAR_COLUMN_LIST}, CASE WHEN NOT incoming THEN 'kept' WHEN n_versions = 1 THEN 'inserted' ELSE 'updated' END AS action
FROM ({sql.latest("versions", "symbol, event_ts", "ingested_at DESC, incoming")})"""


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every bar revision with its validity interval (SCD Type 2) to support as-of queries."""
    return store_revisions(
        InputTables(spark, data_dir).deliveries(), Warehouse.temporary(spark)
    )


BAR_REVISION_HISTORY_SQL = f"""
WITH {sql.ACCEPTED},
starts AS (
    SELECT * FROM valid WINDOW w AS (PARTITION BY symbol, event_ts ORDER BY ingested_at, row_id)
    QUALIFY {sql.render_each("$ IS DISTINCT FROM lag($) OVER w", [*sql.PRICE_NAMES, "volume"], " OR ")})
SELECT event_ts, symbol, row_number() OVER w AS revision, open, high, low, close, volume, snapshot_id,
       ingested_at AS known_from, lead(ingested_at) OVER w AS known_to
FROM starts WINDOW w AS (PARTITION BY symbol, event_ts ORDER BY ingested_at, row_id)"""


def bars_as_of(
    spark: SparkSession, data_dir: str, moment: TimestampLike = "2025-07-01T00:00:00Z"
) -> DataFrame:
    """Return the bars as of ``moment`` for backtesting, ignoring any rows ingested later."""
    return get_bars_as_of(InputTables(spark, data_dir).deliveries(), moment).select(
        *BAR_COLUMNS
    )


BARS_AS_OF_SQL = f"""
WITH {sql.ACCEPTED}, known AS (SELECT * FROM valid WHERE ingested_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT {_BAR_COLUMN_LIST} FROM ({sql.latest("known", "symbol, event_ts", "ingested_at DESC, row_id DESC")})"""


def daily_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate and store one valid bar per symbol and UTC date, so features and labels can use trading days."""
    return store_daily_bars(
        InputTables(spark, data_dir).deliveries(), Warehouse.temporary(spark)
    )


DAILY_BAR_ROLLUP_SQL = f"""
WITH {sql.ACCEPTED},
days AS (
    SELECT {sql.utc_day("event_ts")} AS day, symbol, first(open ORDER BY event_ts) AS open, max(high) AS high,
           min(low) AS low, last(close ORDER BY event_ts) AS close, sum(volume) AS volume,
           {sql.render_each("last($ ORDER BY event_ts) AS $", ("source", "snapshot_id"))},
           max(ingested_at) AS ingested_at, count(*) AS n_bars
    FROM accepted GROUP BY ALL)
SELECT to_timestamp(epoch(day)) AS event_ts, * EXCLUDE (day) REPLACE (volume::BIGINT AS volume)
FROM days WHERE try_cast(volume AS BIGINT) IS NOT NULL"""


def csv_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accepted bars as validated CSV snapshots with ISO timestamps, and read the files back."""
    return export_csv_snapshots(
        InputTables(spark, data_dir).deliveries(), Warehouse.temporary(spark)
    ).bars()


_ISO_TEXT = "replace(strftime(make_timestamp(epoch_us($)), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS $_text"

CSV_SNAPSHOT_EXPORT_SQL = f"""
WITH {sql.ACCEPTED} SELECT {_BAR_COLUMN_LIST}, {sql.render_each(_ISO_TEXT, ("event_ts", "ingested_at"))} FROM accepted"""
