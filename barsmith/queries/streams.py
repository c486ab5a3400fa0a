"""Streaming queries. Each replays a stored table in several batches and restarts its job after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.features.definitions import BASIC_FEATURES, POINT_IN_TIME_FEATURES
from barsmith.plans.current_bars import CurrentBarStore
from barsmith.plans.predictions import SCORE_COLUMNS
from barsmith.plans.refresh import live_features, live_labels
from barsmith.queries import shared_sql as sql
from barsmith.queries.csv_exports import CSV_VERDICTS
from barsmith.queries.inputs import GENERATED_AT, InputTables
from barsmith.queries.intake import BAR_INTAKE_SQL
from barsmith.queries.serving import MODEL_SCORES
from barsmith.queries.snapshots import PIT_FEATURE_SNAPSHOT_SQL
from barsmith.sources.csv_files import ExportGranularity, restore_csv_files
from barsmith.storage.warehouse import Warehouse
from barsmith.streaming import append_only, bars, csv_arrivals, ledger, predictions
from barsmith.streaming.replay import ReplaySource, run_replay


def _replay_bars(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(InputTables(spark, data_dir).deliveries(), "row_id")


def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV exports on arrival, load the valid ones, and return the resulting bar table."""
    source = ReplaySource(
        InputTables(spark, data_dir).table("csv_lines"),
        "file_id",
        deliver=restore_csv_files,
    )
    warehouse = Warehouse.temporary(spark)
    run_replay(
        csv_arrivals.watch_csv_folder(
            source.folder, warehouse, ExportGranularity.NUMBERED_FOLDERS
        ),
        source,
    )
    return warehouse.read(csv_arrivals.CSV_BARS)


STREAM_CSV_ARRIVALS_SQL = f"""
WITH {CSV_VERDICTS} {sql.latest("passing_bars", "symbol, event_ts", "ingested_at DESC, file_id DESC")}"""


def stream_bar_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream containing duplicates, late rows and restatements, and return the current bars."""
    source = _replay_bars(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_replay(bars.maintain_current_bars(source.stream(), warehouse), source)
    return CurrentBarStore(warehouse).table.read()


STREAM_BAR_INTAKE_SQL = BAR_INTAKE_SQL


def stream_delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plain ten-column exports in arrival order and report how each one changed the stored bars."""
    source = ledger.build_export_replay(InputTables(spark, data_dir).deliveries())
    warehouse = Warehouse.temporary(spark)
    run_replay(ledger.maintain_delivery_ledger(source.folder, warehouse), source)
    return warehouse.read(ledger.LEDGER)


STREAM_DELIVERY_LEDGER_SQL = f"""
WITH {sql.ACCEPTED},
deliveries AS (
    SELECT export_id, row_number() OVER (ORDER BY max(ingested_at) NULLS FIRST, export_id) AS delivery_no,
           count(*) AS n_rows, count(*) FILTER (NOT {sql.IS_VALID_BAR}) AS n_invalid
    FROM market_bars GROUP BY export_id),
offers AS (
    SELECT *, (open, high, low, close, volume) AS figures,
           ingested_at < max(ingested_at) OVER (PARTITION BY symbol, event_ts ORDER BY delivery_no) AS is_stale
    FROM ({sql.latest("valid", "export_id, symbol, event_ts", "ingested_at DESC, row_id DESC")})
    JOIN deliveries USING (export_id)),
effects AS (
    SELECT export_id, is_stale,
           figures <> lag(figures) OVER w AS differs, row_number() OVER w = 1 AS is_first
    FROM offers WINDOW w AS (PARTITION BY symbol, event_ts, is_stale ORDER BY delivery_no))
SELECT export_id, delivery_no, n_rows, n_invalid, n_rows - n_invalid - count(is_stale) AS n_repeated,
       count(*) FILTER (NOT is_stale AND is_first) AS n_inserted, count(*) FILTER (is_stale) AS n_stale,
       count(*) FILTER (NOT is_stale AND NOT is_first AND differs) AS n_restated,
       count(*) FILTER (NOT is_stale AND NOT is_first AND NOT differs) AS n_resent
FROM deliveries LEFT JOIN effects USING (export_id) GROUP BY 1, 2, 3, 4"""


def stream_contract_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running daily counts of invalid and late bars per source."""
    source = _replay_bars(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_replay(bars.monitor_deliveries(source.stream(), warehouse), source)
    return warehouse.read(bars.DELIVERY_COUNTS)


STREAM_CONTRACT_MONITOR_SQL = f"""
SELECT {sql.utc_day("ingested_at")} AS ingest_date, source, count(*) AS n_rows,
       count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND epoch_us(ingested_at) - epoch_us(event_ts) > 48 * 3600e6) AS n_late,
       max(event_ts) FILTER (is_valid) AS last_event_ts
FROM (SELECT *, {sql.IS_VALID_BAR} AS is_valid FROM market_bars) GROUP BY ALL"""


def stream_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit basic features once per bar on arrival. Late bars are excluded and never update emitted rows."""
    source = _replay_bars(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_replay(
        append_only.emit_features_once(source.stream(), warehouse, BASIC_FEATURES),
        source,
    )
    return warehouse.read(append_only.EMITTED_FEATURES).drop("generated_at")


STREAM_BASIC_FEATURES_SQL = f"""
WITH {sql.ACCEPTED},
taken AS (
    SELECT * FROM valid
    QUALIFY coalesce(event_ts > max(event_ts) OVER (
        PARTITION BY symbol ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT * EXCLUDE (generated_at) FROM ({sql.finite_only(sql.basic_features("taken"))})"""


def stream_pit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain point-in-time features from a stream, recomputing them after late or restated bars."""
    source = _replay_bars(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_replay(
        bars.maintain_live_features(
            source.stream(), warehouse, POINT_IN_TIME_FEATURES, GENERATED_AT
        ),
        source,
    )
    return live_features(warehouse, POINT_IN_TIME_FEATURES).table.read()


STREAM_PIT_FEATURES_SQL = PIT_FEATURE_SNAPSHOT_SQL


def stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain labels from a stream, recomputing them after late or restated bars."""
    source = _replay_bars(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_replay(bars.maintain_live_labels(source.stream(), warehouse), source)
    return live_labels(warehouse).table.read()


STREAM_LABELS_SQL = f"WITH {sql.LABELS} SELECT * FROM next_moves"


def stream_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feature rows on arrival and return each production model's latest prediction per symbol."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    source = ReplaySource(inputs.feature_rows(), "row_id")
    run_replay(
        predictions.score_on_arrival(source.stream(), inputs.registry(), warehouse),
        source,
    )
    return warehouse.read(predictions.LATEST_PREDICTIONS).select(*SCORE_COLUMNS)


STREAM_INFERENCE_SQL = f"""
WITH {MODEL_SCORES}
SELECT model_id, event_ts, symbol, snapshot_id, predicted
FROM ({sql.latest("model_scores", "model_id, symbol", "event_ts DESC")}) WHERE stage = 'production'"""


def stream_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each model's daily error metrics from the prediction and bar streams."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    log_source = ReplaySource(inputs.prediction_log(), "prediction_id")
    bar_source = _replay_bars(spark, data_dir)
    job = predictions.track_daily_errors(
        log_source.stream(), bar_source.stream(), inputs.registry(), warehouse
    )
    run_replay(job, log_source, bar_source)
    return warehouse.read(predictions.DAILY_ERRORS)


STREAM_PREDICTION_ERRORS_SQL = f"""
WITH {sql.OUTCOMES}
SELECT model_id, {sql.utc_day("event_ts")} AS event_date, count(*) AS n_rows, avg(predicted) AS mean_predicted,
       avg(outcome) AS mean_outcome, avg(abs(predicted - outcome)) AS mae
FROM scored GROUP BY ALL"""
