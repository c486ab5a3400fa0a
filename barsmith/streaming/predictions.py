"""Streaming jobs that score feature rows and evaluate predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from barsmith.contracts.acceptance import filter_valid_feature_rows
from barsmith.functions.times import utc_date
from barsmith.models.inference import PRODUCTION, filter_by_stage, score
from barsmith.models.outcomes import finite_predictions, with_outcomes
from barsmith.monitoring.performance import daily_errors
from barsmith.operators.joins import bloom_prefilter
from barsmith.operators.keys import latest_per_key
from barsmith.operators.small_tables import create_local_table
from barsmith.plans.predictions import SCORE_COLUMNS, PredictionStore
from barsmith.plans.refresh import live_labels
from barsmith.schemas import SNAPSHOT_PRECEDENCE
from barsmith.storage.dated import DatePartitionedTable
from barsmith.storage.scratch import materialize
from barsmith.storage.upserts import replace_keys, upsert_latest
from barsmith.storage.warehouse import Warehouse
from barsmith.streaming.bars import ingest_batch
from barsmith.streaming.batches import for_each_batch, with_batch_positions

LATEST_PREDICTIONS = "predictions/latest"
DAILY_ERRORS = "monitoring/daily_errors"


def score_on_arrival(
    feature_stream: DataFrame, registry: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Score each symbol's latest valid feature row with the production models and upsert the predictions."""
    precedence = ["event_ts", *SNAPSHOT_PRECEDENCE]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_features = filter_valid_feature_rows(
            with_batch_positions(batch, batch_id, warehouse, "inference")
        )
        latest = latest_per_key(
            valid_features, ["symbol", "feature_set_version"], precedence
        )
        scored = score(latest, filter_by_stage(registry, PRODUCTION)).select(
            *SCORE_COLUMNS, *SNAPSHOT_PRECEDENCE
        )
        upsert_latest(
            warehouse.table(LATEST_PREDICTIONS),
            materialize(scored),
            ["symbol", "model_id"],
            precedence,
        )

    return for_each_batch(feature_stream, warehouse, "inference", process_batch)


def track_daily_errors(
    prediction_stream: DataFrame,
    bar_stream: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Update each model's daily error metrics from a prediction stream and a bar stream.

    Both streams run in one query, so either side may arrive first and there are no concurrent writes. Each date
    affected by a batch is recomputed from the stored predictions and labels, so a rescored prediction
    or restated bar replaces its previous contribution.
    """
    prediction_store = PredictionStore(warehouse)
    labels = live_labels(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        log, bars = (
            batch.filter(col(side).isNotNull()).select(f"{side}.*")
            for side in ("prediction", "bar")
        )
        prediction_store.load(log, batch_id)
        relabelled = labels.refresh(
            ingest_batch(bars, batch_id, warehouse, "daily_errors")
        )

        affected = _with_event_date(
            relabelled.select("event_ts").union(
                finite_predictions(log).select("event_ts")
            )
        )
        affected_dates = [
            day for (day,) in affected.select("event_date").distinct().collect()
        ]
        common_dates = labels.table.in_stored_months(
            prediction_store.table.in_stored_months(affected_dates)
        )
        predictions = _read_dates(prediction_store.table, common_dates)
        outcomes = bloom_prefilter(
            _read_dates(labels.table, common_dates), predictions, ["symbol"]
        )
        scored = with_outcomes(predictions, registry, outcomes)
        dates_to_replace = create_local_table(
            warehouse.spark, zip(affected_dates), "event_date date"
        )
        replace_keys(
            warehouse.table(DAILY_ERRORS), dates_to_replace, daily_errors(scored)
        )

    combined_stream = prediction_stream.select(
        struct("*").alias("prediction")
    ).unionByName(bar_stream.select(struct("*").alias("bar")), allowMissingColumns=True)
    return for_each_batch(combined_stream, warehouse, "daily_errors", process_batch)


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date(col("event_ts")))


def _read_dates(table: DatePartitionedTable, dates: list[date]) -> DataFrame:
    return table.read(table.partitions_on(dates)).filter(
        utc_date(col("event_ts")).isin(dates)
    )
