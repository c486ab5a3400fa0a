"""Batch inference, prediction storage and model promotion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barsmith.features.definitions import POINT_IN_TIME_FEATURES
from barsmith.features.labels import compute_labels
from barsmith.functions.times import TimestampLike, timestamp_literal
from barsmith.models.inference import (
    CANDIDATE,
    PRODUCTION,
    features_at_scoring_time,
    filter_by_stage,
)
from barsmith.models.promotion import decide_promotions
from barsmith.plans.predictions import PredictionStore, run_batch_inference
from barsmith.plans.retraining import RetrainingPipeline
from barsmith.plans.snapshots import features_from_deliveries
from barsmith.plans.staged_serving import PREDICTIONS, StagedServingPipeline
from barsmith.plans.succession import ChampionChallenger
from barsmith.queries import shared_sql as sql
from barsmith.queries.inputs import GENERATED_AT, InputTables
from barsmith.storage.warehouse import Warehouse

MODEL_SCORES = f"""{sql.DESK_FEATURES},
usable_models AS (
    SELECT * FROM model_registry
    WHERE isfinite(intercept) AND len(weights) = len(list_filter(
        weights, lambda entry: isfinite(entry.weight) AND entry.feature IN ({sql.render_each("'$'", sql.DESK_NAMES)})))),
linear_scores AS (
    SELECT model_id, stage, target, event_ts, symbol, snapshot_id,
           intercept + coalesce(list_sum(list_transform(weights, lambda entry:
               entry.weight * CASE entry.feature {sql.render_each("WHEN '$' THEN $", sql.DESK_NAMES, " ")} END)), 0) AS score
    FROM current_features JOIN usable_models USING (feature_set_version)),
model_scores AS (
    SELECT *, CASE target WHEN 'direction' THEN 1 / (1 + exp(-score)) ELSE score END AS predicted
    FROM linear_scores)"""


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current feature rows with all production and candidate models, and store the predictions."""
    inputs = InputTables(spark, data_dir)
    return run_batch_inference(
        inputs.feature_rows(), inputs.registry(), Warehouse.temporary(spark)
    )


BATCH_INFERENCE_SQL = f"""
WITH {MODEL_SCORES}
SELECT model_id, event_ts, symbol, snapshot_id, predicted
FROM model_scores WHERE stage IN ('production', 'candidate')"""


def feature_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest feature row available at each logged prediction's scoring time."""
    inputs = InputTables(spark, data_dir)
    return features_at_scoring_time(
        inputs.prediction_log(), inputs.registry(), inputs.feature_rows()
    )


FEATURE_LOOKUP_AS_OF_SQL = f"""
WITH {sql.DESK_FEATURES},
best AS (
    SELECT prediction_id, p.event_ts, max((f.event_ts, f.generated_at, f.row_id)) AS found
    FROM prediction_log p LEFT JOIN model_registry m USING (model_id)
    LEFT JOIN valid_features f
      ON f.symbol = p.symbol AND f.feature_set_version = m.feature_set_version AND f.generated_at <= p.scored_at
    GROUP BY ALL)
SELECT prediction_id, found[3] AS feature_row_id, found[1] AS feature_event_ts,
       CASE WHEN found[1] = event_ts THEN 'fresh' WHEN found[1] < event_ts THEN 'stale'
            WHEN found[1] > event_ts THEN 'ahead' ELSE 'none' END AS status
FROM best"""


def prediction_store_upsert(
    spark: SparkSession,
    data_dir: str,
    first_load_cutoff: TimestampLike = "2025-10-01T00:00:00Z",
) -> DataFrame:
    """Upsert the prediction log in two batches, split at ``first_load_cutoff``, and return the stored rows."""
    prediction_log = InputTables(spark, data_dir).prediction_log()
    is_before_cutoff = col("scored_at") < timestamp_literal(first_load_cutoff)
    store = PredictionStore(Warehouse.temporary(spark))
    store.load(prediction_log.filter(is_before_cutoff), delivery="first")
    store.load(prediction_log.filter(~is_before_cutoff), delivery="second")
    return store.table.read()


PREDICTION_STORE_UPSERT_SQL = f"""
WITH {sql.PREDICTIONS}
SELECT prediction_id, model_id, event_ts, symbol, predicted, scored_at FROM current_predictions"""


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate with the production model on the bars both scored, and save the promotion decisions."""
    inputs = InputTables(spark, data_dir)
    live_models = filter_by_stage(inputs.registry(), PRODUCTION, CANDIDATE)
    decisions = decide_promotions(inputs.scored_predictions(live_models), live_models)
    return Warehouse.temporary(spark).save("models/promotion_decisions", decisions)


PROMOTION_GATE_SQL = f"""
WITH {sql.OUTCOMES},
production AS (SELECT * FROM model_registry WHERE stage = 'production'),
champions AS ({sql.latest("production", "target", "registered_at DESC, model_id DESC")}),
common AS (
    SELECT a.model_id, b.model_id AS rival_id, (a.predicted - a.outcome) ^ 2 AS own_error,
           (b.predicted - b.outcome) ^ 2 AS rival_error
    FROM scored a JOIN scored b USING (symbol, event_ts))
SELECT m.model_id, c.model_id AS champion_id, count(own_error) AS n_common, avg(own_error) AS candidate_mse,
       avg(rival_error) AS champion_mse, n_common >= 30 AND candidate_mse < champion_mse AS promote
FROM model_registry m LEFT JOIN champions c USING (target)
LEFT JOIN common ON common.model_id = m.model_id AND rival_id = c.model_id
WHERE m.stage = 'candidate' GROUP BY m.model_id, c.model_id"""


def retrain_promote_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw bars to monitored forecasts, and report on the challenger and champion models."""
    inputs = InputTables(spark, data_dir)
    tables = (
        inputs.deliveries(),
        inputs.folds(),
        inputs.registry(),
        inputs.prediction_log(),
    )
    return RetrainingPipeline(
        *tables, Warehouse.temporary(spark), GENERATED_AT, [inputs.feature_rows()]
    ).run()


def champion_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fold's retrained model with the champion on the fold's test set, and return the decisions."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    deliveries = inputs.deliveries()
    features = features_from_deliveries(
        deliveries, warehouse, POINT_IN_TIME_FEATURES, generated_at=GENERATED_AT
    )
    decisions = ChampionChallenger(warehouse).run(
        features, compute_labels(inputs.bars()), inputs.folds()
    )
    return decisions.drop("candidate_new_stage", "champion_new_stage")


def serve_from_feature_store(
    spark: SparkSession, data_dir: str, cutoff: TimestampLike = "2025-10-01T00:00:00Z"
) -> DataFrame:
    """Publish features, train a volatility model up to ``cutoff`` and score the rest. Each stage reads stored tables."""
    pipeline = StagedServingPipeline(Warehouse.temporary(spark), cutoff, GENERATED_AT)
    pipeline.store_bars(InputTables(spark, data_dir).deliveries())
    pipeline.run()
    return pipeline.warehouse.read(PREDICTIONS).drop("model_id")
