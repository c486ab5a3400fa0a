"""Data profiling, feature drift and live model performance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barsmith.features.labels import compute_labels
from barsmith.functions.times import TimestampLike
from barsmith.models.walk_forward import DIRECTION
from barsmith.monitoring.drift import ks_drift, label_correlations, population_stability
from barsmith.monitoring.performance import (
    calibration_bins,
    direction_quality,
    rolling_error,
)
from barsmith.monitoring.profiles import (
    feature_profile,
    ingest_delays,
    snapshot_profile,
)
from barsmith.plans.predictions import monitor_coverage
from barsmith.queries import shared_sql as sql
from barsmith.queries.inputs import InputTables
from barsmith.schemas import ABS_RETURN_LABEL
from barsmith.storage.warehouse import Warehouse


def rolling_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions with their outcomes and rolling MAE per model and symbol, to detect degradation early."""
    return rolling_error(InputTables(spark, data_dir).scored_predictions())


ROLLING_PREDICTION_ERROR_SQL = f"""
WITH {sql.OUTCOMES}
SELECT model_id, event_ts, symbol, predicted, outcome,
       CASE WHEN row_number() OVER w >= 20 THEN avg(abs(predicted - outcome)) OVER (w ROWS 19 PRECEDING) END
           AS rolling_mae
FROM scored WINDOW w AS (PARTITION BY model_id, symbol ORDER BY event_ts)"""


def direction_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy, Brier score and AUC for each direction model."""
    inputs = InputTables(spark, data_dir)
    return direction_quality(
        inputs.scored_predictions(inputs.registry().filter(col("target") == DIRECTION))
    )


DIRECTION_MODEL_QUALITY_SQL = f"""
WITH {sql.OUTCOMES},
monthly AS (
    SELECT *, date_trunc('month', {sql.utc_day("event_ts")})::DATE AS month
    FROM scored WHERE target = 'direction' AND predicted BETWEEN 0 AND 1),
ranked AS (SELECT *, {sql.mean_rank("predicted", "model_id, month")} AS place FROM monthly)
SELECT model_id, month, count(*) AS n_rows, avg(((predicted > 0.5) = (outcome = 1))::INT) AS accuracy,
       avg((predicted - outcome) ^ 2) AS brier,
       (sum(place * outcome) - sum(outcome) * (sum(outcome) + 1) / 2)
           / nullif(sum(outcome) * sum(1 - outcome), 0) AS auc
FROM ranked GROUP BY model_id, month"""


def feature_drift_psi(
    spark: SparkSession,
    data_dir: str,
    baseline_end: TimestampLike = "2025-01-01T00:00:00Z",
) -> DataFrame:
    """Compute the population stability index (PSI) of each snapshot's features against the baseline period."""
    return population_stability(
        InputTables(spark, data_dir).current_features(), baseline_end
    )


FEATURE_DRIFT_PSI_SQL = f"""
WITH {sql.DESK_FEATURES},
cells AS (
    SELECT *, event_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' AS in_baseline
    FROM ({sql.unpivot_desk_features("current_features")})),
baselines AS (
    SELECT feature_set_version, feature, count(*) AS n_reference, list(value ORDER BY value) AS ascending
    FROM cells WHERE in_baseline GROUP BY ALL),
deciles AS (
    SELECT * EXCLUDE (ascending),
           list_transform(range(1, 10), lambda k: ascending[(k * n_reference + 9) // 10]) AS edges
    FROM baselines),
binned AS (
    SELECT *, len(list_filter(edges, lambda edge: edge < value)) AS bin
    FROM cells JOIN deciles USING (feature_set_version, feature)),
histograms AS (
    SELECT feature_set_version, CASE WHEN NOT in_baseline THEN snapshot_id END AS later_snapshot, feature,
           count(*) AS n, histogram(bin) AS counts
    FROM binned GROUP BY ALL),
shares AS (
    SELECT *, list_transform(range(10), lambda k: greatest(coalesce(counts[k], 0) / n, 0.0001)) AS share
    FROM histograms)
SELECT feature_set_version, p.later_snapshot AS snapshot_id, feature, q.n AS n_reference, p.n AS n_rows,
       list_sum(list_transform(range(1, 11), lambda k: (p.share[k] - q.share[k]) * ln(p.share[k] / q.share[k]))) AS psi
FROM shares p JOIN shares q USING (feature_set_version, feature)
WHERE p.later_snapshot IS NOT NULL AND q.later_snapshot IS NULL"""


def feature_drift_ks(
    spark: SparkSession, data_dir: str, split: TimestampLike = "2025-10-01T00:00:00Z"
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic between each feature's distributions before and after ``split``."""
    return ks_drift(InputTables(spark, data_dir).current_features(), split)


FEATURE_DRIFT_KS_SQL = f"""
WITH {sql.DESK_FEATURES},
cells AS (
    SELECT *, (event_ts < TIMESTAMPTZ '2025-10-01 00:00:00+00')::INT AS early
    FROM ({sql.unpivot_desk_features("current_features")})),
steps AS (
    SELECT *, sum(early) OVER (w ORDER BY value) / nullif(sum(early) OVER w, 0)
              - sum(1 - early) OVER (w ORDER BY value) / nullif(sum(1 - early) OVER w, 0) AS gap
    FROM cells WINDOW w AS (PARTITION BY feature_set_version, feature))
SELECT feature_set_version, feature, count(*) FILTER (early = 1) AS n_before, count(*) FILTER (early = 0) AS n_after,
       avg(value) FILTER (early = 1) AS mean_before, avg(value) FILTER (early = 0) AS mean_after, max(abs(gap)) AS ks
FROM steps WHERE gap IS NOT NULL GROUP BY ALL"""


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivered feature's Pearson and Spearman correlation with the next absolute return."""
    inputs = InputTables(spark, data_dir)
    return label_correlations(
        inputs.current_features(), compute_labels(inputs.bars()), ABS_RETURN_LABEL
    )


FEATURE_LABEL_CORRELATION_SQL = f"""
WITH {sql.LABELS}, {sql.DESK_FEATURES},
ranked AS (
    SELECT feature_set_version, feature, target_next_day_abs_return AS y,
           value - min(value) OVER (PARTITION BY feature_set_version, feature) AS x,
           {sql.mean_rank("value", "feature_set_version, feature")} AS x_rank,
           {sql.mean_rank("target_next_day_abs_return", "feature_set_version, feature")} AS y_rank
    FROM ({sql.unpivot_desk_features("current_features")}) JOIN next_moves USING (symbol, event_ts))
SELECT feature_set_version, feature, count(*) AS n_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked GROUP BY feature_set_version, feature"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each feature in each delivered snapshot."""
    return feature_profile(InputTables(spark, data_dir).feature_rows())


def approx_snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and time range of each bar snapshot and of the whole store."""
    return snapshot_profile(InputTables(spark, data_dir).deliveries())


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise bar ingestion latency per source."""
    return ingest_delays(InputTables(spark, data_dir).deliveries())


def approx_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration by comparing predictions with outcomes in approximate deciles."""
    return calibration_bins(InputTables(spark, data_dir).scored_predictions())


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected, scored, failed, missing and unexpected predictions per live model and day."""
    inputs = InputTables(spark, data_dir)
    tables = ([inputs.feature_rows()], inputs.prediction_log(), inputs.registry())
    return monitor_coverage(*tables, Warehouse.temporary(spark))


PREDICTION_COVERAGE_SQL = f"""
WITH {sql.DESK_FEATURES},
live AS (SELECT * FROM model_registry WHERE stage IN ('production', 'candidate')),
due AS (
    SELECT DISTINCT model_id, symbol, event_ts, true AS is_due
    FROM valid_features JOIN live USING (feature_set_version) WHERE event_ts >= registered_at),
logged AS (
    SELECT model_id, symbol, event_ts, count(*) FILTER (isfinite(predicted)) AS n_finite
    FROM prediction_log SEMI JOIN live USING (model_id) GROUP BY ALL)
SELECT model_id, {sql.utc_day("event_ts")} AS event_date, count(is_due) AS n_due,
       count(is_due) FILTER (n_finite > 0) AS n_scored, count(is_due) FILTER (n_finite = 0) AS n_failed,
       count(*) FILTER (n_finite IS NULL) AS n_missing, count(*) FILTER (is_due IS NULL) AS n_unexpected,
       n_scored / nullif(n_due, 0) AS coverage
FROM due FULL JOIN logged USING (model_id, symbol, event_ts) GROUP BY 1, 2"""
