"""Queries that build, store and refresh feature snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from barsmith.audits.diff import changed_columns
from barsmith.contracts.rules import ContractViolation
from barsmith.features import definitions
from barsmith.features.builders import (
    feature_rows,
    finite_feature_rows,
    materialize_and_validate_snapshot,
)
from barsmith.features.definitions import (
    BASIC_FEATURES,
    POINT_IN_TIME_FEATURES,
    FeatureSet,
)
from barsmith.functions.times import TimestampLike, timestamp_literal
from barsmith.plans.backfill import Backfill
from barsmith.plans.feature_store import FeatureStore
from barsmith.plans.refresh import live_features
from barsmith.plans.snapshots import features_from_deliveries, features_from_view
from barsmith.queries import shared_sql as sql
from barsmith.queries.inputs import GENERATED_AT, LAST_REFRESH, InputTables
from barsmith.schemas import SNAPSHOT_METADATA_COLUMNS
from barsmith.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LONG_FEATURES = FeatureSet(
    "long_v1",
    {
        "return_20d": definitions.trailing_return(20),
        "close_to_ma_60d": definitions.close_to_average(60),
        "rolling_volatility_20d": definitions.volatility(20),
        "volume_zscore_20d": definitions.volume_zscore(20),
    },
)


def basic_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and store basic features from all deliveries, quarantining invalid rows."""
    deliveries = InputTables(spark, data_dir).deliveries()
    return features_from_deliveries(
        deliveries,
        Warehouse.temporary(spark),
        BASIC_FEATURES,
        generated_at=GENERATED_AT,
    )


BASIC_FEATURE_SNAPSHOT_SQL = (
    f"WITH {sql.ACCEPTED} {sql.finite_only(sql.basic_features('accepted'))}"
)


def pit_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and store point-in-time features from all deliveries, quarantining invalid rows."""
    deliveries = InputTables(spark, data_dir).deliveries()
    warehouse = Warehouse.temporary(spark)
    return features_from_deliveries(
        deliveries, warehouse, POINT_IN_TIME_FEATURES, generated_at=GENERATED_AT
    )


PIT_FEATURE_SNAPSHOT_SQL = (
    f"WITH {sql.ACCEPTED} {sql.finite_only(sql.pit_features('accepted'))}"
)


def view_to_pit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features from the curated view. On a contract violation, log it and return no rows."""
    warehouse = Warehouse.temporary(spark)
    with InputTables(spark, data_dir).curated_view() as view_name:
        try:
            return features_from_view(
                view_name, warehouse, POINT_IN_TIME_FEATURES, generated_at=GENERATED_AT
            )
        except ContractViolation as violation:
            logger.error("nothing was published from the curated view: %s", violation)
            return feature_rows(
                spark.table(view_name).filter(lit(False)),
                POINT_IN_TIME_FEATURES,
                GENERATED_AT,
            )


VIEW_TO_PIT_FEATURES_SQL = f"""
WITH sound AS (SELECT * FROM curated_bars QUALIFY bool_and({sql.IS_VALID_BAR}) OVER ())
SELECT * FROM ({sql.pit_features("sound")}) QUALIFY bool_and(isfinite(volume_change_1d)) OVER ()"""


def custom_feature_set(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet = LONG_FEATURES
) -> DataFrame:
    """Build a custom feature set (longer windows by default) and validate it against the snapshot contract."""
    return materialize_and_validate_snapshot(
        finite_feature_rows(
            InputTables(spark, data_dir).bars(), feature_set, GENERATED_AT
        )
    )


CUSTOM_FEATURE_SET_SQL = f"""
WITH {sql.ACCEPTED},
returns AS (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY event_ts) - 1 AS r FROM accepted)
SELECT event_ts, symbol, snapshot_id, {sql.snapshot_metadata("long_v1")}, close / lag(close, 20) OVER w - 1 AS return_20d,
       close / avg(close) OVER (w ROWS 59 PRECEDING) AS close_to_ma_60d,
       stddev_samp(r) OVER (w ROWS 19 PRECEDING) AS rolling_volatility_20d,
       {sql.volume_zscore(20)} AS volume_zscore_20d
FROM returns WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)
QUALIFY row_number() OVER w >= 60 AND volume_zscore_20d IS NOT NULL"""


def feature_sets_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both built-in feature sets to one store and read them back with a merged schema."""
    bars = InputTables(spark, data_dir).bars()
    store = FeatureStore(Warehouse.temporary(spark))
    for feature_set in (POINT_IN_TIME_FEATURES, BASIC_FEATURES):
        store.replace_feature_set(
            feature_set.version, finite_feature_rows(bars, feature_set, GENERATED_AT)
        )
    columns = dict.fromkeys(
        [
            *SNAPSHOT_METADATA_COLUMNS,
            *POINT_IN_TIME_FEATURES.names,
            *BASIC_FEATURES.names,
        ]
    )
    combined = store.read()
    missing_columns = {
        name: lit(None).cast("double")
        for name in columns
        if name not in combined.columns
    }
    return combined.withColumns(missing_columns).select(*columns)


FEATURE_SETS_COMBINED_SQL = (
    f"({PIT_FEATURE_SNAPSHOT_SQL}) UNION ALL BY NAME ({BASIC_FEATURE_SNAPSHOT_SQL})"
)


def feature_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivered feature rows that meet the contract, and read the store back."""
    store = FeatureStore(Warehouse.temporary(spark))
    store.publish_deliveries(InputTables(spark, data_dir).feature_rows())
    return store.read()


FEATURE_STORE_PUBLISH_SQL = f"WITH {sql.DESK_FEATURES} SELECT * EXCLUDE (row_id, batch_id) FROM published_features"


def pit_features_incremental(
    spark: SparkSession, data_dir: str, last_refresh: TimestampLike = LAST_REFRESH
) -> DataFrame:
    """Store features as of ``last_refresh``, apply later deliveries incrementally, and return the changed rows."""
    deliveries = InputTables(spark, data_dir).deliveries()
    is_before_refresh = col("ingested_at") < timestamp_literal(last_refresh)
    features = live_features(
        Warehouse.temporary(spark), POINT_IN_TIME_FEATURES, GENERATED_AT
    )
    features.take(deliveries.filter(is_before_refresh))
    refreshed = features.take(deliveries.filter(~is_before_refresh))

    has_changed = (
        size(changed_columns(POINT_IN_TIME_FEATURES.names, exact=["snapshot_id"])) > 0
    )
    new_values = [
        f"new.{name}" for name in ("snapshot_id", *POINT_IN_TIME_FEATURES.names)
    ]
    return refreshed.filter(has_changed).select(
        "event_ts", "symbol", "change", *new_values
    )


PIT_FEATURES_INCREMENTAL_SQL = f"""
WITH {sql.ACCEPTED}, {sql.EARLIER_BARS},
was AS ({sql.finite_only(sql.pit_features("earlier_bars"))}),
now AS ({sql.finite_only(sql.pit_features("accepted"))})
SELECT event_ts, symbol,
       CASE WHEN was.symbol IS NULL THEN 'insert' WHEN now.symbol IS NULL THEN 'delete' ELSE 'update' END AS change,
       now.snapshot_id, {sql.render_each("now.$", sql.PIT_NAMES)}
FROM was FULL JOIN now USING (symbol, event_ts)
WHERE was.snapshot_id IS DISTINCT FROM now.snapshot_id
   OR {sql.render_each(sql.beyond_tolerance("was.$", "now.$"), sql.PIT_NAMES, " OR ")}"""


def pit_backfill_restart(
    spark: SparkSession, data_dir: str, stop_after_months: int = 8
) -> DataFrame:
    """Interrupt a feature backfill with one month written but unpublished, resume it, and summarise each month."""
    warehouse = Warehouse.temporary(spark)
    first_run = Backfill(warehouse, POINT_IN_TIME_FEATURES)
    first_run.take(InputTables(spark, data_dir).deliveries(), "history")

    def interrupt_at_limit(month: str, written: DataFrame) -> None:
        if len(first_run.finished_months()) >= stop_after_months:
            raise InterruptedError(month)

    try:
        first_run.run(
            GENERATED_AT,
            months_per_step=stop_after_months + 1,
            check=interrupt_at_limit,
        )
    except InterruptedError as exc:
        logger.info("stopped before publishing %s", exc)
    resumed_run = Backfill(warehouse, POINT_IN_TIME_FEATURES)
    resumed_run.run(months_per_step=8)
    return resumed_run.summary(mean_volatility="rolling_volatility_5d")


PIT_BACKFILL_RESTART_SQL = f"""
SELECT date_trunc('month', {sql.utc_day("event_ts")})::DATE AS month, count(*) AS n_rows,
       count(DISTINCT symbol) AS n_symbols, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       avg(rolling_volatility_5d) AS mean_volatility
FROM ({PIT_FEATURE_SNAPSHOT_SQL}) GROUP BY ALL"""
