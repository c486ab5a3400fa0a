"""Scoring coverage of live models. Error metrics cannot reveal gaps because they ignore missing predictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, try_divide

from barsmith.contracts.acceptance import filter_valid_feature_rows
from barsmith.functions.scalar import first_name_where, is_finite
from barsmith.functions.times import utc_date
from barsmith.models.inference import CANDIDATE, PRODUCTION, filter_by_stage
from barsmith.operators.joins import join_lookup
from barsmith.schemas import BAR_KEY, PREDICTION_KEY

SCORED, FAILED, MISSING, UNEXPECTED = STATUSES = (
    "scored",
    "failed",
    "missing",
    "unexpected",
)


def scoring_statuses(
    feature_tables: Sequence[DataFrame], prediction_log: DataFrame, registry: DataFrame
) -> DataFrame:
    """Assign a ``status`` to each bar that a production or candidate model logged or was expected to score.

    A bar is expected if it has a valid row in the model's feature set and does not predate the model. Its status is
    ``scored`` (any finite prediction), ``failed`` (logged, but none finite) or ``missing``. Other logged bars are
    ``unexpected``. Pass feature sets with different schemas as separate tables. All inputs are unioned into one
    aggregation, so duplicate keys are combined before the shuffle.
    """
    models = filter_by_stage(registry, PRODUCTION, CANDIDATE).select(
        "model_id", "feature_set_version", "registered_at"
    )
    n_models = models.count()
    feature_keys = (
        filter_valid_feature_rows(table).select(*BAR_KEY, "feature_set_version")
        for table in feature_tables
    )
    expected = (
        join_lookup(
            reduce(DataFrame.union, feature_keys),
            models,
            ["feature_set_version"],
            size=n_models,
        )
        .filter(col("event_ts") >= col("registered_at"))
        .select(*PREDICTION_KEY, lit(True).alias("is_due"))
    )
    logged = join_lookup(
        prediction_log,
        models.select("model_id"),
        ["model_id"],
        "left_semi",
        size=n_models,
    ).select(
        *PREDICTION_KEY,
        lit(False).alias("is_due"),
        is_finite(col("predicted")).alias("is_usable"),
    )
    is_due = bool_or("is_due")
    is_usable = bool_or("is_usable")
    status = first_name_where(
        {
            UNEXPECTED: ~is_due,
            MISSING: is_usable.isNull(),
            SCORED: is_usable,
            FAILED: ~is_usable,
        }
    )
    return (
        expected.unionByName(logged, allowMissingColumns=True)
        .groupBy(*PREDICTION_KEY)
        .agg(status.alias("status"))
    )


def daily_coverage(statuses: DataFrame) -> DataFrame:
    """Compute bar counts by status and the fraction of expected bars scored, per model and UTC date."""
    status = col("status")
    counts = statuses.groupBy(
        "model_id", utc_date(col("event_ts")).alias("event_date")
    ).agg(
        count_if(status != UNEXPECTED).alias("n_due"),
        *(count_if(status == name).alias(f"n_{name}") for name in STATUSES),
    )
    return counts.withColumn("coverage", try_divide("n_scored", "n_due"))
