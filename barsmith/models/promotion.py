"""Champion/challenger evaluation and promotion of candidate models to production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, max_by, min_by, struct, when

from barsmith.functions.scalar import null_to_false
from barsmith.models.inference import ARCHIVED, CANDIDATE, PRODUCTION, filter_by_stage
from barsmith.operators.joins import join_lookup
from barsmith.schemas import BAR_KEY, PREDICTION_KEY
from barsmith.storage.scratch import materialize


def pair_with_champions(registry: DataFrame) -> DataFrame:
    """Return each candidate with its ``champion_id``: the latest production model for the same target, or null."""
    champions = (
        filter_by_stage(registry, PRODUCTION)
        .groupBy("target")
        .agg(
            max_by("model_id", struct("registered_at", "model_id")).alias("champion_id")
        )
    )
    return (
        filter_by_stage(registry, CANDIDATE)
        .join(champions, "target", "left")
        .select("model_id", "champion_id")
    )


def decide_promotions(
    outcomes: DataFrame, registry: DataFrame, min_common_bars: int = 30
) -> DataFrame:
    """Compare each candidate with its champion on the bars for which both have a prediction and an outcome.

    ``promote`` requires at least ``min_common_bars`` such bars and a strictly lower mean squared error.
    """
    model_pairs = materialize(pair_with_champions(registry))
    squared_error = (col("predicted") - col("outcome")) ** 2
    errors = materialize(outcomes.select(*PREDICTION_KEY, squared_error.alias("error")))
    champion_errors = errors.withColumnsRenamed(
        {"model_id": "champion_id", "error": "champion_error"}
    )
    metrics = (
        join_lookup(errors, model_pairs, ["model_id"])
        .join(champion_errors, [*BAR_KEY, "champion_id"])
        .groupBy("model_id")
        .agg(
            count("*").alias("n_common"),
            avg("error").alias("candidate_mse"),
            avg("champion_error").alias("champion_mse"),
        )
    )
    should_promote = (col("n_common") >= min_common_bars) & (
        col("candidate_mse") < col("champion_mse")
    )
    return (
        model_pairs.join(metrics, "model_id", "left")
        .fillna({"n_common": 0})
        .withColumn("promote", null_to_false(should_promote))
    )


def apply_promotions(registry: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the registry with the promotion decisions applied.

    Per target, the approved candidate with the lowest MSE ratio replaces the production models, which are archived.
    """
    sort_key = struct(col("candidate_mse") / col("champion_mse"), "model_id")
    approved = registry.join(decisions.filter("promote"), "model_id")
    best_candidates = approved.groupBy("target").agg(
        min_by("model_id", sort_key).alias("winner_id")
    )
    stage = (
        when(col("model_id") == col("winner_id"), PRODUCTION)
        .when(col("winner_id").isNotNull() & (col("stage") == PRODUCTION), ARCHIVED)
        .otherwise(col("stage"))
    )
    return (
        registry.join(best_candidates, "target", "left")
        .withColumn("stage", stage)
        .select(*registry.columns)
    )
