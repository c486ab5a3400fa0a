"""Point-in-time availability audits: late-arriving inputs, restatements, and features that predate their bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from barsmith.contracts.acceptance import filter_valid_bars
from barsmith.functions.neighbours import WindowAccessor
from barsmith.functions.scalar import all_of, any_of, first_name_where, null_to_false
from barsmith.operators.joins import join_salted
from barsmith.operators.keys import KeyedRows, drop_null_keys
from barsmith.operators.windows import (
    with_symbol_windows,
    following_min,
    running_sum,
    with_neighbours,
    with_window_aggregates,
)
from barsmith.schemas import (
    BAR_KEY,
    BAR_PRECEDENCE,
    BAR_VALUE_COLUMNS,
    SNAPSHOT_METADATA_COLUMNS,
)
from barsmith.storage.scratch import materialize


def find_bars_with_late_inputs(bars: KeyedRows, lookback: int) -> DataFrame:
    """Return bars that were ingested before at least one of their ``lookback`` preceding bars.

    Their features could not have been computed before ``available_at``.
    """

    def build_availability_columns(window: WindowAccessor) -> dict[str, Column]:
        ingested_at = col("ingested_at")
        input_timestamps = [
            window.back("ingested_at", offset) for offset in range(1, lookback + 1)
        ]
        return {
            "n_late_inputs": sum(
                (input_ts > ingested_at).cast("long") for input_ts in input_timestamps
            ),
            "available_at": greatest(ingested_at, *input_timestamps),
        }

    affected = with_symbol_windows(bars, build_availability_columns).filter(
        col("n_late_inputs") > 0
    )
    return affected.select(
        "event_ts", "symbol", "ingested_at", "n_late_inputs", "available_at"
    )


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Return the numbered revisions of each bar with their validity intervals [known_from, known_to).

    A valid row with the same prices and volume as the previous version is a redelivery, not a new revision.
    """

    def flag_changes(window: WindowAccessor) -> dict[str, Column]:
        return {
            "is_new": ~null_to_false(
                all_of(col(name) == window.back(name) for name in BAR_VALUE_COLUMNS)
            )
        }

    valid = filter_valid_bars(deliveries)
    flagged = with_neighbours(valid, BAR_KEY, BAR_PRECEDENCE, flag_changes)
    aggregates = {
        "revision": running_sum(col("is_new").cast("long")),
        "known_to": following_min(when(col("is_new"), col("ingested_at"))),
    }
    revisions = with_window_aggregates(
        flagged, BAR_KEY, BAR_PRECEDENCE, aggregates, cut_like=valid
    ).filter("is_new")
    known_from = col("ingested_at").alias("known_from")
    return revisions.select(
        "event_ts",
        "symbol",
        "revision",
        *BAR_VALUE_COLUMNS,
        "snapshot_id",
        known_from,
        "known_to",
    )


def find_untraceable_feature_rows(
    feature_rows: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return feature rows with no matching bar in the same snapshot ingested at or before ``generated_at``.

    ``problem`` is ``no_metadata``, ``no_bar``, ``other_snapshot`` or ``before_ingestion``. Bars are
    deduplicated on the join key first, so duplicate bars cannot fan out feature rows.
    """
    versioned_key = [*BAR_KEY, "snapshot_id"]
    first_ingestions = (
        drop_null_keys(bars, versioned_key)
        .groupBy(*versioned_key)
        .agg(F.min("ingested_at").alias("arrived_at"), lit(True).alias("in_snapshot"))
    )
    joined = join_salted(
        feature_rows.select("row_id", *SNAPSHOT_METADATA_COLUMNS),
        first_ingestions,
        versioned_key,
        "left",
    )
    untraceable = materialize(
        joined.filter(~null_to_false(col("arrived_at") <= col("generated_at")))
    )

    bar_keys = bars.select(*BAR_KEY).distinct().withColumn("in_any_snapshot", lit(True))
    problem = first_name_where(
        {
            "no_metadata": any_of(
                col(name).isNull() for name in [*versioned_key, "generated_at"]
            ),
            "no_bar": col("in_any_snapshot").isNull(),
            "other_snapshot": col("in_snapshot").isNull(),
            "before_ingestion": lit(True),
        }
    )
    return join_salted(untraceable, bar_keys, BAR_KEY, "left").select(
        "row_id",
        "event_ts",
        "symbol",
        "snapshot_id",
        "feature_set_version",
        problem.alias("problem"),
    )
