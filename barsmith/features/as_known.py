"""Features computed as of ingestion time, ignoring late bars and restatements that arrived afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barsmith.contracts.acceptance import filter_valid_bars
from barsmith.features.definitions import intraday_return, relative_range
from barsmith.functions.scalar import as_double
from barsmith.operators.predecessors import with_known_predecessor
from barsmith.schemas import BAR_KEY, BAR_PRECEDENCE, BAR_VALUE_COLUMNS


def build_basic_features_on_arrival(deliveries: DataFrame) -> DataFrame:
    """Compute basic features for each bar's first version, using the previous bar as of ``known_at``.

    Bars with no known predecessor, or a zero-volume one, are dropped. All versions are searched in a single
    sequence, so a restatement is identified by its predecessor being an earlier version of the same bar.
    """
    versions_df = filter_valid_bars(deliveries).select(
        *BAR_KEY, *BAR_PRECEDENCE, *BAR_VALUE_COLUMNS
    )
    order = ["event_ts", *BAR_PRECEDENCE]
    with_previous_df = with_known_predecessor(
        versions_df,
        "symbol",
        order,
        known="ingested_at",
        also=["close", "volume"],
        name="previous",
    )
    is_first_version = col("previous.event_ts") < col("event_ts")
    return with_previous_df.filter(
        is_first_version & (col("previous.volume") > 0)
    ).select(
        "event_ts",
        "symbol",
        col("ingested_at").alias("known_at"),
        col("previous.event_ts").alias("previous_event_ts"),
        (as_double("close") / col("previous.close") - 1).alias("return_1d"),
        (as_double("volume") / col("previous.volume") - 1).alias("volume_change_1d"),
        intraday_return().alias("intraday_return"),
        relative_range().alias("high_low_range"),
    )
