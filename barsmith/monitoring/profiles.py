"""Fast profiling of stored data using mergeable sketches, which need a single pass and minimal shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from barsmith.contracts.acceptance import get_first_bar_versions
from barsmith.functions.scalar import as_double, is_finite
from barsmith.functions.times import seconds_between, time_span
from barsmith.operators.keys import drop_null_keys
from barsmith.schemas import BAR_KEY, feature_columns

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# A HyperLogLog sketch with 2**14 registers estimates distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def feature_profile(
    snapshots: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute the count, range and percentiles of finite values per stored version and feature."""

    def profile_column(name: str) -> Column:
        finite_value = when(is_finite(as_double(name)), as_double(name))
        return struct(
            lit(name).alias("feature"),
            count(finite_value).alias("n_finite"),
            (count("*") - count(finite_value)).alias("n_nonfinite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            *_percentiles(finite_value, percentiles),
        )

    version_cols = ("feature_set_version", "snapshot_id")
    profiles = array(*map(profile_column, feature_columns(snapshots.schema))).alias(
        "profiles"
    )
    return (
        drop_null_keys(snapshots, version_cols)
        .groupBy(*version_cols)
        .agg(profiles)
        .select(*version_cols, inline("profiles"))
    )


def snapshot_profile(bars: DataFrame) -> DataFrame:
    """Compute the row count, time span and approximate distinct symbols and keys, per snapshot and overall."""
    sketch_inputs = {
        "approx_symbols": xxhash64("symbol"),
        "approx_keys": xxhash64(*BAR_KEY),
    }
    per_snapshot = (
        drop_null_keys(bars, [*BAR_KEY, "snapshot_id"])
        .groupBy(col("snapshot_id").alias("version"))
        .agg(
            count("*").alias("n_rows"),
            *time_span(),
            *(
                hll_sketch_agg(value, DISTINCT_SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    scopes = create_map(lit("snapshot"), col("version"), lit("all"), lit("*"))
    return (
        per_snapshot.select("*", explode(scopes).alias("scope", "snapshot_id"))
        .groupBy("scope", "snapshot_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_event_ts").alias("first_event_ts"),
            F.max("last_event_ts").alias("last_event_ts"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def ingest_delays(
    raw_bars: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Summarise latency per source, in seconds from event time to first valid ingestion. Restatements are ignored."""
    delay = seconds_between(col("event_ts"), col("ingested_at"))
    return (
        get_first_bar_versions(raw_bars)
        .groupBy("source")
        .agg(
            count("*").alias("n_bars"),
            F.max(delay).alias("max_delay"),
            *_percentiles(delay, percentiles),
        )
    )


def _percentiles(value: Column, percentiles: Sequence[int]) -> list[Column]:
    """Return percentile columns such as ``p01`` and ``p50``, all computed from one sketch."""
    quantiles = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
