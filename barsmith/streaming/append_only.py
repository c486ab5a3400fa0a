"""Append-only features, emitted once per bar, for consumers that cannot handle corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from barsmith.contracts.acceptance import invalid_bars, filter_valid_bars
from barsmith.features.builders import all_finite, snapshot_columns, with_features
from barsmith.features.definitions import FeatureSet
from barsmith.functions.scalar import null_to_false
from barsmith.operators.keys import latest_per_key
from barsmith.operators.windows import preceding_max, with_window_aggregates
from barsmith.schemas import BAR_COLUMNS
from barsmith.storage.scratch import materialize
from barsmith.storage.warehouse import Warehouse
from barsmith.streaming.batches import for_each_batch, with_batch_positions

EMITTED_FEATURES = "append_only/features"
INVALID_BARS = "append_only/invalid_bars"
LATE_BARS = "append_only/late_bars"
RECENT_BARS = "append_only/recent_bars"


def emit_features_once(
    bar_stream: DataFrame, warehouse: Warehouse, feature_set: FeatureSet
) -> DataStreamWriter:
    """Append features for each bar whose event time is past its symbol's high-water mark.

    Within a batch, ``row_id`` defines arrival order. Invalid and late rows are written to side tables.
    """
    process_batch = partial(emit_batch, warehouse=warehouse, feature_set=feature_set)
    return for_each_batch(bar_stream, warehouse, "append_only", process_batch)


def emit_batch(
    batch: DataFrame, batch_id: int, warehouse: Warehouse, feature_set: FeatureSet
) -> None:
    """Process one micro-batch, using each symbol's most recent stored bars as state.

    State is kept in a table because per-key streaming state would send all of a symbol's new bars
    through one task. The state table is committed last, with the batch ID: a retry before that commit
    writes only the missing outputs, and a retry after it is a no-op.
    """
    state_table = warehouse.table(RECENT_BARS)
    if state_table.current().note.get("batch_id", -1) >= batch_id:
        return
    batch = with_batch_positions(batch, batch_id, warehouse, "append_only")
    bars = filter_valid_bars(batch).select(
        "row_id", *BAR_COLUMNS, lit(True).alias("is_new")
    )
    if state_table.exists():
        bars = bars.unionByName(state_table.read().withColumn("is_new", lit(False)))
    ordered = with_window_aggregates(
        bars,
        ["symbol"],
        ["is_new", "row_id"],
        {"reached": preceding_max(col("event_ts"))},
    )
    flagged = materialize(
        ordered.withColumn(
            "is_late", null_to_false(col("event_ts") <= col("reached")) & col("is_new")
        )
    )
    on_time_bars = flagged.filter(~col("is_late"))

    features = with_features(on_time_bars, feature_set).filter(
        col("is_new") & all_finite(feature_set)
    )
    warehouse.save_part_once(
        EMITTED_FEATURES,
        batch_id,
        features.select(*snapshot_columns(feature_set, None)),
    )
    warehouse.save_part_once(INVALID_BARS, batch_id, invalid_bars(batch))
    warehouse.save_part_once(
        LATE_BARS, batch_id, flagged.filter("is_late").select("row_id", *BAR_COLUMNS)
    )
    recent_bars = latest_per_key(
        on_time_bars, ["symbol"], ["event_ts"], count=max(feature_set.lookback, 1)
    )
    state_table.overwrite(
        recent_bars.select("row_id", *BAR_COLUMNS), note={"batch_id": batch_id}
    )
