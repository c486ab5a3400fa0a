"""Load plain ten-column exports in arrival order, with an audit ledger of their effects on the stored bars.

A supplier writes an export's Parquet files to ``<landing_dir>/exports/export_id=<number>``, then signals completion
with a :data:`NOTIFICATION_SCHEMA` row in ``<landing_dir>/notices``. The job streams these notifications, so it never
sees a partial multi-file export, even on storage without directory renames, and still reads the files in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barsmith.contracts.acceptance import invalid_bars, filter_valid_bars
from barsmith.functions.scalar import any_of, first_name_where
from barsmith.operators.joins import join_lookup, bloom_prefilter
from barsmith.operators.keys import latest_per_key
from barsmith.operators.small_tables import create_local_table
from barsmith.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_SCHEMA,
    BAR_VALUE_COLUMNS,
    DELIVERED_BAR_SCHEMA,
)
from barsmith.storage.files import escape_glob, configure_listing_parallelism
from barsmith.storage.scratch import materialize
from barsmith.storage.tables import StoredTable
from barsmith.storage.upserts import upsert_latest
from barsmith.storage.warehouse import Warehouse
from barsmith.streaming.batches import (
    FILES_PER_BATCH,
    for_each_batch,
    read_parquet_stream,
)
from barsmith.streaming.replay import ReplaySource

LEDGER = "ledger/deliveries"
LEDGER_BARS = "ledger/bars"
LEDGER_QUARANTINE = "quarantine/ledger"

NOTIFICATION_SCHEMA = "export_id bigint, arrived_at timestamp"
INSERTED, STALE, RESTATED, RESENT = EFFECTS = (
    "inserted",
    "stale",
    "restated",
    "resent",
)

_LEDGER_COLUMNS = (
    "export_id",
    "delivery_no",
    "n_rows",
    "n_invalid",
    "n_repeated",
    *(f"n_{name}" for name in EFFECTS),
)
_PRECEDENCE = ("ingested_at", "delivery_no")


def maintain_delivery_ledger(
    landing_dir: str, warehouse: Warehouse, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamWriter:
    """For each completed export, quarantine its invalid rows, record it in the ledger, and upsert its bars.

    A batch's ledger entries are immutable and are committed before its bars, so a retry cannot mistake the
    batch's own bars for earlier ones. Duplicate notifications for an export are ignored.
    """
    spark = warehouse.spark
    bars_table = warehouse.dated_table(LEDGER_BARS)
    quarantine = warehouse.table(LEDGER_QUARANTINE)
    configure_listing_parallelism(spark)
    warehouse.start_parts(
        LEDGER, ", ".join(f"{name} bigint" for name in _LEDGER_COLUMNS)
    )

    def process_batch(notifications: DataFrame, batch_id: int) -> None:
        numbers = _assign_delivery_numbers(notifications, warehouse, batch_id)
        if not numbers:
            return
        deliveries = create_local_table(
            spark, numbers.items(), "export_id bigint, delivery_no bigint"
        )
        bars = join_lookup(
            _read_exports(spark, landing_dir, numbers),
            deliveries,
            ["export_id"],
            size=len(numbers),
        )
        warehouse.save_part_once(LEDGER_QUARANTINE, batch_id, invalid_bars(bars))
        latest = latest_per_key(
            filter_valid_bars(bars),
            [*BAR_KEY, "delivery_no"],
            ["ingested_at", "file_name", "row_index"],
        )
        incoming = materialize(latest.select(*BAR_COLUMNS, "delivery_no"))
        invalid = quarantine.read(quarantine.partitions(by_part=str(batch_id)))
        effects = classify_upsert_effects(
            incoming, _read_upsert_candidates(bars_table, incoming)
        )
        warehouse.save_part_once(
            LEDGER, batch_id, _entries(deliveries, bars, invalid, effects)
        )
        upsert_latest(bars_table, incoming, BAR_KEY, _PRECEDENCE)

    notifications = read_parquet_stream(
        spark, f"{landing_dir}/notices", NOTIFICATION_SCHEMA, files_per_batch
    )
    return for_each_batch(notifications, warehouse, "delivery_ledger", process_batch)


def classify_upsert_effects(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each incoming bar's ``effect`` as if deliveries were applied sequentially by ``delivery_no``.

    Each bar is compared with the latest preceding version by ingestion time and delivery number, so a single window
    handles all deliveries. Assumes at most one row per key and delivery.
    """
    window = (
        Window.partitionBy(*BAR_KEY)
        .orderBy("delivery_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = col("met")
    effect = first_name_where(
        {
            INSERTED: previous.isNull(),
            STALE: col("ingested_at") < previous["ingested_at"],
            RESTATED: any_of(col(name) != previous[name] for name in BAR_VALUE_COLUMNS),
            RESENT: lit(True),
        }
    )
    return (
        incoming.withColumn("is_offer", lit(True))
        .unionByName(stored, allowMissingColumns=True)
        .withColumn("met", F.max(struct(*_PRECEDENCE, *BAR_VALUE_COLUMNS)).over(window))
        .filter("is_offer")
        .select("delivery_no", *BAR_KEY, effect.alias("effect"))
    )


def build_export_replay(archive: DataFrame) -> ReplaySource:
    """Build a source that replays complete archived exports, ordered by each export's latest ingestion time."""

    def write_exports(notifications: DataFrame, landing_dir: str) -> None:
        bars = join_lookup(
            archive, notifications.select("export_id"), ["export_id"], "left_semi"
        )
        sorted_bars = bars.orderBy("export_id", "row_id").select(
            "export_id", *BAR_COLUMNS
        )
        sorted_bars.write.mode("append").partitionBy("export_id").parquet(
            f"{landing_dir}/exports"
        )
        publish_notifications(notifications, landing_dir)

    arrivals = archive.groupBy("export_id").agg(
        F.max("ingested_at").alias("arrived_at")
    )
    sort_key = coalesce(unix_seconds("arrived_at").cast("double"), lit(float("-inf")))
    source = ReplaySource(
        materialize(arrivals.withColumn("turn", sort_key)), "turn", write_exports
    )
    publish_notifications(
        create_local_table(archive.sparkSession, [], NOTIFICATION_SCHEMA), source.folder
    )
    return source


def publish_notifications(notifications: DataFrame, landing_dir: str) -> None:
    """Write export completion notifications to a single file, so they cannot be read out of order."""
    notifications.select("export_id", "arrived_at").coalesce(1).write.mode(
        "append"
    ).parquet(f"{landing_dir}/notices")


def _assign_delivery_numbers(
    notifications: DataFrame, warehouse: Warehouse, batch_id: int
) -> dict[int, int]:
    """Assign a delivery number to each export not recorded by an earlier batch. Numbers are stable across retries."""
    ledger = warehouse.table(LEDGER)
    recorded = ledger.read(
        set(ledger.partitions()) - set(ledger.partitions(by_part=str(batch_id)))
    )
    new = (
        notifications.join(recorded, "export_id", "left_anti")
        .groupBy("export_id")
        .agg(F.min("arrived_at").alias("first"))
    )
    sorted_exports = new.orderBy("first", "export_id").select("export_id").collect()
    return {
        export_id: number
        for number, (export_id,) in enumerate(sorted_exports, recorded.count() + 1)
    }


def _read_exports(
    spark: SparkSession, landing_dir: str, export_ids: Iterable[int]
) -> DataFrame:
    """Read the given exports, including ``export_id``, ``file_name`` and ``row_index`` columns."""
    root = f"{landing_dir}/exports"
    reader = spark.read.schema(
        StructType([*BAR_SCHEMA, DELIVERED_BAR_SCHEMA["export_id"]])
    )
    scan = reader.option("basePath", root).parquet(
        *(f"{escape_glob(root)}/export_id={export_id}" for export_id in export_ids)
    )
    return scan.select("*", "_metadata.file_name", "_metadata.row_index")


def _read_upsert_candidates(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Read the stored bars whose keys may match an incoming bar."""
    if not table.exists():
        return create_local_table(table.spark, [], incoming.schema)
    partitions = table.stored_partitions_of(incoming)
    return bloom_prefilter(
        table.read(partitions),
        incoming.filter(table.in_partitions(partitions)),
        BAR_KEY,
    )


def _entries(
    deliveries: DataFrame, bars: DataFrame, invalid: DataFrame, effects: DataFrame
) -> DataFrame:
    invalid_counts = invalid.groupBy("delivery_no").agg(count("*").alias("n_invalid"))
    totals = (
        bars.groupBy("delivery_no")
        .agg(count("*").alias("n_rows"))
        .join(invalid_counts, "delivery_no", "left")
    )
    effect_counts = effects.groupBy("delivery_no").agg(
        count("*").alias("n_offers"),
        *(count_if(col("effect") == name).alias(f"n_{name}") for name in EFFECTS),
    )
    entries = (
        deliveries.join(totals, "delivery_no", "left")
        .join(effect_counts, "delivery_no", "left")
        .fillna(0)
    )
    duplicate_count = col("n_rows") - col("n_invalid") - col("n_offers")
    return entries.withColumn("n_repeated", duplicate_count).select(*_LEDGER_COLUMNS)
