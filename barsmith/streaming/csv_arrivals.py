"""Streaming ingestion of CSV exports from a landing directory."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from barsmith.contracts.csv_exports import ValidatedExports
from barsmith.operators.small_tables import create_local_table
from barsmith.schemas import BAR_KEY, BAR_SCHEMA
from barsmith.sources.csv_bars import EXPORT_TIMESTAMP_PATTERN, read_csv_exports
from barsmith.sources.csv_files import ExportGranularity, list_input_files
from barsmith.storage.files import escape_glob, configure_listing_parallelism
from barsmith.storage.scratch import materialize
from barsmith.storage.upserts import replace_keys, upsert_latest
from barsmith.storage.warehouse import Warehouse
from barsmith.streaming.batches import FILES_PER_BATCH, for_each_batch

CSV_BARS = "bars/from_csv"
CSV_VALIDATION_RESULTS = "verdicts/csv_files"


def watch_csv_folder(
    landing_dir: str,
    warehouse: Warehouse,
    granularity: ExportGranularity = ExportGranularity.FILES,
    files_per_batch: int = FILES_PER_BATCH,
    times: str = EXPORT_TIMESTAMP_PATTERN,
) -> DataStreamWriter:
    """Validate each export on arrival, record the result, and upsert the bars from exports that pass.

    The stream contains only the paths of new files, at most ``files_per_batch`` at a time. Their contents
    are loaded with the batch reader, so large files are still split across tasks. Each export must
    appear atomically, for example by being moved into the directory.
    """
    spark = warehouse.spark
    configure_listing_parallelism(spark)
    bars_table = warehouse.dated_table(CSV_BARS)
    results_table = warehouse.table(CSV_VALIDATION_RESULTS)
    if not bars_table.exists():
        file_id = granularity.file_id(lit(None).cast("string")).alias("file_id")
        bars_table.publish(
            create_local_table(spark, [], BAR_SCHEMA).select(file_id, "*")
        )

    def find_unvalidated_empty_files() -> DataFrame:
        """Find unvalidated empty files in the directory listing, since they trigger a batch but add no rows to it."""
        scan = spark.read.format("binaryFile").load(
            landing_dir, recursiveFileLookup=True
        )
        empty = list_input_files(scan).subtract(scan.select("_metadata.file_path"))
        if results_table.exists():
            empty = empty.join(
                results_table.read(),
                granularity.file_id(col("path")) == col("file_id"),
                "left_anti",
            )
        return empty.select(granularity.location(col("path")))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        paths = {path for (path,) in batch.distinct().collect()}
        paths.update(
            unquote(path) for (path,) in find_unvalidated_empty_files().collect()
        )
        escaped_paths = [escape_glob(path) for path in paths]
        if not escaped_paths:
            return
        validated = ValidatedExports(
            read_csv_exports(spark, escaped_paths, granularity, times)
        )
        upsert_latest(
            bars_table,
            materialize(validated.passing_bars()),
            BAR_KEY,
            ["ingested_at", "file_id"],
        )
        replace_keys(
            results_table, validated.verdicts.select("file_id"), validated.verdicts
        )

    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .load(landing_dir)
    )
    return for_each_batch(
        files.select(granularity.location(col("path"))),
        warehouse,
        "csv_arrivals",
        process_batch,
    )
