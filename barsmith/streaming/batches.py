"""Helpers for reading streams and processing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barsmith.schemas import DELIVERED_BAR_SCHEMA
from barsmith.sources.positions import (
    has_file_metadata,
    with_file_metadata,
    with_row_id,
)
from barsmith.storage.scratch import scratch_scope
from barsmith.storage.warehouse import Warehouse

FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_bar_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream bars and their file metadata from a Parquet directory. ``row_id`` is optional in the input."""
    return with_file_metadata(read_parquet_stream(spark, path, DELIVERED_BAR_SCHEMA))


def with_batch_positions(
    batch: DataFrame, batch_id: int, warehouse: Warehouse, job: str
) -> DataFrame:
    """Fill in missing ``row_id`` values from each row's file position, ordered after all earlier batches.

    This requires file metadata on the stream, as added by :func:`read_bar_stream`. Without it, a missing
    ``row_id`` raises ``ValueError`` because arrival order cannot be determined.
    """
    if has_file_metadata(batch):
        return with_row_id(batch, warehouse.delivery_number(f"stream-{job}-{batch_id}"))
    if "row_id" not in batch.columns or not batch.filter("row_id IS NULL").isEmpty():
        raise ValueError("every row of this stream needs a row_id")
    return batch


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and checkpoints to the warehouse."""

    def process_in_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_in_scope)
    return writer.option("checkpointLocation", warehouse.path(f"checkpoints/{job}"))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop, as in a scheduled run of a streaming job."""
    writer.trigger(availableNow=True).start().awaitTermination()
