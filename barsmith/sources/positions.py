"""Assign load positions to rows from Parquet files that lack them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, xxhash64

from barsmith.operators.joins import join_lookup
from barsmith.operators.windows import running_sum, with_window_aggregates
from barsmith.storage.scratch import materialize

_PATH, _INDEX = "_path", "_index"
# Allows about four trillion rows per delivery and two million deliveries.
_DELIVERY_BITS = 42


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add each row's file path and row index. For streams, call this on the source: micro-batches lose file metadata."""
    if _PATH in df.columns:
        return df
    return df.withColumns(
        {_PATH: col("_metadata.file_path"), _INDEX: col("_metadata.row_index")}
    )


def has_file_metadata(df: DataFrame) -> bool:
    """Return whether :func:`with_file_metadata` has been applied."""
    return _PATH in df.columns


def with_file_position(df: DataFrame, column_name: str) -> DataFrame:
    """Add a global row position to a Parquet scan, ordered by file path and then by row index.

    The position is deterministic because it does not depend on how Spark packs files into partitions.
    """
    indexed_df = with_file_metadata(df)
    file_sizes = materialize(
        indexed_df.groupBy(_PATH).agg((F.max(_INDEX) + 1).alias("size"))
    )
    end_offsets = with_window_aggregates(
        file_sizes, [], [_PATH], {"end": running_sum(col("size"))}
    )
    start_offsets = materialize(
        end_offsets.select(_PATH, (col("end") - col("size")).alias("_start"))
    )
    numbered_df = join_lookup(indexed_df, start_offsets, [_PATH]).withColumn(
        column_name, col("_start") + col(_INDEX)
    )
    return numbered_df.drop(_PATH, _INDEX, "_start")


def with_row_id(df: DataFrame, delivery_number: int = 0) -> DataFrame:
    """Fill in missing ``row_id`` values in a Parquet scan from each row's file position.

    Generated IDs increase with ``delivery_number``, so ties resolve to the correction from the later delivery.
    """
    has_row_id = "row_id" in df.columns
    if has_row_id and df.filter(col("row_id").isNull()).isEmpty():
        return df.drop(_PATH, _INDEX)
    position = col("_position") + (delivery_number << _DELIVERY_BITS)
    row_id = coalesce("row_id", position) if has_row_id else position
    return (
        with_file_position(df, "_position")
        .withColumn("row_id", row_id)
        .drop("_position")
    )


def fingerprint_input_files(df: DataFrame) -> str:
    """Return a fingerprint of the input files that changes when a file is added, removed or replaced."""
    file_hashes = df.select(
        xxhash64(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
        )
    )
    return f"files{file_hashes.toDF('file').distinct().agg(bit_xor('file')).first()[0] or 0}"
