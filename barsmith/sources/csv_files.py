"""Read and write CSV exports as a table of numbered lines: ``file_id``, ``line_no``, ``line_text``.

``spark.read.csv`` applies one header to a whole folder and does not track line numbers. Exports have
different headers and their row order is validated, so they are read as text here and split into
cells by :mod:`barsmith.sources.csv_bars`.
"""

from __future__ import annotations

import enum
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    when,
)

from barsmith.operators.joins import join_lookup
from barsmith.operators.small_tables import create_local_table
from barsmith.operators.windows import running_sum, with_window_aggregates
from barsmith.storage.scratch import materialize


class ExportGranularity(enum.Enum):
    """How input files are grouped into exports."""

    FILES = "files"
    """Each file is an export, and its path is its ``file_id``."""
    NUMBERED_FOLDERS = "numbered-folders"
    """Each ``file_id=<number>`` folder is an export, made up of part files ordered by name."""

    def file_id(self, path: Column) -> Column:
        """Return the ID of the export that a file belongs to."""
        if self is ExportGranularity.FILES:
            return path
        return regexp_extract(path, r"/file_id=(-?\d+)/[^/]*\z", 1).cast("long")

    def location(self, path: Column) -> Column:
        """Return the root path of the export that a file belongs to."""
        return (
            path
            if self is ExportGranularity.FILES
            else regexp_replace(path, r"/[^/]*\z", "")
        )


def scan_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    granularity: ExportGranularity = ExportGranularity.FILES,
) -> DataFrame:
    """Read lines as ``file_id``, ``line_text`` and ``place``, a per-export sort key valid only within one action."""
    text_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths),
        lineSep="\n",
        recursiveFileLookup=True,
    )
    path = col("_metadata.file_path").alias("path")
    split = col("_metadata.file_block_start").alias("split")
    line = col("value")
    return text_df.select(
        granularity.file_id(path).alias("file_id"),
        struct(path, split, monotonically_increasing_id().alias("id")).alias("place"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file, including empty ones, normalized to match ``_metadata.file_path``."""
    return create_local_table(
        df.sparkSession,
        [[uri.replace(":///", ":/", 1)] for uri in df.inputFiles()],
        "path string",
    )


def materialize_with_line_numbers(lines: DataFrame) -> DataFrame:
    """Materialize one row per line from :func:`scan_lines`, replacing ``place`` with a 1-based ``line_no`` per export.

    Large files are read by multiple tasks. Each task numbers the lines in its own split, and a running count
    over the splits converts those to line numbers without shuffling the lines.
    """
    materialized_df = materialize(lines.select("place.*", *lines.drop("place").columns))
    splits = materialized_df.groupBy("file_id", "path", "split").agg(
        F.max("id").alias("last_id"), count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("path", "split")
    )
    offsets = materialize(
        splits.select("path", "split", (last_line_no - col("last_id")).alias("offset"))
    )
    numbered_df = join_lookup(materialized_df, offsets, ["path", "split"]).withColumn(
        "line_no", col("id") + col("offset")
    )
    return numbered_df.select(
        "file_id", "line_no", *lines.drop("file_id", "place").columns
    )


def restore_csv_files(archive: DataFrame, folder: str) -> None:
    """Write archived lines back to files in the :attr:`ExportGranularity.NUMBERED_FOLDERS` layout.

    The sort range-partitions the lines, so multiple tasks can write parts of one large export. A first cell that
    starts with U+FEFF is quoted, because at the start of a file a reader would drop it as a byte order mark.
    """
    line = col("line_text")
    first_cell = substring_index(line, ",", 1)
    quote = lit('"')
    quoted_line = concat(
        quote,
        replace(first_cell, quote, lit('""')),
        quote,
        substr(line, length(first_cell) + 1),
    )
    sorted_df = archive.orderBy("file_id", "line_no")
    lines = sorted_df.select(
        "file_id",
        when(line.startswith("\ufeff"), quoted_line).otherwise(line).alias("line_text"),
    )
    lines.write.mode("append").partitionBy("file_id").text(folder, lineSep="\r\n")


def with_archived_line_numbers(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Map rows read from restored files back to their archived ``line_no`` values, which may have gaps."""
    line_numbers = archive.select("file_id", "line_no")
    numbered_df = with_window_aggregates(
        line_numbers, ["file_id"], ["line_no"], {"place": running_sum(lit(1))}
    )
    line_mapping = numbered_df.filter(col("place") != col("line_no")).select(
        "file_id", col("place").alias("line_no"), col("line_no").alias("archived")
    )
    joined_df = join_lookup(
        df, materialize(line_mapping), ["file_id", "line_no"], "left"
    )
    return joined_df.withColumn("line_no", coalesce("archived", "line_no")).drop(
        "archived"
    )
