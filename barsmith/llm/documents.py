"""Helpers for keying documents, joining results back to them, and replacing byte ranges in their text.

A document table has ``doc_id`` and ``text``, plus any other columns. Both are nullable and IDs need not be
unique, so operators identify a document by the composite :data:`KEY`: its ID (nulls sort last) and a hash
of its text. Rows with the same key are treated as the same document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

KEY = ["doc_key", "text_hash"]
KEY_SCHEMA = "doc_key bigint, text_hash bigint"
ROW = "row"
# Leaves headroom for the row that exceeds the limit, so a batch usually stays within 8 MB.
BATCH_BYTES = 7_800_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured for the session.

    A task holds several copies of its batch outside the JVM heap, and text batches reach the default limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, and cap the Arrow batch size for Python tasks."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(_doc_id().alias("doc_id"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the output of :func:`select_texts` with the :data:`KEY` columns added."""
    return select_texts(docs).select("*", *_key())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the :data:`KEY` columns and nest each input row in the :data:`ROW` struct to avoid name collisions."""
    return docs.select(*_key(), struct("*").alias(ROW))


def replace_byte_ranges(
    text: Column, starts: Column, ends: Column, replacement: str = ""
) -> Column:
    """Replace UTF-8 byte ranges in the text with ``replacement``. Null arrays leave the text unchanged.

    Ranges may overlap and be unordered: once starts and ends are sorted independently, the text to keep
    lies between each end and the next start.
    """

    def replace_ranges(text_bytes: Column) -> Column:
        gap_starts = concat(array(lit(0)), sort_array(ends))
        gap_ends = concat(sort_array(starts), array(length(text_bytes)))
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: when(
                start <= end, substring(text_bytes, start + 1, end - start)
            ),
        )
        return array_join(gaps.cast("array<string>"), replacement)

    # Binding the text to a lambda argument casts it to binary once instead of once per range.
    return when(starts.isNull(), text).otherwise(
        transform(array(text.cast("binary")), replace_ranges)[0]
    )


def count_elements(df: DataFrame, array_col: str) -> int:
    """Return the total number of elements in an array column across all rows."""
    return df.agg(F.sum(array_size(array_col))).first()[0] or 0


def _doc_id() -> Column:
    return col("doc_id").cast("bigint")


def _key() -> list[Column]:
    return [
        coalesce(_doc_id(), lit(_MAX_DOC_ID)).alias(KEY[0]),
        xxhash64(text_or_empty()).alias(KEY[1]),
    ]
