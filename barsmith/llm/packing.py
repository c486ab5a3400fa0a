"""Pack tokenized documents into as few training sequences as possible.

Only the length histogram is collected to the driver for planning (see :mod:`barsmith.llm.packing_plan`).
Each piece is then assigned a sequence and offset from its rank among pieces of the same length.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from barsmith import settings
from barsmith.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    chunk_by_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from barsmith.llm.byte_pairs import WordEncoder, read_tokenizer
from barsmith.llm.documents import ROW, select_texts
from barsmith.llm.packing_plan import Layout, plan_packing
from barsmith.operators.joins import join_lookup
from barsmith.operators.small_tables import create_local_table
from barsmith.operators.windows import running_sum, with_window_aggregates
from barsmith.storage.scratch import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

_CHUNK_BYTES = 8 * MEGABYTE
_MIN_ROWS_PER_SLICE = 128
_RUN_SCHEMA = "length bigint, first_rank bigint, n_pieces bigint, each int, first_sequence bigint, first_offset int"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each piece.

    ``end_id`` is appended to every document, so a null or empty text is one token long. Only documents longer
    than ``capacity`` are split; the first piece may be shorter and the rest are full length. Rows with a null
    or duplicate id each get their own pieces, and other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_texts(docs).mapInArrow(
        partial(_tokenize_and_split_batches, tokenizer, capacity, end_id), schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are assigned in
    ``doc_id``, ``piece`` order. The other columns are materialized and shuffled once, so drop any not needed.
    """
    # Materialize the generated row id so that it breaks ties between duplicate rows consistently across retries.
    order_by = ["doc_id", "piece", "serial"]
    row_id = monotonically_increasing_id().alias("serial")
    materialized = materialize(
        pieces.select("length", "doc_id", "piece", row_id, struct("*").alias(ROW))
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    runs = list(_layouts_to_runs(plan_packing(histogram, capacity)))

    # To limit skew, a length with more pieces than an average partition is ranked in slices.
    rows_per_partition = sum(histogram.values()) // settings.get_shuffle_partitions(
        pieces.sparkSession
    )
    slice_rows = max(_MIN_ROWS_PER_SLICE, rows_per_partition // 2)
    ranked = with_window_aggregates(
        materialized,
        ["length"],
        order_by,
        {"rank": running_sum(lit(1))},
        min_rows=slice_rows,
    )
    joined = join_lookup(
        ranked,
        create_local_table(pieces.sparkSession, runs, _RUN_SCHEMA),
        ["length"],
        size=len(runs),
    )
    matched = joined.withColumn("at", col("rank") - col("first_rank")).filter(
        "at >= 0 and at < n_pieces"
    )
    packed_row = col(ROW).withField("sequence_id", expr("first_sequence + at div each"))
    packed_row = packed_row.withField(
        "offset", expr("first_offset + at % each * length")
    )
    return matched.select(packed_row.alias(ROW)).select(f"{ROW}.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _layouts_to_runs(layouts: Counter[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield one row per run of equal lengths in a layout, mapping a range of ranks to sequences and offsets."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for layout, count in sorted(layouts.items()):
        offset = 0
        for length, run in groupby(layout):
            run_size = len(list(run))
            yield length, next_rank[
                length
            ] + 1, run_size * count, run_size, first_sequence, offset
            next_rank[length] += run_size * count
            offset += run_size * length
        first_sequence += count


def _tokenize_and_split_batches(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in chunk_by_bytes(batches, _CHUNK_BYTES):
        encoder = encoder or WordEncoder(tokenizer.value)
        tokens = encoder.encode(chunk["text"])
        ids = np.insert(
            tokens.flatten().to_numpy(), tokens.offsets.to_numpy()[1:], end_id
        ).astype("<u4", copy=False)
        n_splits, remainder = np.divmod(
            tokens.value_lengths().to_numpy().astype(np.int64), capacity
        )
        rows = segment_ids(lengths_to_offsets(n_splits + 1))
        piece = concat_ranges(np.zeros_like(n_splits), n_splits + 1)
        stop = remainder[rows] + 1 + piece * capacity
        length = np.minimum(stop, capacity)
        columns = {
            "doc_id": chunk["doc_id"].take(rows),
            "piece": piece.astype(np.int32),
            "start": stop - length,
        }
        yield pa.record_batch(
            {
                **columns,
                "length": length,
                "ids": to_binary_array(ids, lengths_to_offsets(length)),
            }
        )
