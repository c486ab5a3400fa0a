"""Per-document token counts, computed without materializing the documents' token ids.

Each distinct word in the corpus is tokenized once. A document's token count is then the sum of frequency
times piece count over its words. Frequent words use a map-side broadcast lookup; only rare words need
a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, octet_length

from barsmith.llm.arrays import chunk_by_bytes, split_at_byte_boundaries, segment_sums
from barsmith.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts
from barsmith.llm.piece_model import (
    CHUNK_BYTES,
    MAX_BROADCAST_BYTES,
    PieceModel,
    count_word_frequencies,
    split_by_frequency,
)
from barsmith.storage.scratch import materialize

_PARTIAL_COUNT_SCHEMA = f"{KEY_SCHEMA}, doc_id bigint, n_bytes bigint, n_frequent bigint, word string, frequency bigint"


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching SentencePiece without special tokens.

    A null or empty text has zero bytes and tokens. Long texts are never truncated. Rows with a
    null or duplicate id each get their own count, and other columns are ignored.
    """
    texts = select_keyed_texts(docs).withColumns(
        {
            "n_bytes": octet_length("text").cast("bigint"),
            "text": model.normalised(col("text")),
        }
    )
    words = count_word_frequencies(texts, model).mapInArrow(
        partial(_count_pieces, model), "word string, frequency bigint, n_pieces int"
    )
    frequent, rare = split_by_frequency(materialize(words), lit(4), max_broadcast_bytes)
    partial_counts = materialize(
        texts.mapInArrow(
            partial(_compute_partial_counts, model.may_cut, frequent),
            _PARTIAL_COUNT_SCHEMA,
        )
    )

    doc_rows = partial_counts.filter(col("word").isNull())
    rare_pieces = partial_counts.join(rare, "word").select(
        *KEY, (col("frequency") * col("n_pieces")).alias("pieces")
    )
    # Every duplicate of a document emits its rare words, so divide the sum by the number of copies.
    n_rare = expr("coalesce(sum(pieces), 0) div count_if(pieces is null)").alias(
        "n_rare"
    )
    rare_totals = (
        rare_pieces.unionByName(doc_rows.select(*KEY), allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(n_rare)
    )
    n_tokens = (col("n_frequent") + col("n_rare")).alias("n_tokens")
    return doc_rows.join(materialize(rare_totals), KEY).select(
        "doc_id", "n_bytes", n_tokens
    )


def _count_pieces(
    model: PieceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = model.word_encoder()
    for batch in batches:
        counts = map(len, encoder.encode(batch["word"].to_pylist()))
        yield batch.append_column("n_pieces", pa.array(counts, pa.int32()))


def _compute_partial_counts(
    may_cut: np.ndarray, frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each text, yield one row with its frequent-word piece count and one per rare word with its frequency."""
    for chunk in chunk_by_bytes(batches, CHUNK_BYTES):
        words, offsets = split_at_byte_boundaries(chunk["text"], may_cut)
        n_pieces = (
            frequent.value["n_pieces"]
            .take(pc.index_in(words, frequent.value["word"]))
            .fill_null(0)
            .to_numpy()
        )
        doc_rows = pa.table(chunk.select([*KEY, "doc_id", "n_bytes"]))

        rare_indices = np.flatnonzero(n_pieces == 0)
        doc_keys = doc_rows.select(KEY).take(
            np.searchsorted(offsets, rare_indices, "right") - 1
        )
        grouped = doc_keys.append_column("word", words.take(rare_indices)).group_by(
            [*KEY, "word"], use_threads=False
        )
        tables = [
            doc_rows.append_column(
                "n_frequent", pa.array(segment_sums(n_pieces, offsets))
            ),
            grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "frequency"}
            ),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()
