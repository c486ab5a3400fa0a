"""SentencePiece encoding and decoding of whole documents.

Each distinct word in the corpus is segmented once (see :mod:`barsmith.llm.piece_lattice`). The token ids of
frequent words are broadcast; those of rare words are joined to the documents that contain them. For that
join, each document is shuffled as a list of word ranks, which is about a third of the size of its text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
)

from barsmith.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    chunk_by_bytes,
    lengths_to_offsets,
    concat_lists,
    split_at_byte_boundaries,
    concat_ranges,
    get_byte_buffer,
)
from barsmith.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts
from barsmith.llm.piece_lattice import segment_words
from barsmith.llm.piece_model import (
    CHUNK_BYTES,
    MAX_BROADCAST_BYTES,
    SPACE_MARKER,
    PieceModel,
    count_word_frequencies,
    split_by_frequency,
    get_text_piece_ids,
)
from barsmith.storage.scratch import materialize, materialize_result

_RARE_RANK = 0


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Encode each row as ``doc_id``, ``ids`` and ``text_hash`` (the text's ``xxhash64``), adding no special tokens.

    A null text is treated as empty and has no ids. Texts are never truncated. Rows with a null or
    duplicate id each get their own result, and other columns are ignored.
    """
    texts = select_keyed_texts(docs).withColumn("text", model.normalised(col("text")))
    spark = docs.sparkSession
    words = materialize_result(
        spark,
        lambda: segment_words(materialize(count_word_frequencies(texts, model)), model),
    )
    frequent, rare = split_by_frequency(
        words, array_size("ids") * 4, max_broadcast_bytes
    )

    rare_occurrences = texts.mapInArrow(
        partial(_extract_rare_words, model.may_cut, frequent),
        f"{KEY_SCHEMA}, place bigint, word string",
    )
    ordered_ids = sort_array(collect_set(struct("place", "ids")))["ids"]
    rare_ids = materialize(
        rare_occurrences.join(rare, "word")
        .groupBy(*KEY)
        .agg(ordered_ids.alias("rare_ids"))
    )
    word_ranks = texts.mapInArrow(
        partial(_pack_word_ranks, model.may_cut, frequent),
        f"doc_id bigint, {KEY_SCHEMA}, ranks binary",
    )
    return word_ranks.join(rare_ids, KEY, "left").mapInArrow(
        partial(_unpack_to_token_ids, frequent),
        "doc_id bigint, text_hash bigint, ids array<int>",
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. This inverts :func:`encode`, except that U+2581 decodes to a space.

    A null array returns null. Null, control and out-of-range ids are skipped. Invalid UTF-8 bytes become U+FFFD.
    """
    processor = model.word_encoder()
    piece_bytes = [b""] * processor.get_piece_size()
    for piece, piece_id in get_text_piece_ids(processor).items():
        piece_bytes[piece_id] = piece.encode()
    for byte in range(256):
        piece_bytes[processor.piece_to_id(f"<0x{byte:02X}>")] = bytes([byte])
    piece_bytes[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    # A piece may be a partial UTF-8 character, so represent each byte as a Latin-1 character until concatenation.
    vocab = split(
        lit(SPACE_MARKER.join(piece.decode("latin-1") for piece in piece_bytes)),
        SPACE_MARKER,
    )
    latin1_text = array_join(transform(ids, lambda piece_id: get(vocab, piece_id)), "")
    raw_bytes = F.encode(
        regexp_replace(latin1_text, rf"\A{model.prefix}", ""), "ISO-8859-1"
    )
    return make_valid_utf8(raw_bytes.cast("string"))


def _rank_words(
    texts: pa.Array, may_cut: np.ndarray, frequent: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words, their 1-based ranks in ``frequent`` (:data:`_RARE_RANK` if absent) and per-text offsets."""
    words, offsets = split_at_byte_boundaries(texts, may_cut)
    ranks = pc.index_in(words, frequent["word"]).fill_null(-1).to_numpy() + 1
    # Arrow would otherwise retain the memory of the lookup's hash table for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    return words, ranks, offsets


def _extract_rare_words(
    may_cut: np.ndarray, frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(batches, CHUNK_BYTES):
        words, ranks, offsets = _rank_words(chunk["text"], may_cut, frequent.value)
        rare_indices = np.flatnonzero(ranks == _RARE_RANK)
        rows = np.searchsorted(offsets, rare_indices, "right") - 1
        occurrences = (
            chunk.select(KEY)
            .take(rows)
            .append_column("place", pa.array(rare_indices - offsets[rows]))
        )
        yield occurrences.append_column("word", words.take(rare_indices))


def _pack_word_ranks(
    may_cut: np.ndarray, frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(batches, CHUNK_BYTES):
        _, ranks, offsets = _rank_words(chunk["text"], may_cut, frequent.value)
        for part in chunk_by_bytes([chunk], MEGABYTE):
            part_offsets = offsets[: part.num_rows + 1]
            offsets = offsets[part.num_rows :]
            yield part.select(["doc_id", *KEY]).append_column(
                "ranks",
                _encode_varints(
                    ranks[part_offsets[0] : part_offsets[-1]],
                    part_offsets - part_offsets[0],
                ),
            )


def _encode_varints(ranks: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each text's ranks as little-endian base-128 varints. The high bit marks the last byte of a rank."""
    widths = np.searchsorted(128 ** np.arange(1, 5), ranks, "right") + 1
    data = (
        np.repeat(ranks, widths) >> 7 * concat_ranges(np.zeros_like(widths), widths)
        & 127
    ).astype(np.uint8)
    starts = lengths_to_offsets(widths)
    data[starts[1:] - 1] |= 128
    return to_binary_array(data, starts[offsets])


def _unpack_to_token_ids(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode the ranks and replace each with its word's token ids. Rare words consume ``rare_ids`` in order."""
    for chunk in chunk_by_bytes(batches, MEGABYTE, by="ranks"):
        data, offsets = get_byte_buffer(chunk["ranks"])
        starts = np.concatenate([[0], np.flatnonzero(data >= 128) + 1])
        widths = np.diff(starts)
        ranks = np.diff(
            lengths_to_offsets(
                (data & 127) << 7 * concat_ranges(np.zeros_like(widths), widths)
            )[starts]
        )

        frequent_ids = frequent.value["ids"]
        lookup = pa.concat_arrays(
            [*frequent_ids.chunks, chunk["rare_ids"].flatten().cast(frequent_ids.type)]
        )
        ranks[ranks == _RARE_RANK] = np.arange(len(frequent_ids), len(lookup)) + 1
        ids = concat_lists(lookup.take(ranks - 1), np.searchsorted(starts, offsets))
        yield chunk.select(["doc_id", "text_hash"]).append_column("ids", ids)
