"""SentencePiece model loading and corpus pre-tokenization.

A *word*, or pre-token, ends between any two bytes that are never adjacent in a piece of the model. No piece
can span such a boundary, so encoding a text is equivalent to encoding its words separately. A corpus has far
fewer distinct words than word occurrences, and each distinct word needs to be segmented only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    log2,
    octet_length,
    replace,
    when,
)
from sentencepiece import SentencePieceProcessor

from barsmith.llm.arrays import MEGABYTE, chunk_by_bytes, split_at_byte_boundaries

# SentencePiece escapes spaces as this character, and treats it as a space in input text.
SPACE_MARKER = "\u2581"
CHUNK_BYTES = 8 * MEGABYTE
MAX_BROADCAST_BYTES = 32 * MEGABYTE

# Serialized normalizer_spec { add_dummy_prefix: false }. Protobuf keeps the last value, so appending it overrides.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_NORMALIZATION_PROBE = " Ａ  b\t\n"
_LEVELS_PER_DOUBLING = 4
_BYTES_PER_ENTRY = 16
# Shuffling a rare word's few occurrences is cheaper than broadcasting it to every executor.
_MIN_BROADCAST_FREQUENCY = 4


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model with identity normalisation and byte fallback for unknown characters."""

    proto: bytes
    prefix: str
    """The dummy prefix prepended to non-empty text: a space or the empty string."""
    may_cut: np.ndarray
    """For each pair of bytes, whether there is a word boundary between them."""

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a ``.model`` file. The path only needs to be accessible from the driver."""
        proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        prefix = (
            processor.normalize(_NORMALIZATION_PROBE)
            .replace(SPACE_MARKER, " ")
            .removesuffix(_NORMALIZATION_PROBE)
        )
        if prefix not in ("", " ") or not processor.is_byte(
            processor.piece_to_id("<0x00>")
        ):
            raise ValueError(
                f"{path} normalises text or lacks byte fallback, so its encoding cannot be undone"
            )
        may_cut = np.ones((256, 256), bool)
        may_cut[:, 0x80:0xC0] = False
        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in get_text_piece_ids(processor)),
            np.uint8,
        )
        may_cut[piece_bytes[:-1], piece_bytes[1:]] = False
        return cls(proto, prefix, may_cut)

    def word_encoder(self) -> SentencePieceProcessor:
        """Return a SentencePiece processor with the dummy prefix disabled, for encoding individual words."""
        return SentencePieceProcessor(
            model_proto=self.proto + _NO_DUMMY_PREFIX, num_threads=1
        )

    def normalised(self, text: Column) -> Column:
        """Replace space markers with spaces and prepend the model's prefix to non-empty text."""
        unescaped = replace(text, lit(SPACE_MARKER), lit(" "))
        return when(text == "", "").otherwise(concat(lit(self.prefix), unescaped))


def get_text_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    """Map every piece that can match text to its id, with space markers replaced by spaces."""
    ids = list(range(processor.get_piece_size()))
    special_flags = zip(
        processor.is_control(ids),
        processor.is_unknown(ids),
        processor.is_unused(ids),
        processor.is_byte(ids),
    )
    pieces = zip(processor.id_to_piece(ids), ids, special_flags)
    return {
        piece.replace(SPACE_MARKER, " "): piece_id
        for piece, piece_id, flags in pieces
        if not any(flags)
    }


def count_word_frequencies(texts: DataFrame, model: PieceModel) -> DataFrame:
    """Count the ``frequency`` of each ``word`` in normalised texts, pre-aggregating within each task."""
    may_cut = model.may_cut

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_bytes(batches, CHUNK_BYTES):
            words, _ = split_at_byte_boundaries(chunk["text"], may_cut)
            yield pa.record_batch(words.value_counts().flatten(), ["word", "frequency"])

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, frequency bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("frequency").alias("frequency"))


def split_by_frequency(
    words: DataFrame, value_bytes: Column, max_bytes: int
) -> tuple[Broadcast, DataFrame]:
    """Split a materialized word table into a broadcast Arrow table of frequent words and a DataFrame of the rest.

    Sizes are first summed per frequency bucket, so the broadcast stays within ``max_bytes`` for any corpus.
    It contains every word that could be a hot key, which avoids skew in the join on rare words.
    """
    bucket = floor(log2("frequency") * _LEVELS_PER_DOUBLING)
    size = F.sum(octet_length("word") + value_bytes + _BYTES_PER_ENTRY)
    bucket_sizes = (
        words.filter(col("frequency") >= _MIN_BROADCAST_FREQUENCY)
        .groupBy(bucket)
        .agg(size)
        .collect()
    )
    broadcast_buckets, total_bytes = [], 0
    for bucket_id, bucket_bytes in sorted(bucket_sizes, reverse=True):
        total_bytes += bucket_bytes
        if total_bytes <= max_bytes:
            broadcast_buckets.append(bucket_id)
    frequent = (
        words.filter(bucket.isin(broadcast_buckets))
        .toArrow()
        .sort_by([("frequency", "descending")])
    )
    rare = words.filter(~bucket.isin(broadcast_buckets)).drop("frequency")
    return (
        words.sparkSession.sparkContext.broadcast(
            frequent.drop_columns("frequency").combine_chunks()
        ),
        rare,
    )
