"""Per-document text statistics: word, symbol, line and repetition counts.

Words are delimited by ASCII whitespace, and lines by line feeds.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barsmith.llm.arrays import (
    MEGABYTE,
    chunk_by_bytes,
    segment_ids,
    get_byte_buffer,
    mix64,
    split_words,
    segment_sums,
    rolling_hashes,
)
from barsmith.llm.documents import select_texts

REPEAT_WINDOW = 8

# The UTF-8 byte values included in each count. Every character has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_BYTES,
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts for every row. All counts are 0 for a null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words)
    - ``n_repeat_words``: words covered by an 8-gram that repeats in the text, including its first occurrence
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    - ``n_symbols`` (``#*$%&|<>``), ``n_punctuation``, ``n_capitals`` and ``n_digits`` (ASCII only)
    """
    return select_texts(docs).mapInArrow(
        _compute_batch_statistics,
        ", ".join(f"{name} bigint" for name in ("doc_id", *_COUNT_COLUMNS)),
    )


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_bytes(batches, MEGABYTE):
        counts = (
            _count_words(chunk["text"])
            | _count_lines(chunk["text"])
            | _count_bytes(chunk["text"])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                **{name: counts[name] for name in _COUNT_COLUMNS},
            }
        )


def _count_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_byte_buffer(texts)
    histograms = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in pairwise(offsets)
        ]
    )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    # Pack the text index into each word code so that identical n-grams from different texts do not match.
    codes = segment_ids(offsets) << 32 | words.indices.to_numpy()
    ngram_hashes, starts = rolling_hashes(mix64(codes), offsets, REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(codes), bool)
    for i in range(REPEAT_WINDOW):
        is_covered[repeat_starts + i] = True
    return {
        "n_words": np.diff(offsets),
        "n_distinct_words": _count_distinct_per_text(codes, len(texts)),
        "n_repeat_words": segment_sums(is_covered, offsets),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    codes = (
        segment_ids(lines.offsets.to_numpy()) << 32
        | lines.flatten().dictionary_encode().indices.to_numpy()
    )
    n_lines = segment_sums(has_word, lines.offsets.to_numpy())
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _count_distinct_per_text(codes[has_word], len(texts)),
    }


def _count_distinct_per_text(codes: np.ndarray, n_texts: int) -> np.ndarray:
    sorted_codes = np.sort(codes)
    return np.bincount(
        sorted_codes[np.diff(sorted_codes, prepend=-1) > 0] >> 32, minlength=n_texts
    )
