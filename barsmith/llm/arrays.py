"""NumPy and Arrow helpers for vectorized text processing.

The elements of multiple texts are stored in one flat array, with one *segment* per text. An *offsets* array
holds the start index of each segment, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20


def chunk_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of column ``by`` to limit task memory. Larger rows are yielded alone."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[by]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, dtype: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array from the bytes of each segment. Values are binary unless ``dtype`` is string."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype or pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each segment."""
    return to_list_array(
        lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())[offsets]
    )


def split_at_byte_boundaries(
    texts: pa.Array, can_split: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts between bytes ``a`` and ``b`` where ``can_split[a, b]``. Return the parts and per-text offsets."""
    data, text_offsets = get_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data), MEGABYTE):
        chunk = data[start : start + MEGABYTE + 1]
        is_boundary[start + 1 : start + len(chunk)] = can_split.ravel()[
            chunk[:-1].astype(np.uint16) << 8 | chunk[1:]
        ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries, pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the dictionary-encoded words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return (
        parts.flatten().filter(is_word).dictionary_encode(),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def rolling_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window of ``width`` elements within a segment."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for position, multiplier in enumerate(mix64(np.arange(width)) | np.uint64(1)):
        window_hashes += hashes[position : position + len(window_hashes)] * multiplier
    return window_hashes[starts], starts
