"""Word shingling, MinHash signatures and Jaccard similarity checks for near-duplicate detection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from barsmith.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
    split_words,
    rolling_hashes,
)

# A signature has 128 16-bit values. Each LSH band packs four of them into one 64-bit integer.
N_BANDS = 32
VALUES_PER_BAND = 4
VALUES_PER_STEP = 32

_SIGNATURE_LENGTH = N_BANDS * VALUES_PER_BAND
_COLUMN_BATCH_SIZE = 8192


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``shingle_size`` consecutive words, in order, and return the hashes and per-text offsets.

    A shorter text yields a single shingle containing all its words. A text with no words yields none.
    """
    words, offsets = split_words(texts)
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    n_words = np.diff(offsets)
    padded_offsets = lengths_to_offsets(
        np.where(n_words > 0, np.maximum(n_words, shingle_size), 0)
    )
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = word_hashes[
        words.indices.to_numpy()
    ]
    shingles, starts = rolling_hashes(padded, padded_offsets, shingle_size)
    return mix64(shingles), np.searchsorted(starts, padded_offsets)


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's MinHash signature as a row of bands, or all zeros if the text has no shingles."""
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    halves = shingles.astype(np.uint32), (shingles >> 32).astype(np.uint32)
    multipliers = mix64(np.arange(_SIGNATURE_LENGTH)).astype(np.uint32) | 1
    min_hashes = [
        np.minimum.reduceat(halves[i % 2] * multiplier, starts)
        for i, multiplier in enumerate(multipliers)
    ]
    signatures = np.zeros((len(has_shingles), _SIGNATURE_LENGTH), np.uint16)
    signatures[has_shingles] = mix64(np.column_stack(min_hashes)).astype(np.uint16)
    return signatures.view(np.int64)


def compute_match_cutoffs(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum number of matching signature values a pair needs after each comparison step.

    Under a uniform prior, ``m`` matches out of ``n`` give a Beta(m + 1, n - m + 1) posterior on the similarity
    (Satuluri and Parthasarathy 2012). Its mass above the threshold equals the probability of at most ``m``
    successes in ``n + 1`` trials at that rate. A pair is kept while this is at least ``tolerance``.
    """
    cutoffs = []
    binomial_pmf = np.array([1 - threshold, threshold])
    for n_compared in range(1, _SIGNATURE_LENGTH + 1):
        binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
        if n_compared % VALUES_PER_STEP == 0:
            cutoffs.append(
                min(
                    n_compared, int(np.searchsorted(np.cumsum(binomial_pmf), tolerance))
                )
            )
    return cutoffs


def prune_candidate_pairs(
    bands: np.ndarray, left: np.ndarray, right: np.ndarray, cutoffs: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass every cutoff. A pair is pruned at the first step it fails."""
    signatures = bands.view(np.uint16).reshape(len(bands), -1, VALUES_PER_STEP)
    matches = np.zeros(len(left), np.int64)
    for step, cutoff in enumerate(cutoffs):
        matches += np.count_nonzero(
            signatures[left, step] == signatures[right, step], axis=1
        )
        meets_cutoff = matches >= cutoff
        left = left[meets_cutoff]
        right = right[meets_cutoff]
        matches = matches[meets_cutoff]
    return left, right


def meets_jaccard_threshold(
    shingles: np.ndarray, offsets: np.ndarray, pair_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag the pairs in the square matrix ``pair_mask`` whose Jaccard similarity is at least ``threshold``.

    Shingles shared by two or more sets form the columns of a bit matrix, so an intersection size is a popcount.
    """
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    rows = segment_ids(offsets)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    candidate_rows = np.flatnonzero(pair_mask.any(axis=1))
    n_common = np.zeros(pair_mask.shape, np.int32)
    for batch_id in np.unique(columns // _COLUMN_BATCH_SIZE):
        in_batch = columns // _COLUMN_BATCH_SIZE == batch_id
        word_index, bit_index = np.divmod(columns[in_batch] % _COLUMN_BATCH_SIZE, 64)
        bits = np.zeros((len(pair_mask), word_index.max() + 1), np.uint64)
        np.bitwise_or.at(
            bits,
            (rows[in_batch], word_index),
            np.uint64(1) << bit_index.astype(np.uint64),
        )
        for row in candidate_rows:
            n_common[row, pair_mask[row]] += np.bitwise_count(
                bits[pair_mask[row]] & bits[row]
            ).sum(axis=1, dtype=np.int32)
    sizes = np.diff(offsets)
    is_similar = np.zeros_like(pair_mask)
    for row in candidate_rows:
        is_similar[row] = pair_mask[row] & (
            n_common[row] / (sizes[row] + sizes - n_common[row]) >= threshold
        )
    return is_similar
