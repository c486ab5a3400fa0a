"""Tests for tokenization against the reference library and sequence packing against its lower bound."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsmith.llm.byte_pairs import WordEncoder, read_tokenizer
from barsmith.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from barsmith.llm.packing_plan import (
    fit_patterns,
    non_negative_least_squares,
    plan_packing,
)
from barsmith.llm.queries import BYTE_PAIR_TOKENIZER, packed_pieces, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, Document, documents

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000'.sé日🙂7",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(BYTE_PAIR_TOKENIZER)))


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder(read_tokenizer(get_tokenizer_path(BYTE_PAIR_TOKENIZER)))


def reference_chunks(
    rows: list[Document], tokenizer: Tokenizer, capacity: int
) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, stop in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(stop - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    stop - start,
                    token_ids[start:stop].tobytes(),
                )
            )
    return chunks


def collect_contiguous_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total_length <= capacity
    return sequences


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@search(deadline=None, database=None, max_examples=300)
def test_word_encoder_matches_reference_tokenizer(library, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(get_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 40))
    target = rng.random(12)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-8
        and np.abs(gradient[solution > 0]).max() < 1e-8
    )


def test_pattern_packing_outperforms_best_fit():
    histogram = {5: 10**9, 4: 10**9, 3: 3 * 10**9, 2: 10**9}
    counts = np.array([histogram.get(length, 0) for length in range(11)], float)
    assert sum(repeats for _, repeats in fit_patterns(counts)) == pytest.approx(2e9)
    assert plan_packing(histogram, 10).total() <= 2 * 10**9 + 1


@given(st.dictionaries(st.integers(1, 300), st.integers(1, 10**6), max_size=25))
@search(deadline=None, database=None, max_examples=40)
def test_plan_assigns_each_chunk_exactly_once(histogram):
    assigned_counts = Counter()
    for layout, count in plan_packing(histogram, 300).items():
        assert 0 < sum(layout) <= 300 and count > 0
        assigned_counts.update(
            {length: layout.count(length) * count for length in layout}
        )
    assert assigned_counts == histogram


def test_splits_packs_and_assembles_edge_case_documents(spark, library):
    rows = EDGE_CASE_DOCUMENTS + [(7, "The same row.")] * 600
    chunks_df = tokenize_and_split(
        documents(spark, rows).coalesce(2),
        get_tokenizer_path(BYTE_PAIR_TOKENIZER),
        capacity=64,
    )
    packed_df = pack_pieces(chunks_df, capacity=64)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_chunks(rows, library, 64)
    )
    expected = {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in collect_contiguous_sequences(packed_rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), get_tokenizer_path(BYTE_PAIR_TOKENIZER)
            )
        ).count()
        == 0
    )


def test_query_sequence_count_is_near_lower_bound(
    spark, small_dir, stored_documents, library
):
    packed_rows = packed_pieces(spark, small_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(stored_documents, library, 2048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        len(collect_contiguous_sequences(packed_rows, 2048))
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
