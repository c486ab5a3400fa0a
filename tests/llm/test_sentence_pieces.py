"""Test encoding, decoding and token counts against the SentencePiece library and an exhaustive search."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from functools import cache

import pytest
from pyspark.sql.functions import col

from barsmith.llm.piece_encoding import decode_ids, encode
from barsmith.llm.piece_lattice import MAX_NATIVE_WORD_LENGTH, segment_words
from barsmith.llm.piece_model import PieceModel, get_text_piece_ids
from barsmith.llm.queries import document_token_counts, piece_round_trip
from barsmith.llm.token_counts import count_tokens
from barsmith.operators.small_tables import create_local_table
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    make_documents,
    make_text,
)


def random_strings(alphabets: list[str], count: int, max_length: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for alphabet in alphabets
        for _ in range(count)
    ]


ROWS = EDGE_CASE_DOCUMENTS + make_documents(
    [*random_strings([" \n\r\t;ab.é日🙂", "the in"], 60, 60), "x▁y ▁", "  lead"]
)


def collect_segmentations(
    spark, words: list[str], model: PieceModel
) -> dict[str, list[int]]:
    return dict(
        collect_rows(
            segment_words(
                create_local_table(spark, zip(set(words)), "word string"), model
            )
        )
    )


def test_segmentation_matches_bpe_encoder(spark, piece_model):
    repeated_chars = [
        char * length
        for char in " a-=.*"
        for length in (*range(1, 50), MAX_NATIVE_WORD_LENGTH, 300)
    ]
    words = repeated_chars + random_strings(
        ["ab", " e", "etaoin", "-=", "();\r", "éß日🙂a"], 300, 24
    )
    encoder = piece_model.word_encoder()
    assert collect_segmentations(spark, words, piece_model) == {
        word: encoder.encode(word) for word in words
    }


def test_unigram_segmentation_maximizes_total_score(spark, piece_model, piece_library):
    # Keep the same pieces and scores, and append the protobuf field trainer_spec { model_type: UNIGRAM }.
    unigram_model = replace(piece_model, proto=piece_model.proto + b"\x12\x02\x18\x01")
    scores = {
        piece: piece_library.get_score(piece_id)
        for piece, piece_id in get_text_piece_ids(piece_library).items()
    }

    @cache
    def get_best_score(word: str) -> float:
        split_points = (
            split for split in range(1, len(word) + 1) if word[:split] in scores
        )
        return max(
            (
                scores[word[:split]] + get_best_score(word[split:])
                for split in split_points
            ),
            default=0.0,
        )

    for word, ids in collect_segmentations(
        spark, random_strings(["etaoinsh"], 300, 12), unigram_model
    ).items():
        assert "".join(piece_library.id_to_piece(ids)) == word and sum(
            piece_library.get_score(ids)
        ) == get_best_score(word)


@pytest.mark.parametrize("broadcast_bytes", [0, 8000])
def test_ids_and_counts_match_sentencepiece_for_edge_cases(
    spark, piece_model, piece_library, broadcast_bytes
):
    docs_df = documents(spark, ROWS).coalesce(2)
    expected = [
        (doc_id, text or "", piece_library.encode(text or "")) for doc_id, text in ROWS
    ]

    encoded_df = encode(docs_df, piece_model, max_broadcast_bytes=broadcast_bytes)
    actual = collect_row_counts(
        encoded_df.select("doc_id", decode_ids(col("ids"), piece_model), "ids")
    )
    assert actual == Counter(
        (doc_id, text.replace("▁", " "), tuple(ids)) for doc_id, text, ids in expected
    )

    counts_df = count_tokens(docs_df, piece_model, max_broadcast_bytes=broadcast_bytes)
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, len(text.encode()), len(ids)) for doc_id, text, ids in expected
    )


def test_texts_exceeding_chunk_size_are_fully_encoded(
    spark, piece_model, piece_library
):
    rows = make_documents(
        [
            "short",
            f"{make_text(1, 20)} " * 1000,
            "",
            f"{make_text(2, 20)}é" * 500,
            make_text(3),
        ]
    )
    encoded_df = encode(documents(spark, rows).coalesce(1), piece_model).select(
        "doc_id", "ids"
    )
    assert collect_row_counts(encoded_df) == Counter(
        (doc_id, tuple(piece_library.encode(text))) for doc_id, text in rows
    )


def test_decode_handles_special_invalid_and_null_ids(spark, piece_model, piece_library):
    the_id, lead_byte_id = piece_library.piece_to_id(["▁the", "<0xE6>"])
    in_vocab_sequences = [
        [],
        [1, the_id, the_id, 2],
        [the_id, 0, the_id],
        [the_id, lead_byte_id, the_id],
    ]
    ids_df = create_local_table(
        spark,
        zip([*in_vocab_sequences, None, [None, -1, the_id, 99_999]]),
        "ids array<int>",
    )
    texts = [
        text for (text,) in ids_df.select(decode_ids(col("ids"), piece_model)).collect()
    ]
    assert texts == [*map(piece_library.decode, in_vocab_sequences), None, "the"]


def test_empty_input_returns_no_rows(spark, piece_model):
    assert encode(documents(spark, []), piece_model).count() == 0
    assert count_tokens(documents(spark, []), piece_model).count() == 0


def test_rejects_model_that_normalizes_text(piece_model, tmp_path):
    # Append the protobuf field normalizer_spec { remove_extra_whitespaces: true }.
    (tmp_path / "lossy.model").write_bytes(piece_model.proto + b"\x1a\x02\x20\x01")
    with pytest.raises(ValueError, match="normalises text"):
        PieceModel.load(tmp_path / "lossy.model")


def test_queries_match_sentencepiece(spark, small_dir, stored_documents, piece_library):
    expected = [
        (doc_id, len(text.encode()), piece_library.encode(text))
        for doc_id, text in stored_documents
    ]
    expected_encodings = Counter(
        (doc_id, len(ids), tuple(ids), True) for doc_id, _, ids in expected
    )
    assert collect_row_counts(piece_round_trip(spark, small_dir)) == expected_encodings
    expected_counts = Counter(
        (doc_id, n_bytes, len(ids), len(ids) > 4096)
        for doc_id, n_bytes, ids in expected
    )
    assert (
        collect_row_counts(document_token_counts(spark, small_dir)) == expected_counts
    )
