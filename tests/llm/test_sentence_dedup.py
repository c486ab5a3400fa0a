"""Test passage deduplication against a sequential reference implementation."""

from __future__ import annotations

import re
from collections import Counter

from barsmith.llm.queries import deduplicated_texts
from barsmith.llm.sentence_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    collect_row_counts,
    documents,
    make_documents,
    make_text,
    sentences,
)

SENTENCE_PATTERN = re.compile(
    r"""(?=\S).*?(?:[.!?]["')\]]?\s|\n|\Z)\s*""", re.ASCII | re.DOTALL
)


def reference_deduplicate(rows: list[Document]) -> Counter:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        doc_sentences = SENTENCE_PATTERN.findall(text or "")
        words = [re.findall(r"\S+", sentence, re.ASCII) for sentence in doc_sentences]

        def meets_min_length(window: range) -> bool:
            return sum(len(words[i]) for i in window) >= (
                20 if len(window) >= 3 else 32
            )

        forward = (
            (range(i, stop + 1) for stop in range(i, len(doc_sentences)))
            for i in range(len(doc_sentences))
        )
        backward = (
            (range(start, i + 1) for start in range(i, -1, -1))
            for i in range(len(doc_sentences))
        )
        spans = {
            next(filter(meets_min_length, windows), None)
            for direction in (forward, backward)
            for windows in direction
        } - {None}
        duplicate_indices = set()
        for span in sorted(spans, key=lambda window: window.start):
            passage = tuple(word for i in span for word in words[i])
            duplicate_indices.update(span if passage in seen else ())
            seen.add(passage)
        retained_text = "".join(
            sentence
            for i, sentence in enumerate(doc_sentences)
            if i not in duplicate_indices
        )
        cleaned[doc_id, text] = (
            text and text.removesuffix("".join(doc_sentences)) + retained_text
        )
    return Counter(
        (
            doc_id,
            cleaned[doc_id, text],
            len(text or "") - len(cleaned[doc_id, text] or ""),
        )
        for doc_id, text in rows
    )


def test_removes_duplicate_passages_in_known_cases(spark):
    a, b, c, d, e, f, g = sentences(1, 7)
    (long_sentence,) = sentences(2, 1, words=51)
    cases = [
        (f"{a} {b} {c} Yes. {d}", f"{a} {b} {c} Yes. {d}"),
        (f"{e} {a}\n{b}  {c} Yes. {f}", f"{e} {f}"),
        (f"{g} {a} {b} No. No. No.", f"{g} {a} {b} No. No. No."),
        (f"No. No. No. {long_sentence}", f"No. No. No. {long_sentence}"),
        (f"Ünï 🙂. {long_sentence} End", "Ünï 🙂. End"),
        (f"{a} {b} {c} Yes. {d}", ""),
        (f"{make_text(3, 3)} Again. {make_text(3, 3)}", f"{make_text(3, 3)} Again. "),
    ]
    input_texts, expected_texts = zip(*cases)
    deduplicated_df = remove_repeated_passages(
        documents(spark, make_documents(input_texts)[::-1])
    )
    assert collect_row_counts(deduplicated_df.select("doc_id", "text")) == Counter(
        make_documents(expected_texts)
    )


def test_matches_reference_for_edge_cases_and_frequent_passage(
    spark, nothing_broadcast
):
    shared_passage = " ".join(sentences(30, 5, words=12))
    texts = [
        f' {make_text(seed, 2)[:-1]} {shared_passage} "{make_text(-seed - 900, 2)}" \n'
        for seed in range(31, 90)
    ]
    rows = EDGE_CASE_DOCUMENTS + make_documents([*texts, "Again and again. " * 200])
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeated_passages(docs_df, count_as="n_removed")
    assert deduplicated_df.dtypes == [*docs_df.dtypes, ("n_removed", "bigint")]
    assert collect_row_counts(
        deduplicated_df.select("doc_id", "text", "n_removed")
    ) == reference_deduplicate(rows)


def test_input_without_sentences_is_unchanged(spark):
    for rows in ([], EDGE_CASE_DOCUMENTS[:3]):
        assert collect_row_counts(
            remove_repeated_passages(documents(spark, rows)).select("doc_id", "text")
        ) == Counter(rows)


def test_query_matches_reference_for_every_document(spark, small_dir, stored_documents):
    assert collect_row_counts(
        deduplicated_texts(spark, small_dir)
    ) == reference_deduplicate(stored_documents)
