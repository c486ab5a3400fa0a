"""End-to-end pipeline tests on stored documents plus injected test cases. The password is a dummy value."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql.functions import col, max_by
from tokenizers import Tokenizer

import corpus_pipeline
from barsmith.llm.queries import BYTE_PAIR_TOKENIZER, read_table, get_tokenizer_path
from barsmith.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, make_documents


def test_each_stage_takes_effect_and_preserves_schema(spark, small_dir):
    stored_df = read_table(spark, small_dir).withColumn("doc_id", col("doc_id") + 1000)
    (english_text,) = (
        stored_df.filter("lang = 'en' and text not rlike '[#|!@=]'")
        .agg(max_by("text", "n_chars"))
        .first()
    )
    words = english_text.replace(".", "").split()[::-1]
    first, second, third, shared_passage = (
        " ".join(
            " ".join(words[i : i + 10]) + "." for i in range(start, start + 100, 10)
        )
        for start in range(0, 400, 100)
    )
    cases = [
        "12 34",
        first,
        first,
        f"{first} more",
        f"{second} {shared_passage}",
        f"{shared_passage} {third} password: made-up-1",
    ]
    injected_df = documents(spark, EDGE_CASE_DOCUMENTS + make_documents(cases))
    docs_df = stored_df.unionByName(injected_df, allowMissingColumns=True)

    expected_dtypes = docs_df.dtypes
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, small_dir))
        assert docs_df.dtypes == expected_dtypes
    assert docs_df.filter("n_chars != length(text)").count() == 0

    token_bytes_by_doc = defaultdict(bytes)
    for piece in (
        pack_stage(spark, docs_df, small_dir)
        .filter("doc_id >= 100")
        .orderBy("piece")
        .collect()
    ):
        token_bytes_by_doc[piece.doc_id] += piece.ids
    decode = Tokenizer.from_file(str(get_tokenizer_path(BYTE_PAIR_TOKENIZER))).decode
    texts = {
        doc_id: decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in token_bytes_by_doc.items()
    }
    injected_texts = {doc_id: text for doc_id, text in texts.items() if doc_id < 1000}
    assert injected_texts == {
        101: first,
        104: f"{second} {shared_passage}",
        105: f"{third} password: <SECRET>",
    }
    assert (
        len(texts) - len(injected_texts)
        >= 0.95 * stored_df.select("text").distinct().count()
    )


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    read_table(spark, small_dir).filter("false").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
