"""Tests for language identification on held-out documents and two synthetic languages."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from barsmith.llm.language_id import (
    TrainingSettings,
    identify_language,
    filter_by_language,
    train_language_model,
)
from barsmith.llm.language_model import Ftrl, fit_temperature, count_ngrams, softmax
from barsmith.llm.queries import predicted_languages, read_table
from barsmith.operators.small_tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    make_documents,
)

SYLLABLES = {
    "north": ["sk", "øy", "vik", "fj", "en"],
    "south": ["λα", "μο", "να", "ρι", "en"],
}


def make_language_sample(language: str, seed: int, n_words: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return create_local_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    class_sizes = {"north": 900, "south": 20}
    rows = [
        (make_language_sample(language, seed), language)
        for language, size in class_sizes.items()
        for seed in range(size)
    ]
    edge_cases = [(None, "west"), ("123", "west"), ("words", None), rows[0]]
    return train_language_model(
        make_labelled_df(spark, rows + edge_cases),
        TrainingSettings(max_examples=100, examples_per_task=30),
    )


def test_ngram_counts_match_reference():
    text = f" {make_language_sample('south', 1, 40)} "
    expected = Counter(
        text[i : i + size] for size in (1, 2, 3) for i in range(len(text) - size + 1)
    )
    assert sorted(count_ngrams(text.strip().upper())[1]) == sorted(expected.values())


def test_l1_penalty_zeroes_uninformative_feature():
    optimizer = Ftrl(l1=0.2)
    state = np.zeros((2, 3, 2))
    for label in [0, 1] * 30:
        optimizer.learn(state, (np.array([label, 2]), np.array([1.0, 0.1])), label)
    weights = optimizer.weights(state)
    assert weights[0, 0] > 1 and weights[1, 1] > 1 and not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_predicts_language_for_every_edge_case_document(spark, model):
    mostly_south_text = f"{make_language_sample('north', 0, 2)} {make_language_sample('south', 0, 30_000)}"
    texts = [
        make_language_sample("north", 999),
        make_language_sample("south", 99),
        mostly_south_text,
        "4 🙂",
    ]
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS + make_documents(texts))
    predictions = docs_df.select(
        "doc_id", identify_language(docs_df, model).alias("verdict")
    ).collect()
    assert model.languages == ("north", "south") and len(predictions) == docs_df.count()
    assert [row.verdict.language for row in predictions[-4:]] == [
        "north",
        "south",
        "south",
        "und",
    ]
    assert [
        row.doc_id for row in predictions if tuple(row.verdict) == ("und", 0.0)
    ] == [1, 2, 3, None, 103]
    assert all(0 <= row.verdict.score <= 1 for row in predictions)


def test_filter_keeps_requested_languages(spark, model):
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, make_language_sample("north", 1)),
            *[(None, make_language_sample("south", 1))] * 2,
        ],
    )
    filtered_df = filter_by_language(docs_df, model, ["south"])
    assert filtered_df.dtypes == docs_df.dtypes and collect_row_counts(
        filtered_df.select("doc_id", "score")
    ) == {(None, "extra"): 2}
    assert (
        filter_by_language(docs_df, model).count() == 3
        and filter_by_language(docs_df, model, min_score=1.1).count() == 0
    )
    assert filter_by_language(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("one", "only")], ("only", 1.0))]
)
def test_training_on_empty_or_single_row_input(spark, rows, expected):
    docs_df = documents(spark, [(1, "text")])
    assert (
        docs_df.select(
            identify_language(
                docs_df, train_language_model(make_labelled_df(spark, rows))
            )
        ).first()[0]
        == expected
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, medium_dir):
    predictions_df = predicted_languages(spark, medium_dir).join(
        read_table(spark, medium_dir), "doc_id"
    )
    rows = predictions_df.select(
        "doc_id", "held_out", "score", (col("lang") == col("lang_pred")).alias("right")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    accuracy, confidence = np.mean(
        [(row.right, row.score) for row in rows if row.held_out], axis=0
    )
    assert accuracy >= 0.98 and confidence == pytest.approx(accuracy, abs=0.05)
