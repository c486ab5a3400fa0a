"""Tests for text statistics against a pure-Python reference, and decision lists on synthetic and held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from barsmith.llm.decision_list import Condition, DecisionList, learn_decision_list
from barsmith.llm.quality_rules import apply_quality_rules, learn_quality_rules
from barsmith.llm.queries import quality_verdicts, read_table
from barsmith.llm.sampling import bounded_sample
from barsmith.llm.text_statistics import compute_text_statistics
from barsmith.operators.small_tables import create_local_table
from barsmith.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    make_documents,
    make_text,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
EIGHT_WORDS = "a b c d e f g h"


def reference_statistics(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def labels(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, quality int")


def test_statistics_match_reference_on_edge_cases(spark):
    nine_words = f"{EIGHT_WORDS} i"
    boundary_cases = [
        " ".join([nine_words, *map(str, range(count)), nine_words])
        for count in (41, 42)
    ]
    texts = [
        EIGHT_WORDS,
        EIGHT_WORDS,
        f"{EIGHT_WORDS}\n{EIGHT_WORDS}",
        "x " * 8,
        "x " * 9,
        "x\n \n \nx\nx \nx\r\n#*é",
        *boundary_cases,
    ]
    rows = EDGE_CASE_DOCUMENTS + make_documents(texts)
    result_df = apply_quality_rules(
        compute_text_statistics(documents(spark, rows).coalesce(1)), DecisionList()
    )
    assert collect_row_counts(result_df.select(*BASE_COLUMNS)) == Counter(
        reference_statistics(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed").count() == 0


def test_recovers_known_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "xyzw"}
    true_labels = ((features["x"] > 0.6) & (features["y"] <= 0.5)) | (
        features["z"] > 0.9
    )
    decision_list = learn_decision_list(
        features, true_labels ^ (rng.random(6000) < 0.03)
    )
    rounded_rules = {
        frozenset((cond.feature, cond.above, round(cond.threshold, 1)) for cond in rule)
        for rule in decision_list.rules
    }
    assert rounded_rules == {
        frozenset({("x", True, 0.6), ("y", False, 0.5)}),
        frozenset({("z", True, 0.9)}),
    }


def test_learns_no_rules_from_noise_constant_feature_or_single_class():
    rng = np.random.default_rng(1)
    assert (
        learn_decision_list({"x": rng.random(900)}, rng.random(900) < 0.1).rules == ()
    )
    assert learn_decision_list({"x": np.ones(30)}, np.arange(30) < 15).rules == ()
    assert learn_decision_list({"x": rng.random(30)}, np.ones(30, bool)).rules == ()


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            (Condition("x", True, 1), Condition("x", False, 2)),
            (Condition("x", True, 0),),
        )
    )
    matches = spark.range(4).select(rules.first_match({"x": col("id")})).collect()
    assert [match for (match,) in matches] == [
        None,
        "x > 0",
        "x > 1 and x <= 2",
        "x > 0",
    ]


def test_rules_are_accurate_on_held_out_labels(spark, medium_dir):
    stats_df = materialize(compute_text_statistics(read_table(spark, medium_dir)))
    labels_df = read_table(spark, medium_dir, "labels")
    rules = learn_quality_rules(stats_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(stats_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion = collect_row_counts(
        held_out_df.filter("not base_failed").select("quality", "kept")
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, False] >= 4 * confusion[0, True] + 1
    )


def test_handles_edge_case_labels_and_empty_inputs(spark):
    rows = EDGE_CASE_DOCUMENTS + make_documents(
        [
            make_text(seed).replace(" ", " ## " if seed % 2 else " ")
            for seed in range(30)
        ]
    )
    stats_df = materialize(compute_text_statistics(documents(spark, rows)))
    label_rows = [
        (None, 0),
        (5, None),
        (101, 1),
        (999, 0),
        *((100 + seed, 1 - seed % 2) for seed in range(30)),
    ]
    passed_df = apply_quality_rules(
        stats_df, learn_quality_rules(stats_df, labels(spark, label_rows * 2))
    ).filter("kept")
    assert {
        doc_id
        for (doc_id,) in collect_row_counts(
            passed_df.filter("doc_id >= 100").select("doc_id")
        )
    } == set(range(100, 130, 2))
    assert learn_quality_rules(stats_df, labels(spark, [])).rules == ()
    assert (
        learn_quality_rules(
            compute_text_statistics(documents(spark, [])), labels(spark, label_rows)
        ).rules
        == ()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_row_counts(
            bounded_sample(spark.range(0, 5000, 1, n_partitions), 40, lit(5000))
        )
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40


def test_query_evaluates_every_document(spark, small_dir, stored_documents):
    result_df = quality_verdicts(spark, small_dir)
    assert collect_row_counts(result_df.select(*BASE_COLUMNS)) == Counter(
        reference_statistics(*row) for row in stored_documents
    )
    assert result_df.filter("kept and base_failed").count() == 0
