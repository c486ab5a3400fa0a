"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from barsmith.llm.components import connected_components
from barsmith.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from barsmith.llm.queries import near_duplicate_classes
from barsmith.llm.shingles import (
    VALUES_PER_STEP,
    compute_match_cutoffs,
    hash_shingles,
    compute_minhash_signatures,
    prune_candidate_pairs,
)
from barsmith.operators.small_tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    collect_row_counts,
    documents,
    make_documents,
    make_text,
)


def brute_force_pairs(rows: list[Document]) -> Counter:
    doc_words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in doc_words
    ]
    neighbours = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and left and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        members = {i}
        while (
            frontier := {
                neighbour for member in members for neighbour in neighbours[member]
            }
            - members
        ):
            members |= frontier
        cluster_id = min(
            (rows[member][0] for member in members if rows[member][0] is not None),
            default=None,
        )
        expected[doc_id, cluster_id, len(neighbours[i])] += 1
    return expected


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_clusters_match_brute_force_across_many_blocks(spark, nothing_broadcast):
    words = make_text(20, 60).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    dense_cluster = [
        apply_random_edits(make_text(21, 20), seed % 6, seed) for seed in range(90)
    ]
    boundary_cases = [
        " ".join(make_text(22).split()[:length]) for length in (14, 12, 10)
    ]
    rows = EDGE_CASE_DOCUMENTS + make_documents(
        chain + dense_cluster + boundary_cases + ["a b", "a\n b", "b a", "", "A b"]
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), JoinSettings(block_nodes=16)
    )
    assert collect_row_counts(clusters_df) == brute_force_pairs(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (0, make_text(6) + " more"), (20, make_text(7))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduplicated_df.select("doc_id")) == Counter(
        zip([0, 1, 2, 3, 4, 5, 5, None, -9, 10, 11, 20])
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_cutoffs_match_posterior_probability():
    grid = np.linspace(0, 1, 200_001)

    def tail_probability(n_matches: int, n_compared: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for step, cutoff in enumerate(compute_match_cutoffs(0.8, 1e-4), 1):
        assert (
            tail_probability(cutoff - 1, step * VALUES_PER_STEP)
            < 1e-4
            <= tail_probability(cutoff, step * VALUES_PER_STEP)
        )


def test_pruning_keeps_only_similar_pairs():
    text = make_text(1, 40)
    texts = [
        text,
        *(apply_random_edits(text, 7, seed) for seed in range(50)),
        *(apply_random_edits(text, 50, seed) for seed in range(50)),
    ]
    signatures = compute_minhash_signatures(*hash_shingles(pa.array(texts), 5))
    cutoffs = compute_match_cutoffs(0.8, JoinSettings().tolerance)
    _, retained_indices = prune_candidate_pairs(
        signatures, np.zeros(100, int), np.arange(1, 101), cutoffs
    )
    assert retained_indices.tolist() == list(range(1, 51))


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(30)]
        + [(200, leaf) for leaf in range(100, 120)]
        + [(300, 300)]
    )
    assignments = connected_components(
        create_local_table(spark, edges, "node bigint, other bigint")
    ).collect()
    components = {
        frozenset(node for node, label in assignments if label == component_id)
        for _, component_id in assignments
    }
    assert (
        components == {frozenset(range(31)), frozenset([200, *range(100, 120)])}
        and len(assignments) == 52
    )


def test_query_matches_brute_force(spark, small_dir, stored_documents):
    assert collect_row_counts(
        near_duplicate_classes(spark, small_dir)
    ) == brute_force_pairs(stored_documents)
