"""Tests for graph-based approximate nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from barsmith.llm.nearest_neighbours import GraphIndex, recall
from barsmith.llm.pruned_graph import GraphSettings, build_graph, search_graph
from barsmith.llm.queries import nearest_embeddings
from barsmith.operators.small_tables import create_local_table
from tests.comparing import collect_rows


def embeddings(spark, rows):
    return create_local_table(
        spark,
        ((*row, "extra") for row in rows),
        "vec_id bigint, embedding array<double>, shard string",
    )


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: np.cumsum(np.multiply(vector, vectors[query_id]))[-1]
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("shape", ["uniform", "uneven norms", "a tight cluster"])
def test_graph_search_meets_recall_target(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32))
    if shape == "uneven norms":
        vectors *= rng.lognormal(0, 0.5, (3000, 1))
    if shape == "a tight cluster":
        vectors[::3] = vectors[0] + rng.normal(0, 0.02, (1000, 32))
    edges = build_graph(vectors, GraphSettings())
    results = search_graph(vectors, edges, vectors[:100], 128)
    ground_truth = np.argsort(-vectors[:100] @ vectors.T, axis=1)[:, :20]
    assert edges.shape == (3000, 33) and all(len(set(row)) == 128 for row in results)
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, results)
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    ("alpha", "neighbours"), [(1.0, [2, 0]), (2.0, [2, 4]), (20.0, [2, 3])]
)
def test_higher_alpha_relaxes_diversity_pruning(alpha, neighbours):
    angles = np.array([-0.5, 0, 0.1, 0.11, 0.3])
    edges = build_graph(
        np.column_stack([np.cos(angles), np.sin(angles)]),
        GraphSettings(degree=2, alpha=alpha),
    )
    assert set(edges[1]) - {len(angles)} == set(neighbours)


def test_search_handles_invalid_rows_ties_and_too_few_candidates(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [1.0, 5.0],
        4: [-2.0, 0.0],
        5: [3.0, 1.0],
        6: [1.0, 1.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    duplicate_or_null_id_rows = [(2, [1.0, 0.0]), (5, [9.0, 9.0]), (None, [1.0, 1.0])]
    df = embeddings(
        spark,
        [
            *valid_vectors.items(),
            *duplicate_or_null_id_rows,
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert sorted(
        collect_rows(GraphIndex.build(df, shard_rows=2).search(df, 20))
    ) == brute_force_neighbours(valid_vectors, valid_vectors, 20)


def test_search_across_shards_and_blocks_with_heavily_duplicated_vector(spark):
    points = np.random.default_rng(1).normal(size=(900, 16))
    points[::3] = points[0] * 2
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(spark, vectors.items())
    index = GraphIndex.build(df, shard_rows=300)
    queries_df = df.filter("vec_id < 30")
    ground_truth_df = index.search_exhaustively(queries_df, 10, block_rows=12)
    assert sorted(collect_rows(ground_truth_df)) == brute_force_neighbours(
        vectors, range(30), 10
    )
    assert sorted(
        vec_id
        for (ids,) in collect_rows(index.nodes.select("vec_ids"))
        for vec_id in ids
    ) == list(vectors)
    assert (
        recall(
            index.search(queries_df, 10, beam_width=32, block_rows=12), ground_truth_df
        )
        >= 0.95
    )


def test_empty_index_returns_no_neighbours(spark):
    assert (
        GraphIndex.build(embeddings(spark, []))
        .search(embeddings(spark, [(1, [1.0])]), 5)
        .count()
        == 0
    )


def test_query_meets_recall_target_with_exact_scores(spark, data_root):
    data_dir = data_root / "sf0.1"
    vectors = dict(
        collect_rows(
            pq.read_table(
                data_dir / "embeddings.parquet", columns=["vec_id", "embedding"]
            )
        )
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(vectors, query_ids, 20)
    }
    actual = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in collect_rows(
            nearest_embeddings(spark, str(data_dir))
        )
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
