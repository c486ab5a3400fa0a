"""Approximate nearest neighbour search by inner product, using one pruned graph per shard.

Vectors are hash-partitioned by id, so shards are balanced however the vectors cluster. Each task builds
one shard's graph, or searches it with one block of queries. Scores are recomputed from the original
vectors in double precision, and each query keeps its top results across all shards.

Input tables have ``vec_id`` and ``embedding``; other columns are ignored. Rows are dropped if the id is null
or the vector is null, empty, all zero or has a null or non-finite component. Rows are deduplicated by id,
keeping the lexicographically smallest vector. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from barsmith.functions.scalar import is_finite
from barsmith.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from barsmith.llm.pruned_graph import GraphSettings, build_graph, search_graph
from barsmith.operators.keys import earliest_per_key
from barsmith.storage.scratch import materialize

SHARD_ROWS = 8192
BLOCK_ROWS = 2048

_SearchFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
_NODE_SCHEMA = "dimensions int, shard int, node bigint, vec_ids array<bigint>, vector array<double>, edges array<int>"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. ``nodes`` has one row per distinct vector in each shard, and can be persisted."""

    nodes: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        settings: GraphSettings | None = None,
        shard_rows: int = SHARD_ROWS,
    ) -> GraphIndex:
        """Index the vectors in shards of about ``shard_rows``. Larger shards are slower to build, faster to search."""
        vectors = materialize(select_valid_vectors(df))
        n_shards = max(1, math.ceil(vectors.count() / shard_rows))

        def index_shard(rows: pa.Table) -> pa.Table:
            return _index_shard(rows, settings or GraphSettings())

        shards = vectors.withColumn("shard", _hash_partition_id(n_shards)).groupBy(
            "dimensions", "shard"
        )
        return cls(
            materialize(shards.applyInArrow(index_shard, _NODE_SCHEMA)), n_shards
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 128,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches found for each query.

        A query's own id is excluded and ties go to the smaller id. With fewer than ``k`` candidates, all are returned.
        """
        return self._best(
            queries,
            k,
            partial(search_graph, beam_width=max(beam_width, 2 * k)),
            block_rows,
        )

    def search_exhaustively(
        self, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Run a brute-force version of :meth:`search`, which provides the ground truth for :func:`recall`."""

        def scan(
            vectors: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return np.array(
                [
                    np.argsort(-(vectors @ query), kind="stable")[: 2 * k].copy()
                    for query in query_vectors
                ]
            )

        return self._best(queries, k, scan, block_rows)

    def _best(
        self, queries: DataFrame, k: int, search_fn: _SearchFn, block_rows: int
    ) -> DataFrame:
        valid_queries = materialize(select_valid_vectors(queries))
        n_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
        group_keys = ["dimensions", "shard", "block"]
        shard_queries = valid_queries.withColumn(
            "block", _hash_partition_id(n_blocks)
        ).withColumn("shard", _explode_partition_ids(self.n_shards))
        nodes = self.nodes.withColumn("block", _explode_partition_ids(n_blocks))

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return (
                _find_top_k(shard, block, k, search_fn)
                if shard.num_rows and block.num_rows
                else _MATCH_SCHEMA.empty_table()
            )

        cogrouped = nodes.groupBy(*group_keys).cogroup(
            shard_queries.groupBy(*group_keys)
        )
        matches = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``dimensions`` for the valid rows, deduplicated by id."""
    vectors = df.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    valid = vectors.dropna().filter(
        forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    )
    return earliest_per_key(valid, ["vec_id"], ["vector"]).withColumn(
        "dimensions", array_size("vector")
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if the ground truth is empty."""
    keys = ["query_id", "vec_id"]
    hits, total = (
        ground_truth.select(*keys)
        .join(results, keys, "left")
        .agg(count("rank"), count("*"))
        .first()
    )
    return hits / total if total else 1.0


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _index_shard(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build one shard's graph, with nodes ordered by their smallest id.

    Duplicate vectors share one node so that they cannot fill the search beam.
    """
    rows = rows.sort_by("vec_id")
    _, first_rows, inverse = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_index=True, return_inverse=True
    )
    first_rows, row_to_node, counts = np.unique(
        first_rows[inverse.ravel()], return_inverse=True, return_counts=True
    )
    nodes = rows.take(first_rows)
    edges = build_graph(_to_matrix(nodes["vector"]), settings)
    return pa.table(
        {
            "dimensions": nodes["dimensions"],
            "shard": nodes["shard"],
            "node": np.arange(len(nodes)),
            "vec_ids": to_list_array(
                rows["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")],
                lengths_to_offsets(counts),
            ),
            "vector": nodes["vector"],
            "edges": to_list_array(
                edges.ravel(), np.arange(len(nodes) + 1) * edges.shape[1]
            ),
        }
    )


def _find_top_k(
    shard: pa.Table, block: pa.Table, k: int, search_fn: _SearchFn
) -> pa.Table:
    """Return each query's top ``k`` matches among the candidate nodes from ``search_fn``."""
    shard = shard.sort_by("node")
    vectors = _to_matrix(shard["vector"])
    queries = _to_matrix(block["vector"])
    query_ids = block["vec_id"].to_numpy()
    nodes = search_fn(vectors, _to_matrix(shard["edges"]), queries)
    # Sum in component order so that a pair gets the same floating-point score in every shard and block.
    scores = np.zeros(nodes.shape)
    for component, query_component in zip(np.ascontiguousarray(vectors.T), queries.T):
        scores += component[nodes] * query_component[:, None]

    # One id may be a self-match, so keep the top k + 1 nodes and up to k + 1 ids per node.
    top = np.lexsort((nodes, -scores))[:, : k + 1]
    nodes = np.take_along_axis(nodes, top, 1).ravel()
    scores = np.take_along_axis(scores, top, 1).ravel()
    vec_ids = shard["vec_ids"].combine_chunks()
    n_ids = vec_ids.value_lengths().to_numpy()
    n_selected = np.minimum(n_ids[nodes], k + 1)
    match_ids = vec_ids.flatten().to_numpy()[
        concat_ranges(lengths_to_offsets(n_ids)[nodes], n_selected)
    ]
    match_query_ids = np.repeat(np.repeat(query_ids, top.shape[1]), n_selected)
    scores = np.repeat(scores, n_selected)

    order = np.lexsort((match_ids, -scores, match_query_ids))
    order = order[match_ids[order] != match_query_ids[order]]
    order = order[
        np.arange(len(order))
        - np.searchsorted(match_query_ids[order], match_query_ids[order])
        < k
    ]
    return pa.table(
        [match_query_ids[order], match_ids[order], scores[order]], schema=_MATCH_SCHEMA
    )
