"""Build and search a proximity graph for one shard of vectors (Subramanya et al. 2019).

A greedy search finds candidate neighbours for each point. Pruning selects the nearest candidate, drops those
that are ``alpha`` times closer to it than to the point, and repeats, which yields edges in diverse
directions. Remaining slots are filled with the nearest pruned candidates. Searches are vectorized in
batches of a few hundred.

A graph is an adjacency array with one row of neighbours per node. The node count is the sentinel for an empty slot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SEARCH_BATCH_SIZE = 256
_ENTRY_POINTS = 16
_EXPANSIONS_PER_STEP = 4
# A beam entry is packed into one int64: the cost in the high 32 bits, then the node id, then an expanded flag.
_NO_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters."""

    degree: int = 32
    beam_width: int = 64
    alpha: float = 1.2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build a graph for maximum inner product search over distinct vectors.

    A random graph is refined in two passes, with strict and then relaxed pruning. A final edge from each node
    to the next forms a ring, so every node is reachable and a search cannot get trapped in a tight cluster.
    """
    points = _invert_norms(vectors)
    n_nodes = len(points)
    half_sq_norms = np.einsum("nd,nd->n", points, points) / 2
    shifts = 1 + np.random.default_rng(0).permutation(n_nodes - 1)[: settings.degree]
    edges = (np.arange(n_nodes)[:, None] + shifts) % n_nodes
    for alpha in (1.0, settings.alpha):
        candidates = _search(
            points, half_sq_norms, _add_ring_edges(edges), points, settings.beam_width
        )
        edges = _prune_neighbours(
            points, np.hstack([candidates, edges]), alpha, settings.degree
        )
        edges = _prune_neighbours(
            points,
            np.hstack([edges, _get_incoming_edges(edges, 2 * settings.degree)]),
            alpha,
            settings.degree,
        )
    return _add_ring_edges(edges).astype(np.int32)


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the approximate top ``beam_width`` nodes by inner product for each query, using beam search."""
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
        np.float32
    )
    return _search(
        points, np.zeros(len(points), np.float32), edges, scaled_queries, beam_width
    )


def _add_ring_edges(edges: np.ndarray) -> np.ndarray:
    n_nodes = len(edges)
    ring = (np.arange(n_nodes)[:, None] + 1) % n_nodes
    return np.hstack([np.where(edges == ring, n_nodes, edges), ring])


def _invert_norms(vectors: np.ndarray) -> np.ndarray:
    """Rescale each vector to the reciprocal of its norm, taking the median norm as 1.

    Euclidean neighbours among the rescaled vectors are the ones that inner product search needs (Zhou et al. 2019).
    """
    norms = np.hypot.reduce(np.abs(vectors), axis=1, keepdims=True)
    return (vectors / norms * np.clip(np.median(norms) / norms, 1e-6, 1e6)).astype(
        np.float32
    )


def _search(
    points: np.ndarray,
    bias: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Search in batches for the nodes that minimize ``bias - dot(point, query)`` and return them best first."""
    batches = (
        queries[start : start + _SEARCH_BATCH_SIZE]
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE)
    )
    return np.vstack(
        [
            _beam_search(points, bias, edges, batch, min(width, len(points)))
            for batch in batches
        ]
    )


def _beam_search(
    points: np.ndarray,
    bias: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    n_nodes = len(points)
    visited = np.zeros((len(queries), n_nodes + 1), bool)
    visited[:, n_nodes] = True

    def visit(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Mark each query's nodes as visited and return beam entries for the newly visited ones."""
        flat_indices = query_ids[:, None] * (n_nodes + 1) + nodes
        was_visited = visited.take(flat_indices)
        visited.put(flat_indices, True)
        products = points.take(nodes, axis=0, mode="clip") @ queries[query_ids, :, None]
        cost_bits = (bias.take(nodes, mode="clip") - products[..., 0]).view(np.int32)
        sortable_costs = (cost_bits ^ (cost_bits >> 31 & 0x7FFFFFFF)).astype(np.int64)
        return np.where(was_visited, _NO_ENTRY, sortable_costs << 32 | nodes << 1)

    entry_points = np.arange(0, n_nodes, -(-n_nodes // _ENTRY_POINTS))
    beam = np.full((len(queries), width), _NO_ENTRY)
    active_ids = np.arange(len(queries))
    new_entries = [visit(active_ids, np.tile(entry_points, (len(queries), 1)))]
    while active_ids.size:
        beam[active_ids] = np.sort(np.hstack([beam[active_ids], *new_entries]), axis=1)[
            :, :width
        ]
        active_ids = active_ids[(beam[active_ids] & 1 == 0).any(axis=1)]
        new_entries = []
        for _ in range(_EXPANSIONS_PER_STEP):
            best_unexpanded = (beam[active_ids] & 1).argmin(axis=1)
            beam[active_ids, best_unexpanded] |= 1
            new_entries.append(
                visit(
                    active_ids,
                    edges[(beam[active_ids, best_unexpanded] & 0xFFFFFFFF) >> 1],
                )
            )
    return (beam & 0xFFFFFFFF) >> 1


def _prune_neighbours(
    points: np.ndarray, candidates: np.ndarray, alpha: float, degree: int
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node: diverse candidates, nearest first, followed by pruned ones."""
    n_nodes = len(points)
    neighbours = np.full((n_nodes, degree), n_nodes)
    for start in range(0, n_nodes, _SEARCH_BATCH_SIZE):
        batch = np.sort(candidates[start : start + _SEARCH_BATCH_SIZE], axis=1)
        rows = np.arange(len(batch))
        is_valid = (
            (batch < n_nodes)
            & (batch != start + rows[:, None])
            & (np.diff(batch, prepend=-1) > 0)
        )
        offsets = points.take(batch, axis=0, mode="clip") - points[start + rows, None]
        products = offsets @ offsets.transpose(0, 2, 1)
        sq_dists = np.einsum("ncc->nc", products).copy()
        remaining = np.where(is_valid, sq_dists, np.inf)
        unpruned = remaining.copy()
        for slot in range(degree):
            nearest = np.where(
                unpruned.min(axis=1) < np.inf,
                unpruned.argmin(axis=1),
                remaining.argmin(axis=1),
            )
            neighbours[start + rows, slot] = np.where(
                remaining[rows, nearest] < np.inf, batch[rows, nearest], n_nodes
            )
            sq_dists_to_nearest = (
                sq_dists + sq_dists[rows, nearest, None] - 2 * products[rows, nearest]
            )
            unpruned[alpha**2 * sq_dists_to_nearest <= sq_dists] = np.inf
            unpruned[rows, nearest] = remaining[rows, nearest] = np.inf
    return neighbours


def _get_incoming_edges(edges: np.ndarray, limit: int) -> np.ndarray:
    """Return up to ``limit`` in-neighbours for each node, starting with those that rank it highest."""
    n_nodes = len(edges)
    order = np.argsort(edges.T.ravel(), kind="stable")
    targets = edges.T.ravel()[order]
    slots = np.arange(len(targets)) - np.searchsorted(targets, targets)
    is_valid = (slots < limit) & (targets < n_nodes)
    incoming = np.full((n_nodes, limit), n_nodes)
    incoming[targets[is_valid], slots[is_valid]] = order[is_valid] % n_nodes
    return incoming
