"""Plan sequence packing from the length histogram alone (Krell et al. 2021).

The planner enumerates every pattern of a few length classes that fills a sequence. Non-negative least
squares fits a repeat count for each pattern to match the histogram. The counts are rounded, the patterns
are filled with actual lengths, and the remaining pieces are packed using best-fit decreasing.

The cost scales with the sequence length, not the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

Layout = tuple[int, ...]
"""The piece lengths in one sequence, in order."""

LENGTH_CLASSES = 128
PIECES_PER_PATTERN = 4

_RELATIVE_TOLERANCE = 1e-9
_MAX_ITERATIONS_PER_ROW = 10


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Counter[Layout]:
    """Return the number of sequences per layout, given the number of pieces of each length up to ``capacity``."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    n_classes = min(LENGTH_CLASSES, capacity)
    classes = (np.arange(capacity + 1) * n_classes + capacity // 2) // capacity

    layouts: Counter[Layout] = Counter()
    for pattern, repeats in fit_patterns(np.bincount(classes, remaining)):
        _fill_pattern(
            [np.flatnonzero(classes == size) for size in pattern],
            round(repeats),
            remaining,
            layouts,
        )
    return _pack_remaining(layouts, remaining)


def fit_patterns(counts: np.ndarray) -> list[tuple[Layout, float]]:
    """Return patterns of classes that sum to the largest class, with the repeat counts that best fit ``counts``."""
    patterns = list(
        _enumerate_patterns(
            len(counts) - 1, len(counts) - 1, PIECES_PER_PATTERN, (counts > 0).tolist()
        )
    )
    packing_matrix = np.zeros((len(counts), len(patterns)))
    for column, pattern in enumerate(patterns):
        for size in pattern:
            packing_matrix[size, column] += 1
    repeats = non_negative_least_squares(packing_matrix, counts)
    return [(patterns[column], repeats[column]) for column in np.flatnonzero(repeats)]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    The solution has at most one positive entry per matrix row, so rounding it introduces little error.
    """
    support, weights = np.empty(0, int), np.empty(0)
    for _ in range(_MAX_ITERATIONS_PER_ROW * len(target)):
        gradient = (target - matrix[:, support] @ weights) @ matrix
        gradient[support] = 0
        if gradient.max(initial=0) <= _RELATIVE_TOLERANCE * np.abs(target).max():
            break
        support = np.append(support, gradient.argmax())
        weights = np.append(weights, 0)
        while ((optimum := _least_squares(matrix[:, support], target)) < 0).any():
            # Step towards the unconstrained optimum until the first weight reaches zero, then drop that weight.
            steps = np.divide(
                weights,
                weights - optimum,
                out=np.full(len(support), np.inf),
                where=optimum < 0,
            )
            weights = np.delete(
                weights + steps.min() * (optimum - weights), steps.argmin()
            ).clip(min=0)
            support = np.delete(support, steps.argmin())
        weights = optimum
    solution = np.zeros(matrix.shape[1])
    solution[support] = weights
    return solution


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve the normal equations.

    The columns are linearly independent, because a dependent column has zero gradient and is never added.
    """
    return np.linalg.solve(columns.T @ columns, target @ columns)


def _enumerate_patterns(
    total: int, max_size: int, max_parts: int, is_present: Sequence[bool]
) -> Iterator[Layout]:
    """Yield the integer partitions of ``total`` into non-empty length classes, each in descending order."""
    for size in range(min(total, max_size), (total - 1) // max_parts, -1):
        if is_present[size]:
            suffixes = (
                [()]
                if size == total
                else _enumerate_patterns(total - size, size, max_parts - 1, is_present)
            )
            yield from ((size, *suffix) for suffix in suffixes)


def _fill_pattern(
    candidates: Sequence[np.ndarray],
    repeats: int,
    remaining: np.ndarray,
    layouts: Counter[Layout],
) -> None:
    """Move pieces from ``remaining`` into ``layouts`` for a pattern, as long as they fill a sequence exactly.

    The last piece is chosen to fit exactly, even if it belongs to a neighbouring class.
    """
    capacity = len(remaining) - 1
    while repeats:
        layout = _find_exact_layout(candidates[:-1], capacity, remaining)
        if layout is None:
            return
        n_sequences = min(
            repeats,
            *(int(remaining[length]) // layout.count(length) for length in layout),
        )
        np.subtract.at(remaining, list(layout), n_sequences)
        layouts[layout] += n_sequences
        repeats -= n_sequences


def _find_exact_layout(
    candidates: Sequence[np.ndarray], free_space: int, remaining: np.ndarray
) -> Layout | None:
    """Pick one length from each of ``candidates`` plus one that fills ``free_space``, preferring frequent lengths."""
    if not candidates:
        return (free_space,) if free_space > 0 and remaining[free_space] else None
    for length in sorted(
        candidates[0][remaining[candidates[0]] > 0].tolist(),
        key=lambda length: -remaining[length],
    ):
        remaining[length] -= 1
        suffix = _find_exact_layout(candidates[1:], free_space - length, remaining)
        remaining[length] += 1
        if suffix:
            return length, *suffix
    return None


def _pack_remaining(layouts: Counter[Layout], remaining: np.ndarray) -> Counter[Layout]:
    """Pack the remaining pieces using best-fit decreasing, updating sequences with the same layout in bulk."""
    capacity = len(remaining) - 1
    by_free_space: list[list[tuple[Layout, int]]] = [[] for _ in remaining]
    by_free_space[capacity].append(((), int(remaining.sum())))
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pending = int(remaining[length])
        while n_pending:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            layout, count = by_free_space[free_space].pop()
            run_size = min(free_space // length, n_pending)
            n_sequences = min(count, n_pending // run_size)
            by_free_space[free_space - run_size * length].append(
                (layout + (length,) * run_size, n_sequences)
            )
            by_free_space[free_space] += (
                [(layout, count - n_sequences)] if count > n_sequences else []
            )
            n_pending -= run_size * n_sequences
    for layout, count in (
        entry for entries in by_free_space[:capacity] for entry in entries
    ):
        layouts[layout] += count
    return layouts
