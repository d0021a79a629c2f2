"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The cost depends only on the sequence capacity, not on the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import product

import numpy as np

# The chunk lengths in one sequence, and the number of sequences with that layout.
Layout = tuple[tuple[int, ...], int]

_TOLERANCE = 1e-9


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, depth: int, length_classes: int
) -> list[Layout]:
    """Return layouts that contain exactly the chunks in ``histogram``.

    Lengths are rounded into ``length_classes`` bins. A pattern is a combination of up to ``depth`` binned
    lengths that fills a sequence. Repeat counts are fitted to the histogram and rounded, and each pattern is
    allocated chunks whose exact lengths fill it. Leftover chunks are packed by best-fit decreasing.
    """
    n_bins = min(length_classes, capacity)
    remaining = Counter(histogram)
    lengths_by_bin = defaultdict(list)
    for length in sorted(remaining, reverse=True):
        lengths_by_bin[max(1, round(length * n_bins / capacity))].append(length)
    demand = np.array(
        [
            sum(remaining[length] for length in lengths_by_bin[bin_idx])
            for bin_idx in range(n_bins + 1)
        ],
        float,
    )
    patterns = np.array(
        [
            (*parts, *[0] * (depth - len(parts)))
            for parts in _integer_partitions(n_bins, depth, n_bins)
        ]
    )
    repeats = fit_repeat_counts(patterns, demand)

    layouts = []
    for pattern_idx in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        candidates = product(
            *(lengths_by_bin[bin_idx] for bin_idx in patterns[pattern_idx] if bin_idx)
        )
        layouts += _allocate_sequences(
            [lengths for lengths in candidates if sum(lengths) == capacity],
            round(repeats[pattern_idx]),
            remaining,
        )
    return _best_fit_decreasing(layouts, remaining, capacity)


def fit_repeat_counts(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to ``demand`` using Lawson-Hanson non-negative least squares.

    Each row of ``patterns`` holds indices into ``demand``, with 0 as padding. The inverse Gram matrix is
    updated as patterns enter and leave the passive set, so the full matrix is never built.
    """
    scale = max(demand.max(), 1)
    target = demand / scale
    slots = np.ascontiguousarray(patterns.T)
    passive = np.zeros(0, int)
    coeffs = np.zeros(0)
    gram_inv = np.zeros((0, 0))

    def count_chunks(pattern_indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        chunk_counts = np.bincount(
            patterns[pattern_indices].ravel(),
            np.repeat(repeats, len(slots)),
            len(target),
        )
        chunk_counts[0] = 0
        return chunk_counts

    for _ in range(10 * len(target)):
        gradient = (target - count_chunks(passive, coeffs))[slots].sum(axis=0)
        gradient[passive] = 0
        entering = gradient.argmax()
        column = count_chunks(np.array([entering]), np.ones(1))
        cross_terms = column[patterns[passive]].sum(axis=1)
        direction = np.append(gram_inv @ cross_terms, -1)
        schur_complement = column @ column - cross_terms @ direction[:-1]
        if gradient[entering] <= _TOLERANCE or schur_complement <= _TOLERANCE:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        passive = np.append(passive, entering)
        coeffs = np.append(coeffs, 0)
        while (optimum := gram_inv @ target[patterns[passive]].sum(axis=1)).min() < 0:
            # Step towards the unconstrained optimum until a coefficient reaches zero, then drop that pattern.
            step_sizes = np.divide(
                coeffs,
                coeffs - optimum,
                out=np.full(len(passive), np.inf),
                where=optimum < 0,
            )
            leaving = step_sizes.argmin()
            coeffs = np.delete(
                np.maximum(coeffs + step_sizes[leaving] * (optimum - coeffs), 0),
                leaving,
            )
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            passive = np.delete(passive, leaving)
            gram_inv = np.delete(np.delete(gram_inv, leaving, 0), leaving, 1)
        coeffs = optimum
    return np.bincount(passive, coeffs * scale, len(patterns))


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    if total == 0:
        yield ()
    elif max_parts:
        for first in range(min(total, max_value), (total - 1) // max_parts, -1):
            for rest in _integer_partitions(total - first, max_parts - 1, first):
                yield first, *rest


def _allocate_sequences(
    candidates: list[tuple[int, ...]], repeats: int, remaining: Counter
) -> Iterator[Layout]:
    """Allocate up to ``repeats`` sequences, consuming ``remaining``. Candidates that can fill the most go first."""

    def count_available(lengths: tuple[int, ...]) -> int:
        return min(remaining[length] // lengths.count(length) for length in lengths)

    for lengths in sorted(candidates, key=count_available, reverse=True):
        if count := min(repeats, count_available(lengths)):
            for length in lengths:
                remaining[length] -= count
            repeats -= count
            yield lengths, count


def _best_fit_decreasing(
    layouts: list[Layout], remaining: Counter, capacity: int
) -> list[Layout]:
    """Pack the remaining chunks by best-fit decreasing, handling equal lengths and identical sequences in bulk."""
    by_free_space: list[list[Layout]] = [[] for _ in range(capacity + 1)]
    for lengths, count in [*layouts, ((), remaining.total())]:
        by_free_space[capacity - sum(lengths)].append((lengths, count))
    for length, n_remaining in sorted(remaining.items(), reverse=True):
        while n_remaining:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            lengths, count = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(count, n_remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                (lengths + (length,) * per_sequence, n_filled)
            )
            if n_filled < count:
                by_free_space[free_space].append((lengths, count - n_filled))
            n_remaining -= per_sequence * n_filled
    return [layout for bucket in by_free_space[:capacity] for layout in bucket]
