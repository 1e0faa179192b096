"""Plan which piece lengths to pack into each sequence, using only the length histogram.

Implements the non-negative least squares histogram packing of Krell et al., "Efficient sequence
packing without cross-contamination" (2021). Its cost depends on the window size, not the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

# The sizes of the pieces in one sequence, largest first.
Pattern = tuple[int, ...]

_TOLERANCE = 1e-9


def plan_sequences(
    histogram: Mapping[int, int], window: int, max_depth: int
) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every piece is assigned exactly once.

    Patterns of up to ``max_depth`` pieces that fill the window are fitted to the histogram. Their repeat
    counts are rounded and capped by the available pieces, and the remaining pieces are packed greedily.
    """
    sizes = sorted(histogram, reverse=True)
    patterns = list(enumerate_full_patterns(sizes, window, max_depth))
    size_to_row = {size: row for row, size in enumerate(sizes)}
    row_indices = np.full((max_depth, len(patterns)), len(sizes))
    for column, pattern in enumerate(patterns):
        row_indices[: len(pattern), column] = [size_to_row[size] for size in pattern]
    repeats = solve_nnls(
        row_indices, np.array([histogram[size] for size in sizes], float)
    )

    plan, remaining = Counter(), Counter(histogram)
    for column in sorted(np.flatnonzero(repeats), key=lambda column: -repeats[column]):
        required = Counter(patterns[column])
        count = min(
            round(repeats[column]),
            *(
                remaining[size] // per_sequence
                for size, per_sequence in required.items()
            ),
        )
        plan[patterns[column]] = count
        remaining.subtract(
            {size: count * per_sequence for size, per_sequence in required.items()}
        )
    return plan + pack_best_fit(+remaining, window)


def enumerate_full_patterns(
    sizes: Sequence[int], capacity: int, max_depth: int
) -> Iterator[Pattern]:
    """Yield every pattern of up to ``max_depth`` sizes that sums to ``capacity``.

    ``sizes`` must be sorted in descending order.
    """
    for index, size in enumerate(sizes):
        if size * max_depth < capacity:
            return
        if size == capacity:
            yield (size,)
        elif size < capacity:
            yield from (
                (size, *rest)
                for rest in enumerate_full_patterns(
                    sizes[index:], capacity - size, max_depth - 1
                )
            )


def solve_nnls(row_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``|A x - counts|`` using the Lawson-Hanson active set method.

    ``A`` is sparse: ``A[i, j]`` is the number of times ``i`` occurs in ``row_indices[:, j]``, which is
    padded with the sentinel ``len(counts)``. At most ``len(counts)`` entries of ``x`` are positive.
    """
    n_rows = len(counts)
    passive_set, columns, coefs = np.empty(0, int), np.empty((0, n_rows)), np.empty(0)
    for _ in range(10 * n_rows if row_indices.size else 0):
        neg_gradient = np.append(counts - coefs @ columns, 0)[row_indices].sum(axis=0)
        entering_index = neg_gradient.argmax()
        if neg_gradient[entering_index] <= _TOLERANCE * counts.sum():
            break
        passive_set, coefs = np.append(passive_set, entering_index), np.append(coefs, 0)
        columns = np.vstack(
            [
                columns,
                np.bincount(row_indices[:, entering_index], minlength=n_rows)[:n_rows],
            ]
        )
        while (
            (unconstrained := np.linalg.solve(columns @ columns.T, columns @ counts))
            < 0
        ).any():
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = coefs[negative_indices] / (
                coefs[negative_indices] - unconstrained[negative_indices]
            )
            coefs += step_sizes.min() * (unconstrained - coefs)
            leaving_index = negative_indices[step_sizes.argmin()]
            passive_set, columns, coefs = (
                np.delete(arr, leaving_index, 0)
                for arr in (passive_set, columns, coefs)
            )
        coefs = unconstrained
    return np.bincount(passive_set, coefs, minlength=row_indices.shape[1])


def pack_best_fit(histogram: Mapping[int, int], window: int) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, processing sequences with the same pattern as a batch."""
    by_capacity: list[Counter[Pattern]] = [Counter() for _ in range(window + 1)]
    by_capacity[window][()] = sum(histogram.values())
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            capacity = next(
                capacity
                for capacity in range(size, window + 1)
                if by_capacity[capacity]
            )
            pattern, n_sequences = by_capacity[capacity].popitem()
            per_sequence = min(capacity // size, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            if n_filled < n_sequences:
                by_capacity[capacity][pattern] = n_sequences - n_filled
            by_capacity[capacity - per_sequence * size][
                pattern + per_sequence * (size,)
            ] += n_filled
            remaining -= per_sequence * n_filled
    return Counter(
        {
            pattern: count
            for patterns in by_capacity[:window]
            for pattern, count in patterns.items()
        }
    )
