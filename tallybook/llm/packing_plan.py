"""Plan which chunk sizes to pack into the same sequence, using only their histogram.

Implements non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Sizes are measured in bins, and a sequence's capacity is ``len(histogram) - 1`` bins.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The number of chunks of each size in a sequence, and the number of sequences packed that way.
PackingStrategy = tuple[Counter[int], int]


def plan_packing(histogram: np.ndarray, depth: int = 3) -> list[PackingStrategy]:
    """Return strategies that together use exactly ``histogram[size]`` chunks of each size. Entry 0 must be 0."""
    remaining = histogram.astype(np.int64)
    combinations = enumerate_exact_combinations(
        np.flatnonzero(remaining)[::-1].tolist(), len(remaining) - 1, depth
    )
    repeat_counts = np.rint(solve_repeat_counts(combinations, remaining)).astype(
        np.int64
    )
    strategies = []
    for index in np.argsort(-repeat_counts, kind="stable")[
        : np.count_nonzero(repeat_counts)
    ]:
        size_counts = Counter(size for size in combinations[index].tolist() if size)
        strategies.append(
            _allocate_sequences(remaining, size_counts, int(repeat_counts[index]))
        )
    while remaining.any():
        strategies.append(
            _allocate_sequences(
                remaining, _fill_greedily(remaining), int(remaining.max())
            )
        )
    return [
        (size_counts, num_sequences)
        for size_counts, num_sequences in strategies
        if num_sequences
    ]


def enumerate_exact_combinations(
    sizes: list[int], capacity: int, depth: int
) -> np.ndarray:
    """Return all zero-padded combinations of up to ``depth`` sizes that sum to exactly ``capacity``.

    ``sizes`` must be in descending order. A size may be used more than once.
    """
    available_sizes = set(sizes)

    def generate_combinations(
        free_capacity: int, max_size: int, free_slots: int
    ) -> Iterator[tuple[int, ...]]:
        if free_capacity <= max_size and free_capacity in available_sizes:
            yield (free_capacity, *[0] * (free_slots - 1))
        if free_slots > 1:
            for size in sizes:
                if size <= max_size and size < free_capacity <= size * free_slots:
                    yield from (
                        (size, *rest)
                        for rest in generate_combinations(
                            free_capacity - size, size, free_slots - 1
                        )
                    )

    return np.array(
        list(generate_combinations(capacity, capacity, depth)), np.int64
    ).reshape(-1, depth)


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat count of each combination that best fits the histogram.

    Uses the Lawson-Hanson active-set method. The solution uses no more combinations than there are sizes, so rounding
    error is small. Residuals are weighted more heavily for large chunks, which are harder to pack afterwards.
    """
    weights = np.sqrt(np.arange(len(histogram)) / len(histogram))
    target = weights * histogram
    solver = _IncrementalLeastSquares(target)
    selected = np.zeros(0, np.int64)
    coefficients = np.zeros(0)
    for _ in range(4 * len(histogram) if len(combinations) else 0):
        gains = (weights * (target - coefficients @ solver.columns))[combinations].sum(
            axis=1
        )
        gains[selected] = 0
        best_index = int(gains.argmax())
        if gains[best_index] < 0.01 or not solver.add(
            weights * np.bincount(combinations[best_index], minlength=len(histogram))
        ):
            break
        selected = np.append(selected, best_index)
        coefficients = np.append(coefficients, 0)
        while (unconstrained := solver.solve()).min(initial=0) < 0:
            # Step towards the unconstrained solution until a coefficient reaches 0, then drop that combination.
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = coefficients[negative_indices] / (
                coefficients[negative_indices] - unconstrained[negative_indices]
            )
            drop_index = negative_indices[step_sizes.argmin()]
            coefficients = np.delete(
                coefficients + step_sizes.min() * (unconstrained - coefficients),
                drop_index,
            )
            selected = np.delete(selected, drop_index)
            solver.remove(drop_index)
        coefficients = unconstrained
    repeat_counts = np.zeros(len(combinations))
    repeat_counts[selected] = coefficients
    return repeat_counts


class _IncrementalLeastSquares:
    """Least-squares solver that updates the inverse Gram matrix as columns are added and removed."""

    def __init__(self, target: np.ndarray):
        self._wanted = target
        self._inverse = np.zeros((0, 0))
        self.columns = np.zeros((0, len(target)))

    def solve(self) -> np.ndarray:
        return self._inverse @ (self.columns @ self._wanted)

    def add(self, column: np.ndarray) -> bool:
        """Add ``column`` unless it is linearly dependent on the existing columns. Return whether it was added."""
        dot_products = self.columns @ column
        projection = self._inverse @ dot_products
        schur_complement = column @ column - dot_products @ projection
        if schur_complement < 1e-9:
            return False
        direction = np.append(projection, -1)
        self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        self.columns = np.vstack([self.columns, column])
        return True

    def remove(self, index: int) -> None:
        pivot = self._inverse[index]
        reduced = self._inverse - np.outer(pivot, pivot / pivot[index])
        self._inverse = np.delete(np.delete(reduced, index, 0), index, 1)
        self.columns = np.delete(self.columns, index, 0)


def _fill_greedily(remaining: np.ndarray) -> Counter[int]:
    """Fill one sequence by repeatedly adding the largest remaining chunk that fits."""
    size_counts: Counter[int] = Counter()
    free_capacity = len(remaining) - 1
    for size in np.flatnonzero(remaining)[::-1].tolist():
        if size <= free_capacity:
            size_counts[size] = min(int(remaining[size]), free_capacity // size)
            free_capacity -= size * size_counts[size]
    return size_counts


def _allocate_sequences(
    remaining: np.ndarray, size_counts: Counter[int], max_sequences: int
) -> PackingStrategy:
    """Allocate as many sequences as ``remaining`` allows, up to ``max_sequences``, and decrement it in place."""
    num_sequences = min(
        max_sequences,
        *(
            int(remaining[size]) // per_sequence
            for size, per_sequence in size_counts.items()
        ),
    )
    for size, per_sequence in size_counts.items():
        remaining[size] -= num_sequences * per_sequence
    return size_counts, num_sequences
