"""Sequence packing plans computed from a length histogram using non-negative least squares (NNLS).

Based on Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without cross-contamination", 2021. Lengths
are rounded up into a few hundred size buckets. All low-depth combinations of sizes that fill a window are enumerated,
and their repeat counts are fitted to the histogram and rounded down. The remaining pieces are packed best-fit at
their exact lengths. Runtime and plan size depend only on the window, not on the number of documents.
"""

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Placement(NamedTuple):
    """A round-robin assignment of ``pieces`` pieces of one ``length``, from ``first_rank`` on, to a sequence range.

    Within each sequence, the pieces are contiguous and start at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    sequences: int
    first_offset: int


def plan_sequences(histogram: np.ndarray, num_buckets: int) -> list[Placement]:
    """Return placements for all pieces, given the piece count for each length from 0 to the window size."""
    window = len(histogram) - 1
    size_by_length = -(-np.arange(window + 1) * num_buckets // window)
    plan = _PackingPlan(histogram)
    # Exclude the largest bucket, whose pieces each take a whole sequence in any solution.
    demand = np.bincount(size_by_length, histogram, num_buckets + 1)[:num_buckets]
    for combination, repeats in solve_repeat_counts(demand, num_buckets):
        available = np.bincount(size_by_length, plan.unplaced, num_buckets + 1).astype(
            np.int64
        )
        if repeats := min(
            int(repeats + 1e-6),
            *(int(available[size]) // count for size, count in combination.items()),
        ):
            plan.add_sequences(
                repeats,
                [
                    np.flatnonzero(size_by_length == size)[::-1]
                    for size in combination.elements()
                ],
            )
    plan.fit_rest()
    return plan.placements


def generate_size_combinations(window: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield each (a, b, c, k) with a + b + k * c = window that has at most three pieces or two distinct sizes."""
    for c in range(1, window // 2 + 1):
        yield from ((window - k * c, 0, c, k) for k in range(1, window // c + 1))
        yield from (
            (window - b - c, b, c, 1) for b in range(c + 1, (window - c) // 2 + 1)
        )


def solve_repeat_counts(demand: np.ndarray, window: int) -> list[tuple[Counter, float]]:
    """Return the (piece counts by size, repeat count) pairs that best approximate the ``demand`` for each size."""
    combinations = np.array(list(generate_size_combinations(window)), np.intp).reshape(
        -1, 4
    )
    sizes = combinations[:, :3]
    counts = np.column_stack([np.ones((len(combinations), 2), int), combinations[:, 3]])
    # Weight residuals by size, since a surplus or shortfall of long pieces costs more. Size 0 means no piece.
    weights = np.sqrt(np.arange(window) / window)
    repeats = nonnegative_least_squares(
        SparseColumns(sizes, counts * weights[sizes]), demand * weights
    )
    return [
        (
            Counter(
                int(size) for size in np.repeat(sizes[column], counts[column]) if size
            ),
            repeats[column],
        )
        for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    ]


@dataclass(frozen=True)
class SparseColumns:
    """A sparse matrix whose column ``j`` holds ``values[j]`` at row indices ``rows[j]``. Duplicates are summed."""

    rows: np.ndarray
    values: np.ndarray

    def only(self, columns: np.ndarray) -> "SparseColumns":
        return SparseColumns(self.rows[columns], self.values[columns])

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Return each column's inner product with a vector."""
        return np.einsum("jk,jk->j", self.values, vector.take(self.rows))

    def combined(self, coefficients: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the linear combination of the columns with the given coefficients."""
        return np.bincount(
            self.rows.ravel(), (self.values * coefficients[:, None]).ravel(), num_rows
        )


def nonnegative_least_squares(matrix: SparseColumns, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active-set method, which selects no more columns than there are rows."""
    solution = np.zeros(len(matrix.rows))
    active_set = _ActiveSet(matrix, target)
    for _ in range(5 * len(target)):
        dual = matrix.products(
            target
            - matrix.only(active_set.columns).combined(
                solution[active_set.columns], len(target)
            )
        )
        dual[active_set.columns] = 0
        if dual.max(initial=0) <= 1e-6 * target.max() or not active_set.add(
            dual.argmax()
        ):
            break
        while len(infeasible := np.flatnonzero((fitted := active_set.fit()) <= 0)):
            # Step towards the unconstrained fit until the first coefficient reaches zero, then remove that column.
            current = solution[active_set.columns]
            step_sizes = current[infeasible] / (
                current[infeasible] - fitted[infeasible] + np.finfo(float).tiny
            )
            solution[active_set.columns] = np.maximum(
                current + step_sizes.min() * (fitted - current), 0
            )
            solution[active_set.remove(infeasible[step_sizes.argmin()])] = 0
        solution[active_set.columns] = fitted
    return solution


class _ActiveSet:
    """The selected ``columns`` of a matrix and the inverse of their Gram matrix, maintained by rank-one updates."""

    def __init__(self, matrix: SparseColumns, target: np.ndarray):
        self.columns = np.empty(0, np.intp)
        self._matrix = matrix
        self._height = len(target)
        self._moments = matrix.products(target)
        self._inverse = np.empty((0, 0))

    def fit(self) -> np.ndarray:
        return self._inverse @ self._moments[self.columns]

    def add(self, column: int) -> bool:
        """Add a column unless it is linearly dependent on the selected ones. Return whether it was added."""
        vector = self._matrix.only([column]).combined(np.ones(1), self._height)
        inner_products = self._matrix.only(self.columns).products(vector)
        coefficients = self._inverse @ inner_products
        if (schur_complement := vector @ vector - inner_products @ coefficients) < 1e-9:
            return False
        direction = np.append(coefficients, -1)
        new_inverse = np.outer(direction, direction / schur_complement)
        new_inverse[:-1, :-1] += self._inverse
        self.columns, self._inverse = np.append(self.columns, column), new_inverse
        return True

    def remove(self, index: int) -> int:
        column = self.columns[index]
        keep_mask = np.arange(len(self.columns)) != index
        self._inverse -= np.outer(
            self._inverse[index], self._inverse[index] / self._inverse[index, index]
        )
        self.columns, self._inverse = self.columns[keep_mask], self._inverse[
            keep_mask
        ].compress(keep_mask, axis=1)
        return column


class _PackingPlan:
    """Tracks the placements made so far and the sequence ranges that still have free capacity."""

    def __init__(self, histogram: np.ndarray):
        self.placements: list[Placement] = []
        self.unplaced = histogram.copy()
        self._histogram = histogram
        self._window = len(histogram) - 1
        self._sequences = 0
        self._ranges_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._rooms: list[int] = []

    def add_sequences(self, count: int, slots: list[np.ndarray]) -> None:
        """Create ``count`` sequences with one piece per slot, using the first available of each slot's lengths."""
        while count:
            length_counts = Counter()
            for lengths in slots:
                length_counts[
                    next(
                        length
                        for length in lengths
                        if self.unplaced[length] > length_counts[length]
                    )
                ] += 1
            batch_size = min(
                count,
                *(
                    self.unplaced[length] // per_sequence
                    for length, per_sequence in length_counts.items()
                ),
            )
            first_sequence = self._start(batch_size)
            capacity = self._window
            for length, per_sequence in length_counts.items():
                capacity = self._place(
                    length, per_sequence, capacity, first_sequence, batch_size
                )
            # Rounding lengths up leaves spare capacity, which the shortest remaining pieces can use.
            self._offer(capacity, first_sequence, batch_size)
            count -= batch_size

    def fit_rest(self) -> None:
        """Pack the unplaced pieces best-fit decreasing: longest first, into the fullest sequences they fit in."""
        for length in np.flatnonzero(self.unplaced)[::-1]:
            while num_pieces := self.unplaced[length]:
                capacity, first_sequence, count = self._tightest(length, num_pieces)
                per_sequence = min(capacity // length, num_pieces)
                num_filled = min(count, num_pieces // per_sequence)
                self._offer(
                    self._place(
                        length, per_sequence, capacity, first_sequence, num_filled
                    ),
                    first_sequence,
                    num_filled,
                )
                self._offer(capacity, first_sequence + num_filled, count - num_filled)

    def _tightest(self, length: int, num_pieces: int) -> tuple[int, int, int]:
        index = bisect.bisect_left(self._rooms, length)
        if index == len(self._rooms):
            count = -(-num_pieces // (self._window // length))
            return self._window, self._start(count), count
        capacity = self._rooms[index]
        if len(self._ranges_by_room[capacity]) == 1:
            del self._rooms[index]
        return capacity, *self._ranges_by_room[capacity].pop()

    def _offer(self, capacity: int, first_sequence: int, count: int) -> None:
        if capacity and count:
            if not self._ranges_by_room[capacity]:
                bisect.insort(self._rooms, capacity)
            self._ranges_by_room[capacity].append((first_sequence, count))

    def _start(self, count: int) -> int:
        self._sequences += count
        return self._sequences - count

    def _place(
        self,
        length: int,
        per_sequence: int,
        capacity: int,
        first_sequence: int,
        count: int,
    ) -> int:
        """Place ``per_sequence`` pieces in each of ``count`` consecutive sequences; return the remaining capacity."""
        rank = self._histogram[length] - self.unplaced[length]
        offset = self._window - capacity
        self.placements.append(
            Placement(
                *map(
                    int,
                    (length, rank, count * per_sequence, first_sequence, count, offset),
                )
            )
        )
        self.unplaced[length] -= count * per_sequence
        return capacity - per_sequence * length
