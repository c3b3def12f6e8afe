"""Plan bin packing from a length histogram using linear grouping (de la Vega and Lueker, 1981).

Sequences (bins) assigned the same piece lengths are processed as a group, so planning time and
plan size depend on the capacity rather than the number of pieces.
"""

import bisect
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 50


class PlacementRun(NamedTuple):
    """An assignment of equal-length pieces, starting at ``first_rank``, to consecutive sequences.

    Each of the ``sequences`` sequences holds ``copies`` contiguous pieces from ``first_offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    copies: int
    first_offset: int


class _BinGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``room``)."""

    room: int
    first_sequence: int
    sequences: int


class _PackingState:
    """Tracks planned runs, unplaced pieces by length (``waiting``) and open bins (``shelves``)."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = counts
        self.waiting = np.zeros(capacity + 1, np.int64)
        self.waiting[list(counts)] = list(counts.values())
        self.runs: list[PlacementRun] = []
        self.shelves: list[_BinGroup] = []
        self.opened = 0

    def open(self, num_sequences: int) -> _BinGroup:
        self.opened += num_sequences
        return _BinGroup(self.capacity, self.opened - num_sequences, num_sequences)

    def put(self, bin_group: _BinGroup, length: int, copies: int) -> _BinGroup:
        first_rank = self.counts[length] - int(self.waiting[length])
        self.runs.append(
            PlacementRun(
                length,
                first_rank,
                *bin_group[1:],
                copies,
                self.capacity - bin_group.room,
            )
        )
        self.waiting[length] -= bin_group.sequences * copies
        return bin_group._replace(room=bin_group.room - length * copies)

    def keep(self, bin_group: _BinGroup) -> None:
        if bin_group.room and bin_group.sequences:
            bisect.insort(self.shelves, bin_group)


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = 64,
    large_share: float = 0.25,
) -> list[PlacementRun]:
    """Pack ``counts[length]`` pieces of each length into sequences of size ``capacity``.

    Lengths above ``large_share`` of the capacity are rounded up within ``groups`` groups of equal
    cardinality. A linear program chooses how often to use each configuration of the rounded sizes,
    and actual pieces then fill those slots. All remaining pieces are placed by best-fit decreasing.
    """
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    state = _PackingState(counts, capacity)
    min_large_length = int(large_share * capacity) + 1
    _place_best_fit(state, capacity)
    sizes, demands = linear_grouping(state.waiting, min_large_length, groups)
    for configuration, num_sequences in solve_cutting_stock(sizes, demands, capacity):
        _apply_configuration(state, configuration, num_sequences, min_large_length)
    for length in np.flatnonzero(state.waiting)[::-1].tolist():
        _place_best_fit(state, length)
    return state.runs


def linear_grouping(
    histogram: np.ndarray, min_length: int, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted lengths >= ``min_length`` into equal groups; return their maxima and counts."""
    cumulative_counts = np.cumsum(histogram[min_length:])
    total = int(histogram[min_length:].sum())
    boundaries = np.array([total * group // groups for group in range(groups + 1)])
    demands = np.zeros(len(histogram) + 1, np.int64)
    np.add.at(
        demands,
        min_length + np.searchsorted(cumulative_counts, boundaries[1:]),
        np.diff(boundaries),
    )
    return np.flatnonzero(demands), demands[demands > 0]


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Return configurations of ``sizes`` and the usage counts that minimise the sequence count.

    Solves the Gilmore-Gomory cutting-stock LP by column generation: each pivot adds the
    configuration with the highest value at the current dual prices. Counts are rounded down, which
    leaves less than one sequence per size for the subsequent best-fit pass.
    """
    basis = np.diag(capacity // sizes)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        basis_inverse = np.linalg.inv(basis)
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-6:
            break
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin((basis_inverse @ demands)[candidates] / direction[candidates])
        ]
        basis[:, leaving] = entering
    usage_counts = np.floor(np.linalg.solve(basis, demands) * (1 + _TOLERANCE)).astype(
        np.int64
    )
    solution = [
        (np.repeat(sizes, column)[::-1].tolist(), n)
        for column, n in zip(basis.T, usage_counts)
    ]
    return (
        (configuration, int(n))
        for configuration, n in sorted(solution, reverse=True)
        if n > 0
    )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem for one sequence and return the count of each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(residuals >= 0, best_value[residuals] + prices, 0)
        best_value[capacities] = candidate_values.max(axis=1).clip(0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    item_counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        item_counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return item_counts


def _apply_configuration(
    state: _PackingState, configuration: list[int], num_sequences: int, min_length: int
) -> None:
    """Fill each slot of a configuration with the longest unplaced piece that fits.

    Unused space in a slot carries over to the next, so rounding up wastes almost no capacity.
    Placing a longer piece early is safe, as it only leaves a shorter one for a later slot.
    """
    while num_sequences:
        selected_counts = np.zeros_like(state.waiting)
        free_space = state.capacity - sum(configuration)
        for size in configuration:
            free_space += size
            candidates = np.flatnonzero(
                (state.waiting > selected_counts)[min_length : free_space + 1]
            )
            if len(candidates):
                selected_counts[min_length + candidates[-1]] += 1
                free_space -= min_length + candidates[-1]
        lengths = np.flatnonzero(selected_counts)[::-1]
        if not len(lengths):
            return
        bin_group = state.open(
            min(
                num_sequences,
                int((state.waiting[lengths] // selected_counts[lengths]).min()),
            )
        )
        for length in lengths.tolist():
            bin_group = state.put(bin_group, length, int(selected_counts[length]))
        state.keep(bin_group)
        num_sequences -= bin_group.sequences


def _place_best_fit(state: _PackingState, length: int) -> None:
    """Assign each unplaced piece of ``length`` to the sequence with the tightest fit."""
    while num_unplaced := int(state.waiting[length]):
        index = bisect.bisect_left(state.shelves, (length,))
        if index < len(state.shelves):
            free_space, first_sequence, num_sequences = state.shelves.pop(index)
        else:
            free_space, first_sequence, num_sequences = state.open(
                -(-num_unplaced // (state.capacity // length))
            )
        copies = min(free_space // length, num_unplaced)
        num_filled = min(num_sequences, num_unplaced // copies)
        state.keep(
            state.put(_BinGroup(free_space, first_sequence, num_filled), length, copies)
        )
        state.keep(
            _BinGroup(
                free_space, first_sequence + num_filled, num_sequences - num_filled
            )
        )
