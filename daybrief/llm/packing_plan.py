"""Plan the bin packing of pieces into sequences, using only the histogram of their lengths.

This is the linear grouping scheme of Fernandez de la Vega and Lueker ("Bin packing can be solved
within 1 + e in linear time", 1981). Sequences with the same contents are handled as one run, so the
running time and the size of the plan depend on the capacity and not on the number of pieces.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Column generation stops once the solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 2e-4


class Placement(NamedTuple):
    """The placement of ``pieces`` pieces of one ``length``, ranked from ``first_rank`` upwards.

    They fill consecutive sequences from ``first_sequence``, ``per_sequence`` in each, starting at
    ``offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    first: int
    sequences: int
    used: int


def find_best_plan(
    histogram: np.ndarray, small_thresholds: Iterable[int], num_groups: int
) -> list[Placement]:
    """Try each of ``small_thresholds`` and return the first plan with the fewest sequences.

    A low threshold optimises more of the pieces, but spreads the groups over more lengths and so
    rounds them further up. The best trade-off depends on the histogram.
    """
    plans = (
        plan_packing(histogram, small_threshold, num_groups)
        for small_threshold in small_thresholds
    )
    return min(plans, key=sequences_used)


def sequences_used(plan: list[Placement]) -> int:
    """Return the number of sequences that a plan uses."""
    return max((p.first_sequence + p.pieces // p.per_sequence for p in plan), default=0)


def plan_packing(
    histogram: np.ndarray, small_threshold: int, num_groups: int
) -> list[Placement]:
    """Place ``histogram[n]`` pieces of each length n; the last index is the capacity.

    Pieces longer than ``small_threshold`` are split into ``num_groups`` groups of equal cardinality
    and rounded up to their group's maximum length. These few sizes are packed almost optimally, the
    actual pieces replace the rounded ones, and the rest are added by best-fit decreasing.
    """
    state = _PackingState(histogram)
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    is_large = (lengths > small_threshold) & (lengths < capacity)
    groups_by_size = linear_groups(np.where(is_large, histogram, 0), num_groups)
    sizes = np.array(list(groups_by_size), np.int64)
    demands = np.array(
        [sum(group.values()) for group in groups_by_size.values()], np.int64
    )
    for configuration, num_sequences in solve_configuration_lp(
        sizes, demands, capacity
    ):
        runs = [state.open(num_sequences)]
        for size in np.repeat(sizes, configuration).tolist():
            runs = [
                subrun
                for run in runs
                for subrun in state.substitute(run, groups_by_size[size])
            ]
        state.offer(*runs)
    for length in range(capacity, 0, -1):
        state.best_fit(length)
    return state.placements


def linear_groups(histogram: np.ndarray, num_groups: int) -> dict[int, dict[int, int]]:
    """Map each rounded size to its piece counts by original length."""
    cardinality = -(-int(histogram.sum()) // num_groups)
    groups_by_size: dict[int, dict[int, int]] = {}
    group, free_slots = {}, 0
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            if not free_slots:
                group = groups_by_size.setdefault(length, {})
                free_slots = cardinality
            assigned = min(remaining, free_slots)
            group[length] = group.get(length, 0) + assigned
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return groups_by_size


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (counts of each size in one sequence) and how many sequences use each.

    The linear programme that minimises the sequence count is solved by column generation (Gilmore
    and Gomory, 1961) and rounded down, which leaves less than one sequence per size unplaced.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    demand_fractions = demands / demands.sum()
    solution = inverse @ demand_fractions
    lower_bound = demand_fractions @ sizes / capacity
    while solution.sum() > lower_bound * (1 + OPTIMALITY_GAP):
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        candidate_values = candidates @ dual_prices
        lower_bound = max(lower_bound, solution.sum() / candidate_values.max())
        while candidate_values.max() > 1 + OPTIMALITY_GAP / 2:
            entering = candidates[candidate_values.argmax()]
            direction = inverse @ entering
            limiting = np.flatnonzero(direction > 1e-7)
            leaving = limiting[
                ((solution[limiting] + 1e-13) / direction[limiting]).argmin()
            ]
            pivot = direction[leaving]
            pivot_row = inverse[leaving] / pivot
            amount = solution[leaving] / pivot
            inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - direction * amount, 0)
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                amount,
            )
            candidate_values = candidates @ inverse.sum(axis=0)

    selected, remaining = [], demands.copy()
    for configuration, amount in zip(basis, solution * demands.sum()):
        used = np.flatnonzero(configuration)
        if num_sequences := int(
            min(amount + _TOLERANCE, *(remaining[used] // configuration[used]))
        ):
            selected.append((configuration, num_sequences))
            remaining -= configuration * num_sequences
    return selected


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        free_space = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = free_space[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + dual_prices, 0
        )
        best_value[free_space] = candidate_values.max(axis=1, initial=0)
        last_item[free_space] = np.where(
            best_value[free_space] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active]]
        configurations[active, items] += 1
        free_space[active] -= sizes[items]
    return configurations


class _PackingState:
    """Tracks the open sequences, as runs, and the pieces that have been placed in them."""

    def __init__(self, histogram: np.ndarray):
        self.placements: list[Placement] = []
        self._capacity = len(histogram) - 1
        self._total = histogram.tolist()
        self._placed = [0] * len(histogram)
        self._by_room: list[list[_SequenceRun]] = [[] for _ in histogram]
        self._has_room = bytearray(len(histogram))
        self._opened = 0

    def open(self, num_sequences: int) -> _SequenceRun:
        """Allocate a run of new, empty sequences."""
        self._opened += num_sequences
        return _SequenceRun(self._opened - num_sequences, num_sequences, 0)

    def offer(self, *runs: _SequenceRun) -> None:
        """Index ``runs`` by their free space so that ``best_fit`` can use them."""
        for run in runs:
            if run.sequences:
                self._by_room[self._capacity - run.used].append(run)
                self._has_room[self._capacity - run.used] = True

    def substitute(
        self, run: _SequenceRun, group: dict[int, int]
    ) -> Iterator[_SequenceRun]:
        """Move one piece from ``group`` into each sequence of ``run``; yield a subrun per length."""
        while run.sequences:
            length, available = next(iter(group.items()))
            assigned = min(available, run.sequences)
            group[length] -= assigned
            if not group[length]:
                del group[length]
            filled, run = self._place(run, length, assigned, 1)
            yield filled

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of ``length`` where it leaves the least free space."""
        while remaining := self._total[length] - self._placed[length]:
            free_space = self._has_room.find(True, length)
            if free_space < 0:
                free_space = self._capacity
                run = self.open(max(remaining // (free_space // length), 1))
            else:
                run = self._by_room[free_space].pop()
                self._has_room[free_space] = bool(self._by_room[free_space])
            per_sequence = min(free_space // length, remaining)
            self.offer(
                *self._place(
                    run,
                    length,
                    min(run.sequences, remaining // per_sequence),
                    per_sequence,
                )
            )

    def _place(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to the first ``num_sequences`` of ``run``; return those and the remainder."""
        num_pieces = num_sequences * per_sequence
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_pieces,
                run.first,
                per_sequence,
                run.used,
            )
        )
        self._placed[length] += num_pieces
        remainder = _SequenceRun(
            run.first + num_sequences, run.sequences - num_sequences, run.used
        )
        return (
            _SequenceRun(run.first, num_sequences, run.used + per_sequence * length),
            remainder,
        )
