"""Plan bin packing from a length histogram using linear grouping (de la Vega and Lueker, 1981).

1. Sort the large lengths, split them into groups of equal cardinality and round each group up to
   its maximum. This leaves only a few distinct sizes.
2. Solve a linear program for how often to use each *configuration* (a combination of these sizes
   that fits in one sequence), and round the solution down.
3. Replace the rounded sizes with the actual lengths, which frees some capacity.
4. Pack the remaining large lengths and then the small ones using best-fit decreasing: longest
   first, each into the fullest sequence that can hold it.

Identically packed sequences are handled as one `SequenceGroup`, so time and memory depend on the
capacity and not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# The LP solver stops once its solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4


class SequenceGroup(NamedTuple):
    """`count` identically packed sequences, with `lengths` as {length: pieces per sequence}."""

    count: int
    lengths: Counter


class SlotRange(NamedTuple):
    """Slot assignment for pieces of one length with rank in [`first_rank`, `stop_rank`)."""

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def _linear_groups(
    histogram: Mapping[int, int], group_count: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to the [length, count] entries in its group, longest first."""
    cardinality = -(-sum(histogram.values()) // group_count)
    groups, size, remaining = defaultdict(Counter), 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not remaining:
                size, remaining = length, cardinality
            assigned = min(count, remaining)
            groups[size][length] += assigned
            count = count - assigned
            remaining = remaining - assigned
    return {size: deque(map(list, members.items())) for size, members in groups.items()}


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item in np.flatnonzero(dual_prices > _TOLERANCE):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            capacities = slice(start, min(start + size, capacity + 1))
            candidate_values = (
                best_values[start - size : capacities.stop - size] + dual_prices[item]
            )
            last_added[capacities][candidate_values > best_values[capacities]] = item
            np.maximum(
                best_values[capacities], candidate_values, out=best_values[capacities]
            )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active := np.flatnonzero(last_added[capacities] >= 0)):
        items = last_added[capacities[active]]
        configurations[active, items] += 1
        capacities[active] -= sizes[items]
    return configurations


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of counts per size) and how often to use each to meet `demand`.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes).astype(float)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Equal-sized groups cause degenerate ties. Perturb the demand slightly to prevent cycling.
    solution = basis_inv @ (
        demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    is_improving = True
    while is_improving:
        is_improving = False
        candidates = _solve_pricing_problem(sizes, basis_inv.sum(axis=0), capacity)
        while (
            values := np.vecdot(candidates, basis_inv.sum(axis=0))
        ).max() > 1 + _OPTIMALITY_GAP:
            entering = candidates[values.argmax()]
            direction = np.vecdot(basis_inv, entering)
            eligible = np.flatnonzero(direction > _TOLERANCE)
            leaving = eligible[(solution[eligible] / direction[eligible]).argmin()]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            solution -= step * direction
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
            is_improving = True
    return basis.astype(int), np.linalg.solve(basis.T, demand).clip(min=0)


def _fill_configuration(
    count: int, slots: list[deque[list[int]]]
) -> Iterator[SequenceGroup]:
    """Fill `count` sequences of one configuration, consuming pieces from each slot's size group."""
    deltas = defaultdict(Counter, {count: Counter()})
    for members in slots:
        filled = 0
        while members and filled < count:
            length, available = members[0]
            assigned = min(available, count - filled)
            deltas[filled][length] += 1
            filled += assigned
            deltas[filled][length] -= 1
            members[0][1] -= assigned
            if assigned == available:
                members.popleft()
    lengths, start = Counter(), 0
    for stop, delta in sorted(deltas.items()):
        if lengths:
            yield SequenceGroup(stop - start, lengths)
        lengths, start = lengths + delta, stop


def _best_fit(
    groups: list[SequenceGroup], histogram: Mapping[int, int], capacity: int
) -> list[SequenceGroup]:
    by_free_capacity: dict[int, list[SequenceGroup]] = defaultdict(list)
    free_capacities: list[int] = []

    def add_group(count: int, lengths: Counter) -> None:
        if count:
            free_capacity = capacity - sum(length * n for length, n in lengths.items())
            if not by_free_capacity[free_capacity]:
                insort(free_capacities, free_capacity)
            by_free_capacity[free_capacity].append(SequenceGroup(count, lengths))

    for group in groups:
        add_group(*group)
    add_group(sum(histogram.values()), Counter())
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_capacity = free_capacities[bisect_left(free_capacities, length)]
            count, lengths = by_free_capacity[free_capacity].pop()
            if not by_free_capacity[free_capacity]:
                free_capacities.remove(free_capacity)
            # A sequence remains the best fit until it cannot hold another piece of this length.
            per_sequence = min(free_capacity // length, remaining)
            filled = min(count, remaining // per_sequence)
            add_group(filled, lengths + Counter({length: per_sequence}))
            add_group(count - filled, lengths)
            remaining -= filled * per_sequence
    return [
        group
        for free_capacity in free_capacities
        for group in by_free_capacity[free_capacity]
        if group.lengths
    ]


def plan_sequence_groups(
    histogram: Mapping[int, int],
    capacity: int,
    group_count: int,
    small_length_ratio: float,
) -> list[SequenceGroup]:
    """Pack a {length: count} histogram. Lengths up to `small_length_ratio * capacity` are small."""
    large_counts = {
        n: count
        for n, count in histogram.items()
        if small_length_ratio * capacity < n < capacity
    }
    remaining = Counter(
        {n: count for n, count in histogram.items() if n not in large_counts}
    )
    sequence_groups = []
    if size_groups := _linear_groups(large_counts, group_count):
        sizes = np.array(list(size_groups))
        demand = np.array(
            [sum(count for _, count in members) for members in size_groups.values()]
        )
        for configuration, multiplicity in zip(
            *solve_configurations(sizes, demand, capacity)
        ):
            slots = [size_groups[size] for size in np.repeat(sizes, configuration)]
            sequence_groups += _fill_configuration(int(multiplicity + 1e-6), slots)
        for members in size_groups.values():
            remaining.update(dict(members))
    return _best_fit(sequence_groups, remaining, capacity)


def assign_slots(groups: list[SequenceGroup]) -> Iterator[SlotRange]:
    """Assign sequence ids and yield the slot ranges for each length, by piece rank."""
    ranks, sequence_id = Counter(), 0
    for count, lengths in groups:
        offset = 0
        for length, per_sequence in sorted(lengths.items(), reverse=True):
            yield SlotRange(
                length,
                ranks[length],
                ranks[length] + count * per_sequence,
                sequence_id,
                per_sequence,
                offset,
            )
            ranks[length] += count * per_sequence
            offset += length * per_sequence
        sequence_id += count
