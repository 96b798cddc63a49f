"""Build a sequence packing plan from a histogram of piece lengths using linear grouping.

The algorithm follows Fernandez de la Vega and Lueker (1981):

1. Sort the large pieces, split them into groups of equal cardinality, and round each length up to
   its group's maximum.
2. Solve a linear program over the few remaining sizes to find the best configurations.
3. Replace the rounded lengths with actual lengths, which can only free up space.
4. Use best fit for the small pieces and the few large ones left after rounding the solution down.

Sequences with identical layouts are always handled as one ``SequenceGroup``, so plan size and
planning time depend on the capacity rather than on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from curbside.llm.packing.configurations import choose_configurations


class SequenceGroup(NamedTuple):
    """An ordered layout of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = 128,
    small_fractions: Sequence[float] = (0.2, 0.3, 0.45),
) -> list[SequenceGroup]:
    """Return sequence groups that pack exactly the pieces in ``histogram`` (length to count).

    A piece counts as small up to a given fraction of the capacity. The best threshold depends on
    how many short pieces are available to fill gaps, so this builds a plan for each value in
    ``small_fractions`` and returns the one with the fewest sequences.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    plans = (
        _build_plan(histogram, capacity, groups, frac * capacity)
        for frac in small_fractions
    )
    return min(plans, key=lambda plan: sum(group.sequences for group in plan))


def _build_plan(
    histogram: Mapping[int, int], capacity: int, groups: int, small_threshold: float
) -> list[SequenceGroup]:
    # Exclude full-length pieces: they need no rounding and would only waste groups.
    large_counts = {
        length: n
        for length, n in histogram.items()
        if small_threshold < length < capacity
    }
    plan = (
        list(_pack_large_pieces(build_linear_groups(large_counts, groups), capacity))
        if large_counts
        else []
    )
    remaining = Counter(histogram)
    for group in plan:
        for length in group.lengths:
            remaining[length] -= group.sequences
    return best_fit_decreasing(plan, +remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Map each rounded size to its actual length counts, merging groups with the same size."""
    cardinality = -(-sum(histogram.values()) // groups)
    counts_by_group = defaultdict(Counter)
    num_assigned = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            num_taken = min(count, cardinality - num_assigned % cardinality)
            counts_by_group[num_assigned // cardinality][length] += num_taken
            count = count - num_taken
            num_assigned = num_assigned + num_taken
    counts_by_size = defaultdict(Counter)
    for group in counts_by_group.values():
        counts_by_size[max(group)] += group
    return dict(sorted(counts_by_size.items()))


def _pack_large_pieces(
    groups: Mapping[int, Counter], capacity: int
) -> Iterator[SequenceGroup]:
    """Solve the LP for the rounded sizes, then assign an actual length to each slot."""
    counts = np.array([group.total() for group in groups.values()])
    configurations, solution = choose_configurations(
        np.array(list(groups)), counts, capacity
    )
    queues = [deque(sorted(group.items(), reverse=True)) for group in groups.values()]
    for configuration, fractional_count in zip(configurations, solution):
        size_indices = np.flatnonzero(configuration)
        num_sequences = min(
            int(fractional_count + 1e-6),
            int((counts[size_indices] // configuration[size_indices]).min()),
        )
        counts -= num_sequences * configuration
        slots = [
            _dequeue_pieces(queues[i], num_sequences)
            for i in np.repeat(size_indices, configuration[size_indices])
        ]
        while slots[0]:
            group_size = min(slot[0][1] for slot in slots)
            yield SequenceGroup(
                tuple(
                    _dequeue_pieces(slot, group_size)[0][0] for slot in reversed(slots)
                ),
                group_size,
            )


def _dequeue_pieces(
    queue: deque[tuple[int, int]], num_pieces: int
) -> deque[tuple[int, int]]:
    """Remove and return the first ``num_pieces`` pieces from a queue of (length, count) pairs."""
    dequeued = deque()
    while num_pieces:
        length, count = queue.popleft()
        if count > num_pieces:
            queue.appendleft((length, count - num_pieces))
        dequeued.append((length, min(count, num_pieces)))
        num_pieces -= dequeued[-1][1]
    return dequeued


def best_fit_decreasing(
    initial_plan: Sequence[SequenceGroup], histogram: Mapping[int, int], capacity: int
) -> list[SequenceGroup]:
    """Add each piece, longest first, to the fullest sequence it fits in, or to a new sequence."""
    groups_by_space: dict[int, list[SequenceGroup]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_group(lengths: tuple[int, ...], num_sequences: int) -> None:
        if num_sequences and lengths:
            free_space = capacity - sum(lengths)
            if not groups_by_space[free_space]:
                bisect.insort(free_spaces, free_space)
            groups_by_space[free_space].append(SequenceGroup(lengths, num_sequences))

    for group in initial_plan:
        add_group(*group)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            idx = bisect.bisect_left(free_spaces, length)
            if idx == len(free_spaces):
                free_space, group = capacity, SequenceGroup((), count)
            else:
                free_space, group = (
                    free_spaces[idx],
                    groups_by_space[free_spaces[idx]].pop(),
                )
                if not groups_by_space[free_space]:
                    del free_spaces[idx]
            # A sequence remains the best fit as long as another piece of this length fits in it.
            pieces_per_sequence = min(free_space // length, count)
            num_filled = min(group.sequences, count // pieces_per_sequence)
            add_group(group.lengths + (length,) * pieces_per_sequence, num_filled)
            add_group(group.lengths, group.sequences - num_filled)
            count -= pieces_per_sequence * num_filled
    return [
        group for free_space in free_spaces for group in groups_by_space[free_space]
    ]
