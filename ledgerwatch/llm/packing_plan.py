"""Bin-packing planner that applies linear grouping to a histogram of chunk lengths.

Large chunks are sorted into groups of equal cardinality and rounded up to their group's maximum length, leaving few
distinct sizes. A linear program determines how often to use each configuration of those sizes. Actual lengths are
then substituted for the rounded ones, and the remaining chunks are packed with best-fit decreasing.

Sequences with identical layouts are handled as one range, so neither runtime nor plan size grows with the corpus.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 20
_TOLERANCE = 1e-9


class Placement(NamedTuple):
    """Assigns ``n_pieces`` chunks of one length, from ``first_rank`` on, to a sequence range, ``per_sequence`` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    counts: Mapping[int, int], capacity: int, large_fraction: float, n_groups: int
) -> list[Placement]:
    """Place ``counts[length]`` chunks of each length. Chunks above ``large_fraction`` of the capacity are large."""
    plan = _PackingPlan(counts, capacity)
    large_counts = {
        length: n
        for length, n in counts.items()
        if large_fraction * capacity < length < capacity
    }
    sizes, demands = _build_linear_groups(large_counts, n_groups)
    pending_lengths = sorted(large_counts)
    median_small = _median_length(
        {
            length: n
            for length, n in counts.items()
            if length <= large_fraction * capacity
        }
    )
    for configuration, n_sequences in _generate_configurations(
        sizes, demands, capacity
    ):
        slots = np.repeat(sizes, configuration).tolist()
        slack = capacity - sum(slots)
        plan.substitute(
            slots,
            n_sequences,
            pending_lengths,
            keep_free=slack if slack >= median_small else 0,
        )
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._counts = counts
        self._n_left = dict(counts)
        self._capacity = capacity
        self._n_sequences = 0
        self._by_room: list[_SequenceRange] = []

    def substitute(
        self,
        slots: Sequence[int],
        n_sequences: int,
        pending_lengths: list[int],
        keep_free: int,
    ) -> None:
        """Allocate sequences with slots of rounded sizes and fill them from ``pending_lengths`` (sorted ascending).

        Each slot takes the longest chunk that leaves capacity for later slots, plus ``keep_free`` for small chunks.
        This consolidates the rounding slack into a few gaps that best fit can use, instead of fragmenting it.
        """
        ranges = [self._open(n_sequences)]
        reserved = sum(slots) + keep_free
        for size in slots:
            pending_ranges = ranges
            ranges = []
            reserved = reserved - size
            for seq_range in pending_ranges:
                while seq_range.count and (
                    n_fitting := bisect_right(
                        pending_lengths, seq_range.room - reserved
                    )
                ):
                    length = pending_lengths[n_fitting - 1]
                    filled, seq_range = self._place(
                        length, seq_range, min(seq_range.count, self._n_left[length]), 1
                    )
                    if not self._n_left[length]:
                        del pending_lengths[n_fitting - 1]
                    ranges.append(filled)
                ranges.append(seq_range)
        self._keep(*ranges)

    def best_fit(self, length: int) -> None:
        """Place each remaining chunk of this length in the fullest sequence it fits, or in a new sequence."""
        while n_chunks := self._n_left[length]:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                seq_range = self._by_room.pop(best_index)
            else:
                seq_range = self._open(max(n_chunks // (self._capacity // length), 1))
            per_sequence = min(seq_range.room // length, n_chunks)
            filled, rest = self._place(
                length,
                seq_range,
                min(seq_range.count, n_chunks // per_sequence),
                per_sequence,
            )
            self._keep(filled, rest)

    def _open(self, count: int) -> _SequenceRange:
        self._n_sequences += count
        return _SequenceRange(self._capacity, self._n_sequences - count, count)

    def _place(
        self, length: int, seq_range: _SequenceRange, count: int, per_sequence: int
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Add chunks to the first ``count`` sequences of a range and return the updated and remaining subranges."""
        n_chunks = count * per_sequence
        offset = self._capacity - seq_range.room
        first_rank = self._counts[length] - self._n_left[length]
        self.placements.append(
            Placement(
                length, first_rank, n_chunks, seq_range.first, per_sequence, offset
            )
        )
        self._n_left[length] -= n_chunks
        filled = _SequenceRange(
            seq_range.room - per_sequence * length, seq_range.first, count
        )
        return filled, _SequenceRange(
            seq_range.room, seq_range.first + count, seq_range.count - count
        )

    def _keep(self, *ranges: _SequenceRange) -> None:
        for seq_range in ranges:
            if seq_range.room and seq_range.count:
                insort(self._by_room, seq_range)


def _median_length(counts: Mapping[int, int]) -> int:
    """Return the median chunk length, or 0 if there are no chunks."""
    lengths = sorted(counts)
    cumulative_counts = list(accumulate(counts[length] for length in lengths))
    return (
        lengths[bisect_left(cumulative_counts, cumulative_counts[-1] / 2)]
        if lengths
        else 0
    )


def _build_linear_groups(
    counts: Mapping[int, int], n_groups: int
) -> tuple[list[int], list[int]]:
    """Split the chunks, longest first, into groups of equal cardinality. The last group may be smaller.

    Returns each group's maximum length and chunk count.
    """
    cardinality = -(-sum(counts.values()) // n_groups)
    sizes, demands, free_slots = [], [], 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                sizes.append(length)
                demands.append(0)
                free_slots = cardinality
            n_assigned = min(remaining, free_slots)
            demands[-1] += n_assigned
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return sizes, demands


def _generate_configurations(
    sizes: Sequence[int], demands: Sequence[int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each configuration (chunk count per size) and its number of sequences, using column generation.

    The basis starts with one size per configuration and stays feasible at every pivot. Sequence counts are rounded
    down, which leaves fewer than ``len(sizes)`` sequences' worth of chunks for best fit.
    """
    basis = np.diag([capacity // size for size in sizes])
    inverse = np.diag([1 / (capacity // size) for size in sizes])
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        usage = inverse @ demands
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(usage[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering
    for configuration, usage in zip(basis.T.tolist(), inverse @ demands, strict=True):
        if usage + _TOLERANCE >= 1:
            yield configuration, int(usage + _TOLERANCE)


def _solve_knapsack(
    sizes: Sequence[int], values: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem. ``sizes`` must be in descending order."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in reversed(range(len(sizes))):
        size, value = sizes[index], values[index]
        if value <= best_value[size] + _TOLERANCE:
            continue
        for start in range(size, capacity + 1, size):
            current = best_value[start : start + size]
            candidate = best_value[start - size : start - size + len(current)] + value
            last_item[start : start + size][candidate > current] = index
            np.maximum(current, candidate, out=current)
    configuration = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while last_item[remaining] >= 0:
        configuration[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return configuration
