"""Bin packing by linear grouping (de la Vega and Lueker, 1981), computed on a length histogram.

Chunks of equal length are interchangeable, as are sequences with the same layout, so the plan
stores only runs of them. Its size and cost depend on the capacity, not on the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-7
# Column generation stops when no packing could save more than this fraction of sequences.
OPTIMALITY_GAP = 1e-4
PIVOTS_PER_SIZE = 100


class Placement(NamedTuple):
    """Assignment of ``n_pieces`` equal-length chunks to sequences, starting at ``first_rank``.

    Consecutive sequences each hold ``per_sequence`` contiguous chunks from ``first_offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    n_sequences: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, large_fraction: float, n_groups: int
) -> list[Placement]:
    """Return placements for all chunks, given their counts by length from 1 to ``capacity``."""
    plan = _PackingPlan(capacity)
    if histogram.get(capacity):
        plan.put(plan.open(histogram[capacity]), capacity, 1)
    large = {
        n: count
        for n, count in histogram.items()
        if large_fraction * capacity < n < capacity
    }
    if groups := split_equal_groups(large, n_groups):
        sizes = np.array(list(groups))
        demand = np.array(
            [sum(count for _, count in group) for group in groups.values()]
        )
        for configuration, n_sequences in optimal_configurations(
            sizes, demand, capacity
        ):
            slots = [groups[size] for size in np.repeat(sizes, configuration)]
            plan.substitute(slots, int(n_sequences + TOLERANCE))
    # Best fit also places the few large chunks left over from rounding sequence counts down.
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.placements


def split_equal_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[list[int]]]:
    """Split the chunks, longest first, into groups of equal cardinality.

    Returns each group's [length, count] pairs keyed by its maximum length, to which they are
    all rounded up. Groups that round to the same length are merged.
    """
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, remaining = {}, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not remaining:
                group = groups.setdefault(length, deque())
                remaining = cardinality
            n_assigned = min(count, remaining)
            group.append([length, n_assigned])
            count = count - n_assigned
            remaining = remaining - n_assigned
    return groups


def optimal_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Return the (configuration, count) pairs that meet the demand with the fewest sequences.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    Every iteration meets the demand exactly, so the result is feasible even if it stops early.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    counts = inverse @ demand
    candidates = basis.astype(float)
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        if (values := candidates @ dual_prices).max() <= 1 + OPTIMALITY_GAP:
            candidates = _solve_knapsack(sizes, dual_prices, capacity)
            if (values := candidates @ dual_prices).max() <= 1 + OPTIMALITY_GAP:
                break
        entering = candidates[values.argmax()]
        direction = inverse @ entering
        ratios = np.where(
            direction > TOLERANCE, counts / np.maximum(direction, TOLERANCE), np.inf
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        counts = np.maximum(counts - direction * ratios[leaving], 0)
        basis[leaving], inverse[leaving], counts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return list(zip(basis, counts))


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value configuration containing each size (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > TOLERANCE):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            current = best[start : start + size]
            with_item = best[start - size : start - size + len(current)] + prices[item]
            last_item[start : start + size][with_item > current] = item
            np.maximum(current, with_item, out=current)
    configurations = np.eye(len(sizes))
    remaining = capacity - sizes
    while len(rows := np.flatnonzero(last_item[remaining] >= 0)):
        items = last_item[remaining[rows]]
        configurations[rows, items] += 1
        remaining[rows] -= sizes[items]
    return configurations


class _PackingPlan:
    """Tracks placements and the resulting sequence runs, sorted by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self._capacity, self._n_sequences = capacity, 0
        self._runs: list[_SequenceRun] = []

    def open(self, n_sequences: int) -> _SequenceRun:
        self._n_sequences += n_sequences
        return _SequenceRun(
            self._capacity, self._n_sequences - n_sequences, n_sequences
        )

    def put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        """Add ``per_sequence`` chunks of the given length to every sequence in a run."""
        n_chunks = run.n_sequences * per_sequence
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length, self.placed[length], n_chunks, run.first, per_sequence, offset
            )
        )
        self.placed[length] += n_chunks
        return run._replace(room=run.room - per_sequence * length)

    def substitute(self, slots: list[deque[list[int]]], n_sequences: int) -> None:
        """Open sequences for one configuration and fill each slot with chunks from its group."""
        runs = [self.open(n_sequences)] if n_sequences else []
        for group in slots:
            pending, runs = deque(runs), []
            while pending and group:
                head, tail = _split_run(pending.popleft(), group[0][1])
                runs.append(self.put(head, group[0][0], 1))
                pending.extendleft(tail)
                group[0][1] -= head.n_sequences
                if not group[0][1]:
                    group.popleft()
            runs += pending
        self._runs = sorted(self._runs + runs)

    def best_fit(self, length: int, count: int) -> None:
        """Place each of ``count`` chunks in the fullest sequence that fits it, or a new one."""
        while count:
            if (index := bisect_left(self._runs, (length,))) < len(self._runs):
                run = self._runs.pop(index)
            else:
                run = self.open(-(-count // (self._capacity // length)))
            per_sequence = min(run.room // length, count)
            head, tail = _split_run(run, count // per_sequence)
            count -= head.n_sequences * per_sequence
            for part in (self.put(head, length, per_sequence), *tail):
                insort(self._runs, part)


def _split_run(
    run: _SequenceRun, limit: int
) -> tuple[_SequenceRun, list[_SequenceRun]]:
    """Split a run into a head of at most ``limit`` sequences and the remainder, if any."""
    if run.n_sequences <= limit:
        return run, []
    remainder = _SequenceRun(run.room, run.first + limit, run.n_sequences - limit)
    return run._replace(n_sequences=limit), [remainder]
