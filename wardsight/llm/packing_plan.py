"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned on a histogram of lengths.

Pieces of the same length are interchangeable, as are sequences with the same contents. The plan run-length encodes
both, so its size depends on the capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wardsight.llm.ragged import lengths_to_offsets, owners

_PIVOTS_PER_GROUP = 50


class Placement(NamedTuple):
    """Assignment of same-length ``pieces``, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int
) -> list[Placement]:
    """Compute placements for all pieces, given the piece count for each length from 1 to ``capacity``.

    Large pieces (over a quarter of the capacity) are sorted into ``num_groups`` groups of equal cardinality and rounded
    up to their group's maximum length. A linear program chooses how often to use each configuration of up to three
    rounded sizes, and the actual lengths are then substituted. All other pieces are packed by best-fit decreasing.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(
        length for length in histogram if capacity < 4 * length and length < capacity
    )
    if large_lengths:
        lengths = np.array(large_lengths)
        rank_offsets = lengths_to_offsets(
            [histogram[length] for length in large_lengths]
        )
        group_bounds = np.unique(
            np.arange(num_groups + 1) * rank_offsets[-1] // num_groups
        )
        next_rank = group_bounds[:-1].copy()
        for configuration, copies in _solve_cutting_stock(
            lengths[owners(rank_offsets, group_bounds[1:] - 1)],
            np.diff(group_bounds),
            capacity,
        ):
            copy_limits = (
                (group_bounds[group + 1] - next_rank[group]) // count
                for group, count in Counter(configuration).items()
            )
            copies, slot_ranks = min(copies, *copy_limits), []
            for group in configuration:
                slot_ranks.append(next_rank[group])
                next_rank[group] += copies
            # A configuration's sequences are identical until the actual length in one of its slots changes.
            breakpoints = np.unique(
                np.clip(rank_offsets - np.array(slot_ranks)[:, None], 0, copies)
            )
            for start, end in pairwise(breakpoints.tolist()):
                plan.fill_new(
                    lengths[
                        owners(rank_offsets, np.array(slot_ranks) + start)
                    ].tolist(),
                    end - start,
                )
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length)
    return plan.placements


def _solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Solve the cutting stock LP by simplex with column generation, returning ``(configuration, count)`` pairs.

    ``sizes`` must be ascending. Counts are rounded down, leaving at most three pieces per size for the best-fit pass.
    """
    slot_sizes = np.append(0, sizes)
    first, second = np.nonzero(np.triu(slot_sizes[:, None] + slot_sizes <= capacity))
    largest_third = owners(
        slot_sizes, capacity - slot_sizes[first] - slot_sizes[second]
    )
    basis = [[group] * (capacity // size) for group, size in enumerate(sizes)]
    basis_inverse = np.diag([1 / len(configuration) for configuration in basis])
    # Perturb the demands, since equal demands make most pivots degenerate.
    solution = basis_inverse @ (
        demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    for _ in range(_PIVOTS_PER_GROUP * len(sizes)):
        dual_prices = np.append(0, basis_inverse.sum(axis=0))
        column_values = (
            dual_prices[first]
            + dual_prices[second]
            + np.maximum.accumulate(dual_prices)[largest_third]
        )
        best = column_values.argmax()
        # `solution.sum() / column_values[best]` is a lower bound on the sequences needed to pack the rounded sizes.
        if solution.sum() * (1 - 1 / column_values[best]) < 0.01:
            break
        best_slots = (
            first[best],
            second[best],
            dual_prices[: largest_third[best] + 1].argmax(),
        )
        entering = [int(slot) - 1 for slot in best_slots if slot]
        direction = basis_inverse[:, entering].sum(axis=1)
        leaving = np.divide(
            solution, direction, out=np.full(len(sizes), np.inf), where=direction > 1e-9
        ).argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution -= step * direction
        basis[leaving], basis_inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            step,
        )
    return zip(basis, np.maximum(solution + 0.01, 0).astype(np.int64).tolist())


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


class _PackingPlan:
    """Tracks the placements made so far and the open sequence runs, sorted by remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed, self._opened = Counter(), 0
        self._open: list[_SequenceRun] = []

    def fill_new(self, lengths: list[int], num_sequences: int) -> None:
        """Open ``num_sequences`` new sequences, each holding one piece per entry of ``lengths``."""
        run = self._new_run(num_sequences)
        for length in lengths:
            run = self._place(length, run, 1)
        self._keep_open(run)

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of this length in the fullest sequence that can hold it."""
        while remaining := self._histogram[length] - self._placed[length]:
            if (best_index := bisect_left(self._open, (length,))) < len(self._open):
                run = self._open.pop(best_index)
            else:
                run = self._new_run(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.room // length, remaining)
            num_used = min(run.sequences, remaining // per_sequence)
            self._keep_open(
                self._place(length, run._replace(sequences=num_used), per_sequence)
            )
            self._keep_open(
                _SequenceRun(run.room, run.first + num_used, run.sequences - num_used)
            )

    def _new_run(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _place(self, length: int, run: _SequenceRun, per_sequence: int) -> _SequenceRun:
        num_pieces = per_sequence * run.sequences
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_pieces,
                run.first,
                per_sequence,
                offset,
            )
        )
        self._placed[length] += num_pieces
        return run._replace(room=run.room - per_sequence * length)

    def _keep_open(self, run: _SequenceRun) -> None:
        if run.room and run.sequences:
            insort(self._open, run)
