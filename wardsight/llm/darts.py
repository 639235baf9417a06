"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element's hash seeds a Poisson process of points ("darts") in the (weight, rank) quadrant. A dart hits a set if
its weight is below that element's weight in the set. Each dart is hashed to one signature coordinate, which stores
the minimum rank, so the probability that two sets agree on a coordinate equals their weighted Jaccard similarity.
Only low-rank darts are generated: for a signature of length ``k``, about ``k * log(k)`` per set rather than ``k``
per element.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from wardsight.llm.ragged import GOLDEN_GAMMA, mix64, lengths_to_offsets

_ELEMENTS_PER_BATCH = 1 << 17
# Poisson(1) inverse CDF: the number of darts in a unit-area cell, indexed by the top 16 bits of the cell's hash.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """A batch of weighted sets as parallel arrays of each element's set index, 64-bit hash and positive weight."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def take(self, selection: np.ndarray | slice) -> WeightedSets:
        return WeightedSets(*(column[selection] for column in self))


def dart_signatures(sets: WeightedSets, n_sets: int, signature_size: int) -> np.ndarray:
    """Return the minimum dart rank for each set and signature coordinate. Empty sets have infinite ranks."""
    total_weights = np.bincount(sets.owners, sets.weights, n_sets)
    min_ranks = np.full((n_sets, signature_size), np.inf)
    expected_darts = signature_size * (math.log(signature_size) + 2)
    while len(sets.owners):
        rank_limits = expected_darts / np.where(total_weights > 0, total_weights, 1)
        for start in range(0, len(sets.owners), _ELEMENTS_PER_BATCH):
            _throw_darts(
                sets.take(slice(start, start + _ELEMENTS_PER_BATCH)),
                rank_limits,
                min_ranks,
            )
        sets = sets.take(np.isinf(min_ranks).any(axis=1)[sets.owners])
        expected_darts *= 2
    return min_ranks


def _throw_darts(
    sets: WeightedSets, rank_limits: np.ndarray, min_ranks: np.ndarray
) -> None:
    """Update ``min_ranks`` in place from every region within the sets' weights and rank limits.

    Level ``i`` on either axis spans ``2**i - 1`` to ``2**(i+1) - 1``.
    """
    for weight_level in count():
        sets = active_sets = sets.take(sets.weights > 2**weight_level - 1)
        if not len(sets.owners):
            return
        for rank_level in count():
            _throw_darts_in_region(
                active_sets, rank_limits, weight_level, rank_level, min_ranks
            )
            active_sets = active_sets.take(
                (rank_limits > 2 ** (rank_level + 1) - 1)[active_sets.owners]
            )
            if not len(active_sets.owners):
                break


def _throw_darts_in_region(
    sets: WeightedSets,
    rank_limits: np.ndarray,
    weight_level: int,
    rank_level: int,
    min_ranks: np.ndarray,
) -> None:
    """Generate the darts in one region and update ``min_ranks`` in place.

    The region is a grid of unit-area cells with ``2**rank_level`` columns and ``2**weight_level`` rows.
    """
    cell_width = 2.0 ** (weight_level - rank_level)
    cell_height = 2.0 ** (rank_level - weight_level)
    x_max = np.minimum(
        (sets.weights - (2**weight_level - 1)) / cell_width, 2**rank_level
    )
    y_max = np.minimum(
        (rank_limits - (2**rank_level - 1)) / cell_height, 2**weight_level
    )[sets.owners]
    element_idx, row = _expand_counts(np.ceil(y_max).astype(np.int64))
    strip_idx, column = _expand_counts(np.ceil(x_max[element_idx]).astype(np.int64))
    strip_hashes = mix64(
        sets.elements[element_idx]
        + GOLDEN_GAMMA * (row << 12 | weight_level << 6 | rank_level).view(np.uint64)
    )
    cell_hashes = mix64(strip_hashes[strip_idx] + column.view(np.uint64))
    cell_idx, dart_idx = _expand_counts(
        _POISSON_LOOKUP[(cell_hashes >> np.uint64(48)).view(np.int64)]
    )
    dart_hashes = mix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))
    strip_idx = strip_idx[cell_idx]
    element_idx = element_idx[strip_idx]
    x = column[cell_idx] + dart_hashes.astype(np.uint16) * 2.0**-16
    y = row[strip_idx] + (dart_hashes >> np.uint64(32)).view(np.int64) * 2.0**-32
    ranks = np.where(
        (x < x_max[element_idx]) & (y < y_max[element_idx]),
        2**rank_level - 1 + cell_height * y,
        np.inf,
    )
    signature_size = min_ranks.shape[1]
    coordinates = (dart_hashes.astype(np.uint32) >> 16) * signature_size >> 16
    np.minimum.at(
        min_ranks.ravel(),
        sets.owners[element_idx] * signature_size + coordinates,
        ranks,
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and zero-based position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - lengths_to_offsets(counts)[group_idx]
