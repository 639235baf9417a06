"""Bit-packed bin indices for a block of rows, kept compact because boosting scans them at every tree level."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

# Column 2k marks the bytes whose bit k is unset, and column 2k + 1 those in which it is set.
_BIT_STATES = (
    (np.arange(256)[:, None] >> np.arange(16) // 2) & 1 == np.arange(16) % 2
).astype(float)


class Bins(NamedTuple):
    """Packed bin indices.

    ``own`` has shape (bytes, rows). ``shared`` is run-length encoded over consecutive rows and has shape
    (bytes, runs). ``run`` maps each row to its run index.
    """

    own: np.ndarray
    shared: np.ndarray
    run: np.ndarray

    @classmethod
    def join(cls, parts: Sequence[Bins]) -> Bins:
        """Concatenate the rows of ``parts`` in order."""
        own, shared, runs = zip(*parts)
        run_offsets = np.cumsum([0, *(part.shape[1] for part in shared)])
        run = np.hstack([run + offset for run, offset in zip(runs, run_offsets)])
        return cls(
            np.hstack(own), np.hstack(shared), run.astype(np.min_scalar_type(run[-1]))
        )


class BinLayout:
    """Byte layout for features with ``widths`` bins each: one byte per feature, or one bit if it has at most two bins.

    Features marked in ``is_shared`` are run-length encoded: they are stored and aggregated once per run of
    consecutive rows with equal values in all of them.
    """

    def __init__(self, widths: np.ndarray, is_shared: np.ndarray):
        self.widths = widths
        self._is_flag = widths <= 2
        self._is_shared = is_shared
        own, shared = (
            [
                *batched(np.flatnonzero(mask & ~self._is_flag), 1),
                *batched(np.flatnonzero(mask & self._is_flag), 8),
            ]
            for mask in (~is_shared, is_shared)
        )
        self._byte, self._bit = np.zeros((2, len(widths)), dtype=int)
        for byte, features in (*enumerate(own), *enumerate(shared)):
            self._byte[list(features)], self._bit[list(features)] = byte, range(
                len(features)
            )
        self._own_bytes = len(own)
        self._shared_bytes = len(shared)

    def pack(self, edges: Sequence[np.ndarray], values: np.ndarray) -> Bins:
        """Bin and pack a matrix of shape (rows, features)."""
        is_run_start = np.append(
            True, ((values[1:] != values[:-1]) & self._is_shared).any(axis=1)
        )
        run = is_run_start.cumsum() - 1
        run_values = values[is_run_start]
        own = np.zeros((self._own_bytes, len(values)), dtype=np.uint8)
        shared = np.zeros((self._shared_bytes, len(run_values)), dtype=np.uint8)
        for feature, (cuts, byte, bit) in enumerate(zip(edges, self._byte, self._bit)):
            packed, source = (
                (shared, run_values) if self._is_shared[feature] else (own, values)
            )
            packed[byte] |= (np.searchsorted(cuts, source[:, feature]) << bit).astype(
                np.uint8
            )
        return Bins(own, shared, run.astype(np.min_scalar_type(run[-1])))

    def exceeds(self, bins: Bins, feature: int, threshold: int) -> np.ndarray:
        """Return a mask of the rows whose bin index for ``feature`` is greater than ``threshold``."""
        is_shared = self._is_shared[feature]
        bit = int(self._bit[feature])
        column = (bins.shared if is_shared else bins.own)[self._byte[feature]]
        is_above = (column & (1 << bit) if self._is_flag[feature] else column) > (
            int(threshold) << bit
        )
        return is_above.take(bins.run) if is_shared else is_above

    def histogram(
        self,
        bins: Bins,
        rows: np.ndarray,
        group_sizes: Sequence[int],
        weights: np.ndarray,
    ) -> np.ndarray:
        """Sum integer-valued complex ``weights`` by group and bin. ``group_sizes`` splits ``rows`` into groups in order.

        Returns an array of shape (3, groups, bins). The first axis is (real part, imaginary part, row count), and
        each feature's bins are contiguous.
        """
        slot_offsets = np.repeat(np.arange(len(group_sizes)) * 256, group_sizes)
        sums = np.empty(
            (3, len(group_sizes), self._own_bytes + self._shared_bytes, 256)
        )
        _sum_by_byte(
            sums[:, :, : self._own_bytes], bins.own, rows, slot_offsets, weights
        )
        if self._shared_bytes:
            run = bins.run.take(rows)
            starts = np.flatnonzero(
                np.diff(run, prepend=-1) | np.diff(slot_offsets, prepend=-1)
            )
            run_sums = np.add.reduceat(weights, starts)
            counts = np.diff(starts, append=len(rows)).astype(float)
            _sum_by_byte(
                sums[:, :, self._own_bytes :],
                bins.shared,
                run[starts],
                slot_offsets[starts],
                run_sums,
                counts,
            )

        byte = self._byte + self._own_bytes * self._is_shared
        flag_bytes = np.unique(byte[self._is_flag])
        sums[:, :, flag_bytes, :16] = sums[:, :, flag_bytes] @ _BIT_STATES
        feature_offsets = (
            256 * byte + 2 * self._bit - (self.widths.cumsum() - self.widths)
        )
        slots = np.arange(self.widths.sum()) + np.repeat(feature_offsets, self.widths)
        return (
            sums.reshape(3, len(group_sizes), -1).take(slots, axis=2).astype(np.int64)
        )


def _sum_by_byte(
    sums: np.ndarray,
    packed: np.ndarray,
    indices: np.ndarray,
    slot_offsets: np.ndarray,
    weights: np.ndarray,
    counts: np.ndarray | None = None,
) -> None:
    """Fill ``sums``, of shape (3, groups, bytes, 256), with the real sum, imaginary sum and row count per byte value."""
    indices = indices.astype(np.intp, copy=False)
    for byte, column in enumerate(packed):
        slots = slot_offsets + column.take(indices)
        complex_sums = np.zeros((sums.shape[1], 256), dtype=complex)
        np.add.at(complex_sums.ravel(), slots, weights)
        sums[0, :, byte], sums[1, :, byte] = complex_sums.real, complex_sums.imag
        sums[2, :, byte] = np.bincount(slots, counts, complex_sums.size).reshape(
            complex_sums.shape
        )
