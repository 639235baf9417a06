"""Vectorised NumPy operations on the byte strings and words of an Arrow batch, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardsight.llm.ragged import GOLDEN_GAMMA, chunks, mix64, lengths_to_offsets, ranges

SPACE = 0x20
WHITESPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

ROW_BYTES = 256
"""Per-row overhead added when sizing a slice. This limits the row count of a slice of empty texts."""

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_STRING_BYTES = 32


class Strings(NamedTuple):
    """Byte strings stored as one contiguous buffer plus offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> Strings:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Strings:
        """Return a copy with these spans of ``data`` removed. Spans must be sorted, disjoint and within one string."""
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_bytes = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Strings(self.data[keep_mask], self.offsets - removed_bytes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string. Hashing of short strings is vectorised, eight bytes at a time."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        lanes = sliding_uint64(self.data)
        hashes = mix64(
            lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_STRING_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    lanes[starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : self.offsets[index + 1]]
            )
        return hashes


class Words(NamedTuple):
    """The words of a batch of texts, each followed by one space so that equal word sequences have identical bytes."""

    words: Strings
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, separators: bytes, lower_case: bool
    ) -> Words:
        """Split on the ASCII ``separators``, which must include the space, and optionally lowercase A to Z."""
        table = bytes.maketrans(separators, b" " * len(separators))
        terminated = Strings.from_arrow(
            pc.binary_join_element_wise(Strings.from_arrow(texts).to_arrow(), b"", b" ")
        )
        data = np.frombuffer(
            terminated.data.tobytes().translate(table.lower() if lower_case else table),
            np.uint8,
        )
        is_extra_space = data == SPACE
        is_extra_space[1:] &= data[:-1] == SPACE
        data = data[~is_extra_space]
        offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        text_offsets = terminated.offsets - np.searchsorted(
            np.flatnonzero(is_extra_space), terminated.offsets
        )
        return cls(Strings(data, offsets), np.searchsorted(offsets, text_offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise into one array of order-sensitive hashes."""
    combined = np.zeros(1, np.uint64)
    for hashes in hash_arrays:
        combined = combined * GOLDEN_GAMMA + hashes
    return mix64(combined)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Strings:
    """Copy the given byte ranges, which may overlap, into a new ``Strings``."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    parts = [
        data[ranges(starts[chunk], lengths[chunk])]
        for chunk in chunks(offsets, 1 << 16)
    ]
    return Strings(np.concatenate([data[:0], *parts]), offsets)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of at most ``max_bytes`` in ``columns``. An oversized row gets its own slice."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        for row_slice in chunks(lengths_to_offsets(sizes + ROW_BYTES), max_bytes):
            yield batch[row_slice]
