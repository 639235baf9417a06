"""Compress blocks of unsigned 32-bit integers as byte planes or bit planes.

A plane holds one byte, or one bit, of every integer in the block. The high planes of small values are nearly constant,
so zstandard compresses them far better separately than interleaved with the low planes. The chunk layout is:

    magic "PLN1" | count u32 | bits per plane u8 | planes u8 | compressed size u32 per plane | the zstandard frames

All numbers are little-endian. Planes are ordered from least to most significant, and all-zero high planes are omitted.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import zstandard

_MAGIC = b"PLN1"
_HEADER_FORMAT = "<4sIBB"


def compress_chunk(values: np.ndarray, plane_bits: int = 8, level: int = 1) -> bytes:
    """Compress values into a self-describing chunk, using byte planes if ``plane_bits`` is 8 or bit planes if it is 1."""
    bit_width = int(values.max(initial=0)).bit_length()
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, bit_width, 8)]
    if plane_bits == 1:
        planes = [
            np.packbits(planes[bit // 8] & 1 << bit % 8, bitorder="little")
            for bit in range(bit_width)
        ]
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    frames = [compressor.compress(plane) for plane in planes]
    frame_sizes = struct.pack(f"<{len(frames)}I", *map(len, frames))
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, _MAGIC, len(values), plane_bits, len(frames)),
            frame_sizes,
            *frames,
        ]
    )


def read_chunk(source: BinaryIO) -> np.ndarray:
    """Decode the chunk at the stream's current position and advance the stream to the next chunk."""
    magic, count, plane_bits, num_planes = struct.unpack(
        _HEADER_FORMAT, source.read(struct.calcsize(_HEADER_FORMAT))
    )
    if magic != _MAGIC:
        raise ValueError("Not the start of a chunk of planes")
    values = np.zeros(count, np.uint32)
    decompressor = zstandard.ZstdDecompressor()
    for plane_index, frame_size in enumerate(
        struct.unpack(f"<{num_planes}I", source.read(4 * num_planes))
    ):
        plane = np.frombuffer(
            decompressor.decompress(source.read(frame_size)), np.uint8
        )
        if plane_bits == 1:
            plane = np.unpackbits(plane, count=count, bitorder="little")
        values |= plane.astype(np.uint32) << plane_index * plane_bits
    return values
