"""LEB128 varint encoding for lists of unsigned integers, to reduce shuffle size for small values."""

import numpy as np
import pyarrow as pa

from riskframe.llm.batches import binary_array, byte_view, sizes_to_offsets

# The smallest values that need two bytes, three bytes and so on.
_BYTE_LENGTH_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)
_CHUNK_SIZE = 1 << 15


def pack(values: np.ndarray, list_offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each list as one byte string. ``list_offsets`` delimits the lists in ``values``."""
    chunks = [np.empty(0, np.uint8)]
    sizes = np.empty(len(values), np.uint8)
    for start in range(0, len(values), _CHUNK_SIZE):
        remaining = values[start : start + _CHUNK_SIZE].astype(np.uint64)
        chunk_sizes = sizes[start : start + len(remaining)]
        chunk_sizes[:] = 1 + np.searchsorted(
            _BYTE_LENGTH_THRESHOLDS, remaining, side="right"
        )
        byte_offsets = sizes_to_offsets(chunk_sizes)
        data = np.empty(byte_offsets[-1], np.uint8)
        positions = byte_offsets[:-1]
        while len(remaining):
            data[positions] = remaining.astype(np.uint8) | 0x80
            continuation_indices = np.flatnonzero(remaining >= 0x80)
            remaining = remaining[continuation_indices] >> 7
            positions = positions[continuation_indices] + 1
        data[byte_offsets[1:] - 1] &= 0x7F
        chunks.append(data)
    return binary_array(np.concatenate(chunks), sizes_to_offsets(sizes)[list_offsets])


def unpack(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and list offsets."""
    data, byte_offsets = byte_view(encoded)
    last_byte_indices = np.flatnonzero(data < 0x80)
    values = np.zeros(len(last_byte_indices), np.uint64)
    for start in range(0, len(last_byte_indices), _CHUNK_SIZE):
        chunk_offset = last_byte_indices[start - 1] + 1 if start else 0
        byte_stops = last_byte_indices[start : start + _CHUNK_SIZE] + 1 - chunk_offset
        byte_starts = np.append(0, byte_stops[:-1])
        shifts = 7 * (
            np.arange(byte_stops[-1]) - byte_starts.repeat(byte_stops - byte_starts)
        )
        payload_bits = (
            data[chunk_offset : chunk_offset + byte_stops[-1]] & 0x7F
        ).astype(np.uint64) << shifts.astype(np.uint64)
        values[start : start + len(byte_stops)] = np.add.reduceat(
            payload_bits, byte_starts
        )
    return values, np.searchsorted(last_byte_indices, byte_offsets)


def pack_deltas(values: np.ndarray, list_offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode each list, then :func:`pack` it. Lists must be non-empty and ascending."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[list_offsets[:-1]] = values[list_offsets[:-1]]
    return pack(deltas, list_offsets)


def unpack_deltas(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_deltas` into values and list offsets."""
    deltas, list_offsets = unpack(encoded)
    if len(deltas):
        # Subtract the previous list's total to reset the cumulative sum at each list boundary.
        # Underflow is safe because unsigned arithmetic wraps around.
        deltas[list_offsets[1:-1]] -= np.add.reduceat(deltas, list_offsets[:-1])[:-1]
    return np.cumsum(deltas, out=deltas), list_offsets
