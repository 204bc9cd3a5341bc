"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block stores deltas from its minimum, using the bit width
required by a given percentile of them. The high bits of larger deltas go in an exception list.
All numbers are little-endian, and bits are packed least significant first.

====================  =====================================================
4 bytes               block minimum
1 byte                bit width ``w``, 0 to 32
1 byte                number of exceptions ``n``
1 byte                byte width ``h`` of an exception's high bits, 0 to 4
``16 * w`` bytes      low ``w`` bits of all 128 deltas
``n`` bytes           exception positions within the block
``n * h`` bytes       exception deltas shifted right by ``w``
====================  =====================================================
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbline.llm import arrays

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def pack(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode full blocks of values, returning the bytes and the block boundary offsets."""
    blocks = values.astype(np.uint32, copy=False).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    width = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minimum
    )
    deltas = blocks - minimum[:, None]
    low_mask = ((1 << width) - 1).astype(np.uint32)[:, None]
    block_ids, positions = np.divmod(np.flatnonzero(deltas > low_mask), BLOCK_SIZE)

    headers = np.empty(len(blocks), HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, width
    headers["exceptions"] = np.bincount(block_ids, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - minimum) - width + 7
    ) // 8
    patch_bytes = headers["exceptions"] * (1 + headers["high_bytes"].astype(np.int64))
    bounds = arrays.lengths_to_bounds(
        HEADER_DTYPE.itemsize + BLOCK_SIZE // 8 * width + patch_bytes
    )
    data = np.zeros(bounds[-1], np.uint8)
    starts = bounds[:-1]

    data[_header_byte_indices(starts)] = headers.view(np.uint8)
    low_bits = deltas & low_mask
    for bits in np.unique(width[width > 0]).tolist():
        payloads = sliding_window_view(data, BLOCK_SIZE // 8 * bits, writeable=True)
        payloads[starts[width == bits] + HEADER_DTYPE.itemsize] = _pack_bits(
            low_bits[width == bits], bits
        )
    _, position_offsets, high_offsets = _exception_layout(headers, starts)
    data[position_offsets] = positions
    high_bits = deltas[block_ids, positions] >> width[block_ids]
    for byte in range(4):
        has_byte = headers["high_bytes"][block_ids] > byte
        data[high_offsets[has_byte] + byte] = high_bits[has_byte] >> 8 * byte & 0xFF
    return data, bounds


def unpack(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data``."""
    headers = data[_header_byte_indices(starts)].view(HEADER_DTYPE)
    width = headers["width"]
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bits in np.unique(width[width > 0]).tolist():
        payload_starts = starts[width == bits] + HEADER_DTYPE.itemsize
        payloads = sliding_window_view(data, BLOCK_SIZE // 8 * bits)[payload_starts]
        blocks[width == bits] = _unpack_bits(payloads, bits)
    block_ids, position_offsets, high_offsets = _exception_layout(headers, starts)
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(4):
        has_byte = headers["high_bytes"][block_ids] > byte
        high_bits[has_byte] |= (
            data[high_offsets[has_byte] + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_ids, data[position_offsets]] |= high_bits << width[block_ids]
    return (blocks + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _header_byte_indices(starts: np.ndarray) -> np.ndarray:
    return (starts[:, None] + np.arange(HEADER_DTYPE.itemsize)).ravel()


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index and the byte offsets of its position and high bits."""
    bounds = arrays.lengths_to_bounds(headers["exceptions"])
    block_ids = arrays.parent_indices(bounds)
    rank = np.arange(len(block_ids)) - bounds[block_ids]
    position_starts = (
        starts
        + HEADER_DTYPE.itemsize
        + BLOCK_SIZE // 8 * headers["width"].astype(np.int64)
    )
    high_starts = position_starts + headers["exceptions"]
    return (
        block_ids,
        position_starts[block_ids] + rank,
        high_starts[block_ids] + rank * headers["high_bytes"][block_ids],
    )


def _pack_bits(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Bit-pack values into 32-bit words. A value may span two adjacent words."""
    word, shift = np.divmod(np.arange(BLOCK_SIZE) * bits, 32)
    first_in_word = np.flatnonzero(np.diff(word, prepend=-1))
    words64 = np.bitwise_or.reduceat(
        blocks << shift.astype(np.uint64), first_in_word, axis=1
    )
    words64[:, 1:] |= words64[:, :-1] >> 32
    return words64.astype("<u4").view(np.uint8)


def _unpack_bits(payloads: np.ndarray, bits: int) -> np.ndarray:
    word, shift = np.divmod(np.arange(BLOCK_SIZE) * bits, 32)
    words64 = payloads.view("<u4").astype(np.uint64)
    words64[:, :-1] |= words64[:, 1:] << 32
    return words64.take(word, axis=1) >> shift.astype(np.uint64) & (1 << bits) - 1
