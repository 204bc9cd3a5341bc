"""Bit-sliced Hamming distances between 64-bit fingerprints, 64 comparisons per machine word.

Each block of 64 fingerprints is transposed into bit planes: plane ``p`` is one word holding bit
``p`` of every fingerprint, one fingerprint per lane. The distances from a probe to all lanes are
also bit-sliced, one word per counter bit, so a few bitwise operations update all of them.
"""

import numpy as np

from curbline.llm import arrays

LANES = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
# Fingerprints in one bucket share runs of bits, so each group takes planes from across the word.
_PLANE_GROUPS = np.arange(64).reshape(8, 8).T


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into words indexed by ``[plane, block]``; unused lanes are zero."""
    padded = np.zeros(-(-len(fingerprints) // LANES) * LANES, "<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j`` in the same list with Hamming distance up to ``radius``."""
    values = fingerprints.view(np.uint64)
    start = np.arange(1, len(values) + 1)
    end = offsets[1:][arrays.parent_indices(offsets)]
    n_blocks = np.where(start < end, (end - 1) // LANES - start // LANES + 1, 0)
    probes = np.repeat(start - 1, n_blocks)
    blocks = arrays.concat_ranges(start // LANES, n_blocks)
    lane_masks = _lane_mask_from(start[probes] - blocks * LANES) & ~_lane_mask_from(
        end[probes] - blocks * LANES
    )

    match_indices, lane_masks = _compare_blocks(
        values[probes], to_bit_planes(values), blocks, lane_masks, radius
    )
    set_bits = np.flatnonzero(
        np.unpackbits(lane_masks.view(np.uint8), bitorder="little")
    )
    match_indices = match_indices[set_bits // LANES]
    return probes[match_indices], blocks[match_indices] * LANES + set_bits % LANES


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES,
        _ALL_LANES_MASK << np.clip(lane, 0, LANES - 1).astype(np.uint64),
        0,
    )


def _compare_blocks(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of probe-block pairs with a match within ``radius``.

    The counters are biased to overflow at ``radius + 1``, which deactivates the lane. Blocks with
    no active lanes are pruned after each plane group.
    """
    n_bits = max(radius.bit_length(), 1)
    bias = 2**n_bits - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES_MASK * (bias >> n & 1)) for n in range(n_bits)
    ]
    active_indices = np.arange(len(probes))
    for plane_group in _PLANE_GROUPS:
        probe, block = probes[active_indices], blocks[active_indices]
        for pair in plane_group.reshape(-1, 2).tolist():
            a, b = (
                planes[plane, block] ^ (probe >> plane & 1) * _ALL_LANES_MASK
                for plane in pair
            )
            # A carry-save adder sums two planes at once and propagates a single carry.
            carry = (a & b) | ((a ^ b) & counter_bits[0])
            counter_bits[0] ^= a ^ b
            for n in range(1, n_bits):
                carry, counter_bits[n] = (
                    carry & counter_bits[n],
                    carry ^ counter_bits[n],
                )
            lane_masks = lane_masks & ~carry
        is_active = lane_masks != 0
        active_indices = active_indices[is_active]
        lane_masks = lane_masks[is_active]
        counter_bits = [bit[is_active] for bit in counter_bits]
    return active_indices, lane_masks
