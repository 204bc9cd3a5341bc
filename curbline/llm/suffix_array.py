"""Suffix arrays and longest common prefixes (LCP) of integer sequences."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Each iteration sorts only the suffixes that are still tied, so text without long repeats needs
    just two or three iterations.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[order[tied]] = 1 + np.maximum.accumulate(
            np.where(is_group_start[:-1], tied, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        starts = order[tied]
        keys = (
            rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, or 0 for the first.

    Symbols must be non-negative. If two adjacent suffixes are preceded by the same symbol, their
    LCP is one less than that of the pair starting at that symbol. Only the other (irreducible)
    pairs are compared, which keeps the cost at O(n log n) even for a single repeated word.
    """
    size = len(symbols)
    terminated = np.append(symbols, -1)
    positions = np.arange(size)
    predecessor = np.full(size, size)
    predecessor[order[1:]] = order[:-1]
    irreducible = np.flatnonzero(
        (terminated[positions - 1] != terminated[predecessor - 1])
        | (predecessor == size)
    )
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        terminated, irreducible, predecessor[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[order]


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer repeat.

    The innermost LCP interval around a suffix has the larger of its two adjacent LCP values and
    corresponds to the longest repeat starting there. That repeat cannot be extended to the right,
    and can be extended to the left only if the repeat at the previous position is longer.
    """
    order = suffix_array(symbols)
    lcp = np.append(lcp_array(symbols, order), 0)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[order] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def _common_prefix_lengths(
    terminated: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of pairs of distinct suffixes, comparing blocks of doubling size."""
    lengths = np.zeros(len(left), np.int64)
    active, block_size = np.arange(len(left)), 1
    while len(active):
        offsets = np.arange(block_size - 1, 2 * block_size - 1)
        left_block, right_block = (
            terminated.take(pos[active, None] + offsets, mode="clip")
            for pos in (left, right)
        )
        mismatches = left_block != right_block
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), block_size)
        active, block_size = active[~has_mismatch], 2 * block_size
    return lengths
