"""Column expressions for edit distance with a small threshold. Characters are code points."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band of 2 * threshold + 1 bits, plus a carry bit, must fit in a positive 64-bit integer.
MAX_EDITS = 30

_EVEN_BITS_MASK = 0x5555_5555_5555_5555


def within_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""

    def is_within_threshold(pair: Column) -> Column:
        return _banded_distance(pair[0], pair[1], max_edits) <= max_edits

    def compare_suffixes(prefix_len: Column) -> Column:
        # Appending the same sentinel keeps both suffixes non-empty without changing the distance.
        suffixes = (
            F.concat(F.substr(string, prefix_len + 1), F.lit("$")) for string in (a, b)
        )
        return let(
            F.array(*(F.split(suffix, "") for suffix in suffixes)), is_within_threshold
        )

    return let(common_prefix_length(a, b), compare_suffixes)


def common_prefix_length(a: Column, b: Column) -> Column:
    """Find the length of the longest common prefix by binary search."""

    def extend_prefix(prefix_len: Column, power: Column) -> Column:
        candidate = prefix_len + _shift_left(F.lit(1), power)
        return F.when(
            F.startswith(b, F.substring(a, 1, candidate)), candidate
        ).otherwise(prefix_len)

    powers = F.sequence(F.length(F.bin(F.octet_length(a))) - 1, F.lit(0))
    return F.least(F.aggregate(powers, F.lit(0), extend_prefix), F.length(a))


def character_signature(string: Column) -> Column:
    """Compute a 64-bit signature for cheaply pruning candidate pairs.

    It packs 32 Gray-coded two-bit counters, one per character class, so a single edit changes at
    most two bits.
    """
    zero = F.lit(0).cast("long")

    def to_increment(character: Column) -> Column:
        return _shift_left(zero + 1, F.ascii(character).bitwiseAND(31) * 2)

    def update_counters(acc: Column, increment: Column) -> Column:
        return acc.bitwiseXOR(increment).bitwiseXOR(
            F.shiftleft(acc.bitwiseAND(increment), 1)
        )

    def to_gray_code(counters: Column) -> Column:
        return counters.bitwiseXOR(
            F.shiftrightunsigned(counters, 1).bitwiseAND(_EVEN_BITS_MASK)
        )

    increments = F.transform(F.split(string, ""), to_increment)
    return F.when(string == "", zero).otherwise(
        F.aggregate(increments, zero, update_counters, to_gray_code)
    )


def passes_signature_filter(a: Column, b: Column, max_edits: int) -> Column:
    """Return false only if strings with these signatures must be more than ``max_edits`` apart."""
    return F.bit_count(a.bitwiseXOR(b)) <= 2 * max_edits


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would recompute it in a lambda."""
    return F.transform(F.array(value), body)[0]


def _banded_distance(row_chars: Column, col_chars: Column, max_edits: int) -> Column:
    """Compute the edit distance between two character arrays, exact up to ``max_edits``.

    Larger distances yield an arbitrary value above ``max_edits``.

    Uses Myers' bit-vector algorithm on a diagonal band (Hyyrö, 2003). At column ``j``, bit ``n``
    represents row ``j - max_edits + n`` of the distance matrix. ``up`` and ``down`` mark the cells
    with vertical deltas of +1 and -1, and ``distance`` tracks the diagonal ending in the last cell.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    padding_mask = (1 << max_edits) - 1
    length_diff = F.size(row_chars) - F.size(col_chars)

    def build_state(up: Column, down: Column, distance: Column) -> Column:
        values = {"up": up, "down": down, "distance": distance}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    def get_match_mask(j: Column) -> Column:
        matches = (
            F.get(row_chars, j + (n - max_edits)) == col_chars[j]
            for n in range(2 * max_edits + 1)
        )
        bits = (
            F.when(is_match, 1 << n).otherwise(0) for n, is_match in enumerate(matches)
        )
        return reduce(operator.add, bits)

    def get_diag_zero_mask(state: Column, match_mask: Column) -> Column:
        carry_mask = (match_mask.bitwiseAND(state["up"]) + state["up"]).bitwiseXOR(
            state["up"]
        )
        return (
            carry_mask.bitwiseOR(match_mask)
            .bitwiseOR(state["down"])
            .bitwiseAND(band_mask)
        )

    def update_state(state: Column, diag_zero: Column) -> Column:
        horiz_pos = state["down"].bitwiseOR(
            F.bitwise_not(diag_zero.bitwiseOR(state["up"]))
        )
        horiz_neg = diag_zero.bitwiseAND(state["up"])
        shifted_diag = F.shiftright(diag_zero, 1)
        up = horiz_neg.bitwiseOR(
            F.bitwise_not(shifted_diag.bitwiseOR(horiz_pos))
        ).bitwiseAND(band_mask)
        distance = state["distance"] + 1 - F.getbit(diag_zero, length_diff + max_edits)
        return build_state(up, shifted_diag.bitwiseAND(horiz_pos), distance)

    def process_column(state: Column, j: Column) -> Column:
        diag_zero = let(
            get_match_mask(j), lambda match_mask: get_diag_zero_mask(state, match_mask)
        )
        next_state = let(diag_zero, lambda mask: update_state(state, mask))
        return F.when(state["distance"] <= max_edits, next_state).otherwise(state)

    initial_state = build_state(
        F.lit(band_mask ^ padding_mask), F.lit(padding_mask), F.abs(length_diff)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(col_chars) - 1), initial_state, process_column
    )["distance"]


def _shift_left(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftleft", value, n_bits)
