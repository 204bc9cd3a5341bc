"""A blocked Bloom filter built and probed with Spark column expressions.

Each key maps to one block of eight 64-bit words and sets one bit per word, so a probe is a single
lookup. Blocks are stored as rows, and partial filters are merged with bitwise OR.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with ``n_blocks`` blocks; ``blocks`` stores only the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        bits_per_key: int,
        max_bytes: int,
        n_keys: int | None = None,
    ) -> Self:
        """Build a filter on ``key``. Hitting the ``max_bytes`` cap only adds false positives.

        Runs a count on ``df`` unless ``n_keys`` is provided.
        """
        n_keys = df.count() if n_keys is None else n_keys
        required_blocks = math.ceil(n_keys * bits_per_key / (8 * BLOCK_BYTES))
        n_blocks = max(min(required_blocks, max_bytes // BLOCK_BYTES), 1)
        words = F.array(*(F.bit_or(mask) for mask in _key_bits(key))).alias(
            "bloom_words"
        )
        return cls(df.groupBy(_block_index(key, n_blocks)).agg(words), n_blocks)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col``: true if the key may be in the filter, false if absent or null."""
        bit_checks = (
            F.col("bloom_words")[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_key_bits(key))
        )
        might_contain = F.coalesce(
            reduce(operator.and_, bit_checks, F.col(key).isNotNull()), F.lit(False)
        )
        return (
            df.select("*", _block_index(key, self.n_blocks))
            .join(F.broadcast(self.blocks), "bloom_block", "left")
            .select(*df.columns, might_contain.alias(output_col))
        )


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)).alias("bloom_block")


def _key_bits(key: str) -> list[Column]:
    """Return the key's single-bit mask for each word, using six bits of a second hash per word."""
    second_hash = F.xxhash64(F.lit("bits"), key)
    bit_positions = (
        F.shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
