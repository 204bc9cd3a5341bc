"""Duplicate key detection without shuffling full rows.

Only key hashes are shuffled and counted. Rows are then probed against a size-bounded Bloom filter
of the duplicate hashes. A hash collision or false positive can only overestimate a key's count,
which adds downstream shuffle but never affects correctness.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from curbline.operators.bloom import BlockedBloomFilter
from curbline.operators.rows import union_all
from curbline.storage.workspace import staged

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class DuplicateKeys:
    """Row ``counts`` for the ``n_keys`` hashes of column ``key`` that occur more than once."""

    key: str
    counts: DataFrame
    n_keys: int
    highest_count: int

    @classmethod
    def of(cls, sources: Sequence[DataFrame], key: str) -> Self:
        """Count keys across all ``sources``, which must return the same rows on later reads."""
        hashes = union_all(df.select(F.xxhash64(key).alias("_hash")) for df in sources)
        duplicate_hashes = hashes.groupBy("_hash").count().filter(F.col("count") > 1)
        observation = Observation()
        metrics = F.count("*").alias("n_keys"), F.zeroifnull(F.max("count")).alias(
            "highest_count"
        )
        counts = staged(duplicate_hashes.observe(observation, *metrics))
        return cls(key, counts, **observation.get)

    def exceed(self, limit: int) -> bool:
        """Return whether any key may have more than ``limit`` rows."""
        return self.highest_count > limit

    def split(
        self, sources: Sequence[DataFrame], limit: int = 1
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key definitely occurs at most ``limit`` times and the rest.

        ``sources`` must contain only rows that were counted. Columns missing from a source are
        filled with nulls. All rows with the same key end up in the same output.
        """
        frequent_keys = self._above(limit)
        n_keys = self.n_keys if limit == 1 else None
        bloom = BlockedBloomFilter.of(
            frequent_keys, "_hash", BITS_PER_KEY, MAX_FILTER_BYTES, n_keys
        )
        # Probe before the union so each output computes derived columns only for its own rows.
        hashed = (df.withColumn("_hash", F.xxhash64(self.key)) for df in sources)
        probed = (bloom.probe(df, "_hash", "_frequent").drop("_hash") for df in hashed)
        flagged = union_all(probed, allow_missing=True)
        is_frequent = F.col("_frequent")
        return flagged.filter(~is_frequent).drop("_frequent"), flagged.filter(
            is_frequent
        ).drop("_frequent")

    def _above(self, limit: int) -> DataFrame:
        return self.counts.filter(F.col("count") > limit)
