"""Fact-to-dimension joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.storage.workspace import checkpoint

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 50_000

_BYTES_PER_FIELD = 16


def skew_aware_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left join without sending all rows of a hot key to one task.

    The dimension must have a flat schema and is scanned first to estimate its size, so it should be
    materialized or cheap to compute. If it fits in ``broadcast_bytes``, it is broadcast and
    ``fact`` is not shuffled. Otherwise, both sides are shuffled and each hot key is salted in
    proportion to its row count.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if _estimate_size_bytes(dimension) <= broadcast_bytes:
        return fact.join(F.broadcast(dimension), list(on), how)
    return _salted_join(fact, dimension, list(on), how, rows_per_salt)


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Estimate the size of an input to a non-skewed join and add a broadcast hint if it fits."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= broadcast_bytes else df


def _estimate_size_bytes(df: DataFrame) -> int:
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(_BYTES_PER_FIELD * len(df.columns)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _salted_join(
    fact: DataFrame, dimension: DataFrame, on: list[str], how: str, rows_per_salt: int
) -> DataFrame:
    # The limit caps the broadcast size. Any remaining keys are joined unsalted, and each accounts
    # for less than 1 / MAX_HOT_KEYS of the rows.
    hot_keys = checkpoint(
        fact.groupBy(F.xxhash64(*on).alias("_key"))
        .agg(F.ceil(F.count("*") / rows_per_salt).cast("int").alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_HOT_KEYS)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_key", F.xxhash64(*on))
        return hashed.join(F.broadcast(hot_keys), "_key", "left").fillna({"_salts": 1})

    salted_fact = with_salt_count(fact).withColumn(
        "_salt", F.spark_partition_id() % F.col("_salts")
    )
    replicated_dimension = with_salt_count(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted_fact.drop("_key", "_salts")
        .join(replicated_dimension.drop("_key", "_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
