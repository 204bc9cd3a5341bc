"""Hash-based surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str, salt: int = 0) -> Column:
    """Return a non-null 64-bit key that depends only on the values of ``columns`` and on ``salt``.

    The key is deterministic across runs and partitionings, so it can be computed on fact rows
    without a join. Spark's hash skips nulls, which would make (1, null) and (null, 1) collide;
    prefixing each value with a null flag prevents this.
    """
    hash_inputs = [
        expr for column in map(F.col, columns) for expr in (column.isNull(), column)
    ]
    return F.xxhash64(F.lit(salt), *hash_inputs)
