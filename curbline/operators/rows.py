"""DataFrame utilities shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the rank limit within each task before the shuffle, so even a hot key shuffles
    only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_rank", row_number).filter(F.col("_rank") == 1).drop("_rank")


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing expensive derived ``columns``.

    Spark pushes a filter below a projection by inlining the projected expression at each reference.
    The filter cannot be pushed through a generator, and exploding a single-element array leaves the
    rows unchanged.
    """
    for name in columns:
        df = df.withColumn(name, F.explode(F.array(name)))
    return df


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls if ``allow_missing``."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)
