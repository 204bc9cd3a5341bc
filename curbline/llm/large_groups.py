"""Skew handling for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbline.storage.workspace import Stage


def pair_slices(
    df: DataFrame, key_col: str, id_col: str, slice_rows: int, stage: Stage
) -> DataFrame:
    """Salt and replicate rows so that pairwise comparisons within a group run in bounded tiles.

    Each group is hashed into slices of about ``slice_rows`` rows. A row is assigned a ``slice`` and
    replicated for every ``partner`` slice in its group, so any two rows can be joined by matching
    one's slice to the other's partner. Most groups fit in one slice. Single-row groups have no
    pairs and are dropped.
    """
    group_sizes = df.groupBy(key_col).count().filter(F.col("count") > 1)
    # Spark splits skewed join partitions only if neither side comes from an aggregate.
    group_sizes = stage(
        group_sizes.select(key_col, F.ceil(F.col("count") / slice_rows).alias("slices"))
    )
    return df.join(group_sizes, key_col).select(
        *df.columns,
        F.pmod(F.xxhash64(id_col), "slices").alias("slice"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("partner"),
    )


def with_offsets(
    df: DataFrame,
    size_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    section: Column,
    stage: Stage,
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` per group, and the group ``total``.

    ``section`` subpartitions each group and must be non-decreasing in ``order_cols`` order. One
    window runs over the section totals and another within each section, so no window spans all of
    a group's rows. ``df`` is read twice, and its group keys must not be null.
    """
    columns = df.columns
    df = df.withColumn("section", section)
    group_window = Window.partitionBy(*group_cols)
    section_window = Window.partitionBy(*group_cols, "section")

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(size_col)

    section_offsets = (
        df.groupBy(*group_cols, "section")
        .agg(F.sum(size_col).alias(size_col))
        .withColumn("base", sum_preceding(group_window.orderBy("section")))
        .withColumn("total", F.sum(size_col).over(group_window))
    )
    start = F.col("base") + sum_preceding(section_window.orderBy(*order_cols))
    return df.join(
        stage(section_offsets.drop(size_col)), [*group_cols, "section"]
    ).select(*columns, start.alias("start"), "total")
