"""Histogram-based percentiles for models that require deterministic results.

Bins have equal width on an ``asinh`` scale, so the bin count depends on the value range rather than
the row count. Bins are distributed across Spark tasks and can be rolled up to any coarser grouping.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histograms(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    bin_width: float,
) -> DataFrame:
    """Return the minimum ``value`` and the ``frequency`` per group, ``measure`` and bin.

    ``bin_width`` is approximately a relative width, or an absolute width for magnitudes below 1.
    Nulls form a bin with frequency 0, so every group appears in the output.
    """
    measure_exprs = (expr.cast("double").alias(name) for name, expr in measures.items())
    return (
        df.select(*group_cols, *measure_exprs)
        .unpivot(list(group_cols), list(measures), "measure", "value")
        .groupBy(
            *group_cols, "measure", F.floor(F.asinh("value") / bin_width).alias("bin")
        )
        .agg(F.min("value").alias("value"), F.count("value").alias("frequency"))
    )


def histogram_count(measure: str) -> Column:
    """Aggregate histogram bins into the count of non-null ``measure`` values."""
    return F.zeroifnull(F.sum(_measure_frequency(measure)))


def histogram_percentile(
    measure: str, probabilities: float | Sequence[float]
) -> Column:
    """Aggregate histogram bins into percentiles of ``measure``, or null if it has no values."""
    return F.percentile("value", probabilities, _measure_frequency(measure))


def _measure_frequency(measure: str) -> Column:
    return F.when(F.col("measure") == measure, F.col("frequency")).otherwise(0)
