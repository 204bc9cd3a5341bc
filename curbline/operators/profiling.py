"""Warehouse profiling: row counts, summary statistics, null counts and distributions.

The fare analyses weight all input rows equally. Pass the transaction table to profile distinct
payment tuples, or trips joined with their fares to profile trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.bands import bucketize, dollar_labels, mile_labels
from curbline.operators import cells
from curbline.schema import END_TIME, START_TIME

# Histogram bin edges, in dollars and miles respectively.
FARE_BIN_EDGES = (5, 10, 20, 50)
DISTANCE_BIN_EDGES = (1, 5, 10)


def aggregate_profile_totals(trips: DataFrame) -> DataFrame:
    """Pre-aggregate trips with fares into one row for the default summary and null profile."""
    agg_exprs = cells.build_aggregates(
        ["fare", "trip_miles"], F.count, F.sum, F.min, F.max
    )
    return cells.aggregate_all(
        trips, *agg_exprs, *cells.build_aggregates([START_TIME, END_TIME], F.count)
    )


def trip_count(trips: DataFrame) -> DataFrame:
    """Return the trip count as a single-row DataFrame."""
    return trips.agg(cells.count(trips).alias("trip_count"))


def avg_fare_by_payment(payments: DataFrame) -> DataFrame:
    """Compute the mean fare per payment type."""
    avg_fares = payments.groupBy("payment_type").agg(F.avg("fare").alias("price"))
    return avg_fares.orderBy("payment_type")


def trip_summary_stats(trips: DataFrame, duration_col: str = "trip_miles") -> DataFrame:
    """Compute the min, max and mean fare, distance and duration of trips joined with their fares.

    By default the duration columns are computed from miles to match the existing report.
    Pass ``duration_col="trip_seconds"`` for actual durations.
    """
    measures = {"fare": "fare", "distance": "trip_miles", "duration": duration_col}
    statistics = {"min": cells.minimum, "max": cells.maximum, "avg": cells.mean}
    return trips.agg(
        *(
            agg_fn(trips, column).alias(f"{statistic}_{measure}")
            for measure, column in measures.items()
            for statistic, agg_fn in statistics.items()
        )
    )


def null_profile(trips: DataFrame) -> DataFrame:
    """Count null start times, end times, fares and distances. Counts are null for empty input."""
    columns = {
        "trip_start": START_TIME,
        "trip_end": END_TIME,
        "fare": "fare",
        "distance": "trip_miles",
    }
    return trips.agg(
        *(
            cells.nulls(trips, column).alias(f"null_{name}")
            for name, column in columns.items()
        )
    )


def fare_distribution(
    payments: DataFrame,
    bin_edges: Sequence[float] = FARE_BIN_EDGES,
    null_label: str | None = None,
) -> DataFrame:
    """Count rows per fare bin. Nulls fall in the highest bin unless ``null_label`` is set."""
    fare_range = bucketize(
        F.col("fare"), bin_edges, dollar_labels(bin_edges), null_label
    )
    return _build_histogram(payments, "fare_range", fare_range)


def distance_range(
    bin_edges: Sequence[float] = DISTANCE_BIN_EDGES, null_label: str | None = None
) -> Column:
    """Return the bin label expression used by :func:`distance_distribution`."""
    return bucketize(F.col("trip_miles"), bin_edges, mile_labels(bin_edges), null_label)


def distance_distribution(
    trips: DataFrame,
    bin_edges: Sequence[float] = DISTANCE_BIN_EDGES,
    null_label: str | None = None,
) -> DataFrame:
    """Count trips per distance bin. Nulls fall in the highest bin unless ``null_label`` is set."""
    return _build_histogram(
        trips, "distance_range", distance_range(bin_edges, null_label)
    )


def _build_histogram(df: DataFrame, bin_col: str, bin_label: Column) -> DataFrame:
    return (
        df.groupBy(bin_label.alias(bin_col))
        .agg(cells.count(df).alias("trip_count"))
        .orderBy(bin_col)
    )
