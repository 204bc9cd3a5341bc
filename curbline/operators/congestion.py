"""Traffic congestion metrics by hour and by route.

A route is a directed pair of areas, and a trip's pace is its seconds per mile. A route's pace is
the unweighted mean of its trips' paces, so short and long trips contribute equally.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import QUARTER_HOUR_SECONDS, floor_time
from curbline.operators import cells
from curbline.operators.anomalies import anomaly_type
from curbline.operators.demand import PEAK_HOURS, TOP_K, hour_of_day
from curbline.schema import (
    DROPOFF_AREA,
    OUTSIDE_AREA,
    PICKUP_AREA,
    ROUTE_COLUMNS,
    START_TIME,
)

# A route is frequently travelled above this many trips, and congested above five minutes a mile.
FREQUENT_ROUTE_TRIPS = 1000
CONGESTED_PACE = 300


def pace() -> Column:
    """Return seconds per mile, or null if the distance is zero or either reading is null."""
    return F.try_divide("trip_seconds", "trip_miles")


def is_metered() -> Column:
    """Return true where both duration and distance are positive."""
    return (F.col("trip_seconds") > 0) & (F.col("trip_miles") > 0)


def changes_area() -> Column:
    """Return true for trips whose pickup and drop-off areas differ."""
    return F.col(PICKUP_AREA) != F.col(DROPOFF_AREA)


def stays_in_city() -> Column:
    """Return true for trips that both start and end inside the city."""
    return (F.col(PICKUP_AREA) != OUTSIDE_AREA) & (F.col(DROPOFF_AREA) != OUTSIDE_AREA)


def avg_duration_by_hour(trips: DataFrame, in_minutes: bool = False) -> DataFrame:
    """Compute the mean trip duration per hour of the day, longest first.

    By default ``avg_duration_minutes`` holds seconds, for compatibility with the existing report.
    Set ``in_minutes`` to convert it to minutes.
    """
    avg_duration = cells.mean(trips, "trip_seconds") / (60 if in_minutes else 1)
    hourly_durations = trips.groupBy(hour_of_day()).agg(
        avg_duration.alias("avg_duration_minutes")
    )
    return hourly_durations.orderBy(F.desc("avg_duration_minutes"), "hour_of_day")


def route_congestion(
    trips: DataFrame,
    min_trips: int = FREQUENT_ROUTE_TRIPS,
    exclude_outside: bool = False,
) -> DataFrame:
    """Compute the pace of each inter-area route with more than ``min_trips`` trips, slowest first.

    Trips with a null pace count toward ``min_trips`` but are excluded from the mean.
    """
    if exclude_outside:
        trips = trips.filter(stays_in_city())
    return sort_slowest_first(
        trips.filter(changes_area())
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            cells.mean(trips, "pace", pace()).alias("avg_duration_per_mile"),
            cells.count(trips).alias("total_trips"),
        )
        .filter(F.col("total_trips") > min_trips)
        .drop("total_trips")
    )


def sort_slowest_first(routes: DataFrame) -> DataFrame:
    """Sort routes by descending seconds per mile, as in :func:`route_congestion`."""
    return routes.orderBy(F.desc("avg_duration_per_mile"), *ROUTE_COLUMNS)


def top_congested_routes(
    trips: DataFrame,
    min_trips: int = FREQUENT_ROUTE_TRIPS,
    k: int = TOP_K,
    exclude_outside: bool = False,
) -> DataFrame:
    """Return the ``k`` slowest routes from :func:`route_congestion`."""
    return route_congestion(trips, min_trips, exclude_outside).limit(k)


def congested_routes_from(
    trips: DataFrame,
    area: int,
    min_trips: int = FREQUENT_ROUTE_TRIPS,
    min_seconds_per_mile: float = CONGESTED_PACE,
) -> DataFrame:
    """Return frequently travelled routes from ``area`` that are slower than the given pace."""
    routes = route_congestion(trips.filter(F.col(PICKUP_AREA) == area), min_trips)
    return routes.filter(F.col("avg_duration_per_mile") > min_seconds_per_mile)


def route_congestion_by_hour(trips: DataFrame) -> DataFrame:
    """Compute each route's pace per hour of the day and its ratio to the route's overall pace.

    Excludes anomalies and trips without a start time or positive meter readings.
    """
    is_eligible = (
        changes_area()
        & is_metered()
        & anomaly_type().isNull()
        & F.col(START_TIME).isNotNull()
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    hourly_pace = F.col("pace_sum") / F.col("total_trips")
    overall_pace = F.sum("pace_sum").over(route_window) / F.sum("total_trips").over(
        route_window
    )
    return (
        trips.filter(is_eligible)
        .groupBy(*ROUTE_COLUMNS, hour_of_day())
        .agg(F.count("*").alias("total_trips"), F.sum(pace()).alias("pace_sum"))
        .withColumns(
            {
                "avg_duration_per_mile": hourly_pace,
                "congestion_index": hourly_pace / overall_pace,
            }
        )
        .drop("pace_sum")
    )


def route_traffic_matrix(trips: DataFrame) -> DataFrame:
    """Compute each route's trips, miles, reverse-direction trips and share of its area's pickups."""
    total = F.col("total_trips")
    two_way_total = F.sum(total).over(
        Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
    )
    return (
        trips.groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("total_trips"), F.sum("trip_miles").alias("total_miles")
        )
        .select(
            *ROUTE_COLUMNS,
            total,
            F.when(changes_area(), two_way_total - total)
            .otherwise(total)
            .alias("return_trips"),
            (total / F.sum(total).over(Window.partitionBy(PICKUP_AREA))).alias(
                "pickup_share"
            ),
            "total_miles",
        )
    )


def pooling_candidates(
    trips: DataFrame, hours: Iterable[int] = PEAK_HOURS
) -> DataFrame:
    """Estimate the cabs saved per city route by pairing trips in the same 15-minute bucket.

    Only the trip count per bucket is needed, so the pairs are never materialized.
    """
    bucket_size = F.col("count")
    return (
        trips.filter(changes_area() & stays_in_city() & F.hour(START_TIME).isin(*hours))
        .groupBy(*ROUTE_COLUMNS, floor_time(F.col(START_TIME), QUARTER_HOUR_SECONDS))
        .count()
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum(bucket_size).alias("total_trips"),
            F.sum(F.when(bucket_size > 1, bucket_size).otherwise(0)).alias(
                "poolable_trips"
            ),
            F.sum(F.floor(bucket_size / 2)).alias("cabs_saved"),
        )
    )
