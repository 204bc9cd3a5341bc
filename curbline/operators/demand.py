"""Trip demand by time and area.

Every analysis first counts trips per day, hour or area. Partial aggregation runs before the
shuffle, so skewed areas add no cost, and window functions only process the aggregated rows.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import format_month, timestamp_ntz_literal
from curbline.operators import cells
from curbline.schema import DROPOFF_AREA, MONTH, PICKUP_AREA, ROUTE_COLUMNS, START_TIME

# Date range of the standard trend report (end exclusive) and the default peak hours.
TREND_START = "2024-01-01"
TREND_END = "2024-04-12"
PEAK_HOURS = range(12, 21)

TOP_K = 10


def hour_of_day() -> Column:
    """Return the trip's start hour, from 0 to 23."""
    return F.hour(START_TIME).alias("hour_of_day")


def preaggregate(
    trips: DataFrame,
    grouping_sets: Sequence[Sequence[str]] = ((*ROUTE_COLUMNS, "weekday", "hour"),),
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Pre-aggregate trips by ``grouping_sets`` with ``agg_exprs`` so analyses can share one scan.

    Grouping keys can be columns or the ``date``, ``weekday`` or ``hour`` of the start time. Counts
    by any subset of those keys accept the resulting cells in place of trips. A cell's start time is
    that of its earliest trip.
    """
    start = F.col(START_TIME)
    time_parts = {
        "date": start.cast("date"),
        "weekday": F.dayofweek(start),
        "hour": F.hour(start),
    }
    return cells.aggregate_grouping_sets(
        trips.withColumns(time_parts),
        grouping_sets,
        F.min(start).alias(START_TIME),
        *agg_exprs
    )


def daily_trend(
    trips: DataFrame,
    start: str | date = TREND_START,
    end: str | date = TREND_END,
    half_width: int = 3,
) -> DataFrame:
    """Count trips per date from ``start`` to ``end`` (exclusive) and add a centred moving average.

    The average spans ``half_width`` dates on each side; dates without trips are skipped.
    If the fact table is partitioned by month, partition pruning skips the other months.
    """
    start_ts = timestamp_ntz_literal(start)
    end_ts = timestamp_ntz_literal(end)
    if MONTH in trips.columns:
        trips = trips.filter(
            F.col(MONTH).between(format_month(start_ts), format_month(end_ts))
        )
    moving_avg_window = Window.orderBy("trip_date").rowsBetween(-half_width, half_width)
    return (
        trips.filter((F.col(START_TIME) >= start_ts) & (F.col(START_TIME) < end_ts))
        .groupBy(F.col(START_TIME).cast("date").alias("trip_date"))
        .agg(cells.count(trips).alias("trip_count"))
        .withColumn("avg_num_trips", F.avg("trip_count").over(moving_avg_window))
    )


def daily_trips_moving_avg(
    trips: DataFrame,
    start: str | date = TREND_START,
    end: str | date = TREND_END,
    half_width: int = 3,
) -> DataFrame:
    """Return the moving average from :func:`daily_trend`, ordered by date."""
    trend = daily_trend(trips, start, end, half_width)
    return trend.select("trip_date", "avg_num_trips").orderBy("trip_date")


def demand_spike_days(trend: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` dates in a :func:`daily_trend` with the most lift over the moving average."""
    with_lift = trend.withColumn("lift", F.col("trip_count") / F.col("avg_num_trips"))
    return with_lift.orderBy(F.desc("lift"), "trip_date").limit(k)


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Count trips per hour of the day."""
    return _count_by(trips, F.hour(START_TIME).alias("trip_hour")).orderBy("trip_hour")


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Count trips per day of the week, from 1 for Sunday to 7 for Saturday."""
    return _count_by(trips, F.dayofweek(START_TIME).alias("day_of_week")).orderBy(
        "day_of_week"
    )


def peak_demand_hours(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` busiest hours of the day."""
    return _top_k_by_trip_count(trips_by_hour(trips), "trip_hour", k)


def top_pickup_areas(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` areas with the most pickups."""
    return _top_k_by_trip_count(_count_by(trips, PICKUP_AREA), PICKUP_AREA, k)


def top_dropoff_areas(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` areas with the most drop-offs."""
    return _top_k_by_trip_count(_count_by(trips, DROPOFF_AREA), DROPOFF_AREA, k)


def high_demand_pickups(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return :func:`top_pickup_areas` with the column names used by the fleet report."""
    return top_pickup_areas(trips, k).withColumnRenamed("trip_count", "total_pickups")


def demand_grid(trips: DataFrame, *by: str) -> DataFrame:
    """Count trips grouped by the ``by`` columns, pickup area and hour of the day."""
    grouped = trips.groupBy(*by, PICKUP_AREA, hour_of_day())
    return grouped.agg(cells.count(trips).alias("total_trips"))


def peak_hour_hotspots(
    trips: DataFrame, hours: Iterable[int] = PEAK_HOURS, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` busiest (pickup area, hour) pairs within ``hours``."""
    grid = demand_grid(trips.filter(F.hour(START_TIME).isin(*hours)))
    return grid.orderBy(F.desc("total_trips"), PICKUP_AREA, "hour_of_day").limit(k)


def area_peak_hours(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return each pickup area's ``k`` busiest hours and their share of its timestamped trips."""
    area_window = Window.partitionBy(PICKUP_AREA)
    rank_window = area_window.orderBy(F.desc("total_trips"), "hour_of_day")
    return (
        demand_grid(trips.filter(F.col(START_TIME).isNotNull()))
        .select(
            PICKUP_AREA,
            F.row_number().over(rank_window).alias("hour_rank"),
            "hour_of_day",
            "total_trips",
            (F.col("total_trips") / F.sum("total_trips").over(area_window)).alias(
                "share"
            ),
        )
        .filter(F.col("hour_rank") <= k)
    )


def _count_by(trips: DataFrame, key: Column | str) -> DataFrame:
    return trips.groupBy(key).agg(cells.count(trips).alias("trip_count"))


def _top_k_by_trip_count(counts: DataFrame, key: str, k: int) -> DataFrame:
    return counts.orderBy(F.desc("trip_count"), key).limit(k)
