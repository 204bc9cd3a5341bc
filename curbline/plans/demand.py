"""Queries on passenger demand by time and area."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import demand
from curbline.plans import inputs
from curbline.plans import shared_sql as sql
from curbline.schema import START_TIME

_TREND = f"""{sql.TRIPS},
dates AS (
    SELECT trip_start_timestamp::DATE AS trip_date, count(*) AS trip_count,
        row_number() OVER (ORDER BY trip_date) AS place
    FROM trips WHERE trip_date BETWEEN '2024-01-01' AND '2024-04-11' GROUP BY trip_date
),
trend AS (
    SELECT trip_date, trip_count, (
        SELECT avg(near.trip_count) FROM dates AS near WHERE abs(near.place - dates.place) <= 3
    ) AS avg_num_trips
    FROM dates
)"""

_GRID = f"""{sql.TRIPS},
grid AS (
    SELECT pickup_community_area, hour(trip_start_timestamp)::INT AS hour_of_day,
        count(*) AS total_trips
    FROM trips WHERE hour_of_day IS NOT NULL GROUP BY ALL
)"""

_ORDER_BY_KEY = "ORDER BY 1 NULLS FIRST"
_TOP_TEN_BY_COUNT = "ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10"


def _count_sql(
    group_key: str, order_clause: str, count_alias: str = "trip_count"
) -> str:
    return f"WITH {sql.TRIPS} SELECT {group_key}, count(*) AS {count_alias} FROM trips GROUP BY 1 {order_clause}"


def daily_trips_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the daily trip counts with a centred seven-day moving average."""
    return demand.daily_trips_moving_avg(
        inputs.trips(spark, data_dir, filtered_on=[START_TIME])
    )


MOVING_AVERAGE_SQL = (
    f"WITH {_TREND} SELECT trip_date, avg_num_trips FROM trend {_ORDER_BY_KEY}"
)


def demand_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten days with the highest demand relative to the moving average."""
    trips = inputs.trips(spark, data_dir, filtered_on=[START_TIME])
    return demand.demand_spike_days(demand.daily_trend(trips))


SPIKE_DAYS_SQL = f"""
WITH {_TREND}
SELECT *, trip_count / avg_num_trips AS lift FROM trend ORDER BY lift DESC, trip_date LIMIT 10
"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by hour of day."""
    return demand.trips_by_hour(inputs.trips(spark, data_dir))


TRIPS_BY_HOUR_SQL = _count_sql(
    "hour(trip_start_timestamp)::INT AS trip_hour", _ORDER_BY_KEY
)


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of week."""
    return demand.trips_by_weekday(inputs.trips(spark, data_dir))


TRIPS_BY_WEEKDAY_SQL = _count_sql(
    "weekday(trip_start_timestamp)::INT + 1 AS day_of_week", _ORDER_BY_KEY
)


def peak_demand_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten hours of the day with the highest demand."""
    return demand.peak_demand_hours(inputs.trips(spark, data_dir))


PEAK_HOURS_SQL = _count_sql(
    "hour(trip_start_timestamp)::INT AS trip_hour", _TOP_TEN_BY_COUNT
)


def top_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten areas with the most pickups."""
    return demand.top_pickup_areas(inputs.trips(spark, data_dir))


TOP_PICKUP_AREAS_SQL = _count_sql("pickup_community_area", _TOP_TEN_BY_COUNT)


def top_dropoff_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten areas with the most drop-offs."""
    return demand.top_dropoff_areas(inputs.trips(spark, data_dir))


TOP_DROPOFF_AREAS_SQL = _count_sql("dropoff_community_area", _TOP_TEN_BY_COUNT)


def high_demand_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten highest-demand pickup areas, ranked by ``total_pickups``."""
    return demand.high_demand_pickups(inputs.trips(spark, data_dir))


HIGH_DEMAND_PICKUPS_SQL = _count_sql(
    "pickup_community_area", _TOP_TEN_BY_COUNT, "total_pickups"
)


def peak_hour_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten busiest combinations of pickup area and peak hour."""
    return demand.peak_hour_hotspots(
        inputs.trips(spark, data_dir, filtered_on=[START_TIME])
    )


PEAK_HOUR_HOTSPOTS_SQL = f"""
WITH {_GRID}
SELECT * FROM grid WHERE hour_of_day BETWEEN 12 AND 20 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""


def area_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three busiest hours for each pickup area."""
    return demand.area_peak_hours(
        inputs.trips(spark, data_dir, filtered_on=[START_TIME])
    )


AREA_PEAK_HOURS_SQL = f"""
WITH {_GRID}
SELECT pickup_community_area,
    row_number() OVER (area ORDER BY total_trips DESC, hour_of_day)::INT AS hour_rank,
    hour_of_day, total_trips, total_trips / sum(total_trips) OVER area AS share
FROM grid WINDOW area AS (PARTITION BY pickup_community_area) QUALIFY hour_rank <= 3
"""
