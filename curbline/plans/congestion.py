"""Queries on congestion by hour and route, and on traffic between areas."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import congestion, heatmap
from curbline.plans import inputs
from curbline.plans import shared_sql as sql
from curbline.schema import START_TIME

# The highest-demand pickup area, which has a dedicated route report.
WATCHED_AREA = 76

_ROUTE = "pickup_community_area, dropoff_community_area"
_IS_CROSS_AREA = "pickup_community_area <> dropoff_community_area"
_IN_CITY = f"0 NOT IN ({_ROUTE})"


def _hourly_duration_sql(seconds_per_unit: int) -> str:
    return f"""
    WITH {sql.TRIPS}
    SELECT hour(trip_start_timestamp)::INT AS hour_of_day,
        sum(trip_seconds) / count(trip_seconds) / {seconds_per_unit} AS avg_duration_minutes
    FROM trips GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"""


def _route_pace_sql(trips: str = "true", routes: str = "true") -> str:
    return f"""
    WITH {sql.TRIPS},
    routes AS (
        SELECT {_ROUTE}, count(*) AS trips,
            avg(trip_seconds / nullif(trip_miles, 0)) AS avg_duration_per_mile
        FROM trips WHERE {_IS_CROSS_AREA} AND {trips} GROUP BY ALL
    )
    SELECT * EXCLUDE (trips) FROM routes WHERE trips > 1000 AND {routes}
    ORDER BY 3 DESC NULLS LAST, 1, 2"""


def avg_duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration for each hour of the day, in seconds."""
    return congestion.avg_duration_by_hour(inputs.trips(spark, data_dir))


HOURLY_SECONDS_SQL = _hourly_duration_sql(1)


def avg_duration_by_hour_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip duration for each hour of the day, in minutes."""
    return congestion.avg_duration_by_hour(
        inputs.trips(spark, data_dir), in_minutes=True
    )


HOURLY_MINUTES_SQL = _hourly_duration_sql(60)


def route_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean seconds per mile for each frequently travelled route."""
    return congestion.route_congestion(inputs.trips(spark, data_dir))


ROUTE_PACE_SQL = _route_pace_sql()


def top_congested_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten slowest frequently travelled routes."""
    return congestion.top_congested_routes(inputs.trips(spark, data_dir))


SLOWEST_ROUTES_SQL = f"{ROUTE_PACE_SQL} LIMIT 10"


def top_congested_routes_in_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten slowest frequently travelled routes within the city."""
    return congestion.top_congested_routes(
        inputs.trips(spark, data_dir), exclude_outside=True
    )


SLOWEST_CITY_ROUTES_SQL = f"{_route_pace_sql(trips=_IN_CITY)} LIMIT 10"


def congested_routes_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the frequent routes from the busiest area that average over five minutes per mile."""
    return congestion.congested_routes_from(inputs.trips(spark, data_dir), WATCHED_AREA)


WATCHED_AREA_ROUTES_SQL = _route_pace_sql(
    trips=f"pickup_community_area = {WATCHED_AREA}",
    routes="avg_duration_per_mile > 300",
)


def route_congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's hourly pace with its overall mean pace."""
    return congestion.route_congestion_by_hour(
        inputs.trips(spark, data_dir, filtered_on=[START_TIME])
    )


HOURLY_ROUTE_PACE_SQL = f"""
WITH {sql.TRIPS},
rides AS (
    SELECT {_ROUTE}, hour(trip_start_timestamp)::INT AS hour_of_day,
        trip_seconds / trip_miles AS pace, avg(pace) OVER (PARTITION BY {_ROUTE}) AS usual_pace
    FROM trips
    WHERE {_IS_CROSS_AREA} AND hour_of_day IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0
        AND NOT {sql.IS_FAST} AND NOT {sql.IS_SLOW}
)
SELECT {_ROUTE}, hour_of_day, count(*) AS total_trips, avg(pace) AS avg_duration_per_mile,
    avg(pace / usual_pace) AS congestion_index
FROM rides GROUP BY ALL
"""


def route_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full origin-destination matrix to show route volume and directional imbalance."""
    return congestion.route_traffic_matrix(inputs.trips(spark, data_dir))


TRAFFIC_MATRIX_SQL = f"""
WITH {sql.TRIPS},
routes(origin, destination, trips, miles) AS (
    SELECT {_ROUTE}, count(*), sum(trip_miles) FROM trips GROUP BY ALL
)
SELECT forth.origin AS pickup_community_area, forth.destination AS dropoff_community_area,
    forth.trips AS total_trips, coalesce(back.trips, 0) AS return_trips,
    forth.trips / sum(forth.trips) OVER (PARTITION BY forth.origin) AS pickup_share,
    forth.miles AS total_miles
FROM routes AS forth
LEFT JOIN routes AS back ON back.origin = forth.destination AND back.destination = forth.origin
"""


def pooling_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cabs saved by pooling peak-hour trips that share a route and a start time bucket."""
    return congestion.pooling_candidates(
        inputs.trips(spark, data_dir, filtered_on=[START_TIME])
    )


POOLING_SQL = f"""
WITH {sql.TRIPS},
riders AS (
    SELECT {_ROUTE}, count(*) OVER together AS party, row_number() OVER together AS seat
    FROM trips
    WHERE {_IS_CROSS_AREA} AND {_IN_CITY} AND hour(trip_start_timestamp) BETWEEN 12 AND 20
    WINDOW together AS (
        PARTITION BY {_ROUTE}, time_bucket(INTERVAL 15 MINUTE, trip_start_timestamp)
    )
)
SELECT {_ROUTE}, count(*) AS total_trips, count(*) FILTER (party > 1) AS poolable_trips,
    count(*) FILTER (seat % 2 = 0) AS cabs_saved
FROM riders GROUP BY ALL
"""


def congestion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cab time and pace by grid cell and hour by tracing trips across the grid."""
    return heatmap.build_congestion_heatmap(
        inputs.history(spark, data_dir, filtered_on=[START_TIME])
    )


# Split each trip's line at grid boundaries and assign each segment to the cell of its midpoint.
HEATMAP_SQL = f"""
WITH {sql.UNIQUE_TRIPS},
lines AS (
    SELECT trip_id, hour(trip_start_timestamp)::INT AS hour_of_day, trip_seconds, trip_miles,
        100 * pickup_centroid_latitude AS y0, 100 * dropoff_centroid_latitude AS y1,
        100 * pickup_centroid_longitude AS x0, 100 * dropoff_centroid_longitude AS x1
    FROM unique_trips
    WHERE hour_of_day IS NOT NULL AND trip_seconds > 0 AND trip_miles > 0
        AND NOT {sql.IS_FAST} AND NOT {sql.IS_SLOW}
        AND abs(y0) <= 9000 AND abs(y1) <= 9000 AND abs(x0) <= 18000 AND abs(x1) <= 18000
),
cuts AS (
    SELECT *, unnest(
        [0::DOUBLE, 1]
        || [(y - y0) / (y1 - y0)
            FOR y IN range(floor(least(y0, y1))::INT + 1, ceil(greatest(y0, y1))::INT)]
        || [(x - x0) / (x1 - x0)
            FOR x IN range(floor(least(x0, x1))::INT + 1, ceil(greatest(x0, x1))::INT)]
    ) AS cut
    FROM lines
),
pieces AS (SELECT *, lead(cut) OVER (PARTITION BY trip_id ORDER BY cut) - cut AS part FROM cuts)
SELECT floor(y0 + (cut + part / 2) * (y1 - y0))::INT AS lat_cell,
    floor(x0 + (cut + part / 2) * (x1 - x0))::INT AS lon_cell, hour_of_day, count(*) AS total_trips,
    sum(part * trip_seconds) AS cab_seconds, sum(part * trip_miles) AS cab_miles,
    cab_seconds / cab_miles AS seconds_per_mile
FROM pieces WHERE part >= 1e-9 GROUP BY 1, 2, 3
"""
