"""Graph queries on the network of routes between areas."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import network
from curbline.plans import inputs
from curbline.plans import shared_sql as sql

_RIDES = f"""{sql.TRIPS},
rides AS (
    SELECT pickup_community_area AS origin, dropoff_community_area AS destination,
        trip_seconds, trip_miles
    FROM trips
),
city_rides AS (
    SELECT * FROM rides
    WHERE origin <> destination AND 0 NOT IN (origin, destination) AND trip_seconds > 0
)"""


def area_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's steady-state cab share (PageRank over trips) and its pickup share."""
    return network.compute_area_steady_state(inputs.trips(spark, data_dir))


# An area's steady-state share is proportional to its expected visits between random restarts.
STEADY_STATE_SQL = f"""
WITH RECURSIVE {_RIDES},
moves AS MATERIALIZED (
    SELECT origin, destination, count(*) AS trips,
        0.85 * count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
    FROM rides GROUP BY origin, destination
),
visits(step, area, amount) AS (
    SELECT 0, area, 1::DOUBLE
    FROM (SELECT DISTINCT unnest([origin, destination]) AS area FROM moves)
    UNION ALL
    SELECT step + 1, destination, sum(amount * chance)
    FROM visits JOIN moves ON origin = area WHERE step < 200 GROUP BY ALL
)
SELECT area AS community_area,
    (SELECT sum(if(origin = area, trips, 0)) / sum(trips) FROM moves) AS pickup_share,
    total / sum(total) OVER () AS steady_share
FROM (SELECT area, sum(amount) AS total FROM visits GROUP BY area)
"""


def fastest_area_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all-pairs shortest paths between areas by travel time to identify faster detours."""
    return network.find_fastest_area_paths(inputs.trips(spark, data_dir))


FASTEST_PATHS_SQL = f"""
WITH RECURSIVE {_RIDES},
links AS MATERIALIZED (
    SELECT origin, destination, avg(trip_seconds) AS seconds
    FROM city_rides GROUP BY origin, destination HAVING count(*) >= 5
),
links_or_stay AS MATERIALIZED (FROM links UNION SELECT destination, destination, 0 FROM links),
reach(hops, from_area, to_area, seconds) AS (
    SELECT 1, * FROM links
    UNION ALL
    SELECT hops + 1, from_area, destination, min(reach.seconds + onward.seconds)
    FROM reach JOIN links_or_stay AS onward ON origin = to_area
    WHERE hops < (SELECT count(DISTINCT origin) FROM links) GROUP BY ALL
)
SELECT from_area, to_area, min(seconds) AS best_seconds,
    min(seconds) FILTER (hops = 1) AS direct_seconds
FROM reach WHERE from_area <> to_area GROUP BY ALL
"""


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into zones: the connected components of the graph of congested routes."""
    return network.find_congestion_zones(inputs.trips(spark, data_dir))


CONGESTION_ZONES_SQL = f"""
WITH RECURSIVE {_RIDES},
congested AS MATERIALIZED (
    SELECT origin, destination FROM city_rides WHERE trip_miles > 0 GROUP BY origin, destination
    HAVING count(*) >= 5 AND avg((trip_seconds / trip_miles > 300)::INT) > 0.5
),
links AS MATERIALIZED (FROM congested UNION SELECT destination, origin FROM congested),
reach(community_area, other) AS (
    FROM links
    UNION
    SELECT community_area, destination FROM reach JOIN links ON origin = other
)
SELECT community_area, min(other) AS zone_id, count(*) AS zone_size FROM reach GROUP BY ALL
"""
