"""Approximate queries that accept a small, bounded error to reduce shuffle size."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import sketches
from curbline.operators.cleaning import fill_outside_areas
from curbline.plans import inputs
from curbline.schema import START_TIME


def approx_active_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cab counts by area and day, with totals over both dimensions."""
    history = inputs.history(spark, data_dir, filtered_on=[START_TIME])
    return sketches.approx_active_taxis(fill_outside_areas(history))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and upper percentiles of fare, distance and duration per pickup area."""
    return sketches.approx_trip_quantiles(inputs.trips(spark, data_dir))


def approx_route_pace_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th-percentile seconds per mile on every route."""
    return sketches.approx_route_pace_quantiles(inputs.trips(spark, data_dir))


def approx_heavy_tract_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: routes between census tracts that account for at least 0.1% of trips."""
    return sketches.find_frequent_tract_routes(inputs.history(spark, data_dir))


HEAVY_TRACT_ROUTES_SQL = """
SELECT pickup_census_tract, dropoff_census_tract, count(*) AS estimated_trips
FROM taxi_trips WHERE pickup_census_tract IS NOT NULL AND dropoff_census_tract IS NOT NULL
GROUP BY 1, 2 QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""
