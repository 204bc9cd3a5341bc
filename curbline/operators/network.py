"""Graph analysis of community areas, with trips aggregated into one edge per route."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators import graphs
from curbline.operators.congestion import (
    CONGESTED_PACE,
    changes_area,
    is_metered,
    pace,
    stays_in_city,
)
from curbline.schema import DROPOFF_AREA, PICKUP_AREA
from curbline.storage.workspace import checkpoint

# Minimum sample size for a route to be representative of its road conditions.
MIN_LINK_TRIPS = 5


def compute_area_steady_state(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each area's steady-state share of taxis (PageRank) and its share of pickups.

    With probability ``damping`` a taxi takes a trip that starts in its area; otherwise it moves to
    a random area. An area whose steady-state share is below its pickup share is undersupplied.
    """
    edges = checkpoint(_aggregate_edges(trips, F.count("*").alias("weight")))
    pickups = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("pickups")
    )
    total_pickups = edges.agg(F.sum("weight")).scalar()
    return (
        graphs.pagerank(edges, damping)
        .join(pickups, "node", "left")
        .select(
            F.col("node").alias("community_area"),
            (F.zeroifnull("pickups") / total_pickups).alias("pickup_share"),
            F.col("share").alias("steady_share"),
        )
    )


def find_fastest_area_paths(
    trips: DataFrame, min_trips: int = MIN_LINK_TRIPS
) -> DataFrame:
    """Return shortest-path and direct travel times between city areas, using observed routes."""
    valid_trips = trips.filter(
        changes_area() & stays_in_city() & (F.col("trip_seconds") > 0)
    )
    routes = _aggregate_edges(
        valid_trips, F.avg("trip_seconds").alias("length"), F.count("*").alias("trips")
    )
    edges = checkpoint(routes.filter(F.col("trips") >= min_trips).drop("trips"))
    fastest_paths = graphs.shortest_paths(edges).toDF(
        "from_area", "to_area", "best_seconds"
    )
    direct_routes = edges.toDF("from_area", "to_area", "direct_seconds")
    return fastest_paths.join(direct_routes, ["from_area", "to_area"], "left")


def find_congestion_zones(
    trips: DataFrame,
    min_trips: int = MIN_LINK_TRIPS,
    congested_pace: float = CONGESTED_PACE,
) -> DataFrame:
    """Group city areas connected by routes where most trips are slower than ``congested_pace``."""
    metered_trips = trips.filter(changes_area() & stays_in_city() & is_metered())
    slow_trip_count = F.count_if(pace() > congested_pace)
    is_congested = (F.count("*") >= min_trips) & (slow_trip_count * 2 > F.count("*"))
    edges = checkpoint(
        _aggregate_edges(metered_trips, is_congested.alias("congested")).filter(
            "congested"
        )
    )
    zones = checkpoint(
        graphs.connected_components(edges).toDF("community_area", "zone_id")
    )
    zone_sizes = zones.groupBy("zone_id").agg(F.count("*").alias("zone_size"))
    return zones.join(zone_sizes, "zone_id").select(
        "community_area", "zone_id", "zone_size"
    )


def _aggregate_edges(trips: DataFrame, *agg_exprs: Column) -> DataFrame:
    endpoints = F.col(PICKUP_AREA).alias("source"), F.col(DROPOFF_AREA).alias("target")
    return trips.groupBy(*endpoints).agg(*agg_exprs)
