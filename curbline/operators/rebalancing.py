"""Fleet rebalancing: reposition empty taxis from surplus areas to deficit areas.

Spark aggregates trips into a net surplus per area and hour. Each hour is then a transportation
problem with one row per area, solved to optimality in its own task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.operators.cleaning import all_present, deduplicate_trips
from curbline.operators.demand import hour_of_day
from curbline.schema import (
    DROPOFF_AREA,
    DROPOFF_POINT,
    PICKUP_AREA,
    PICKUP_POINT,
    ROUTE_COLUMNS,
    START_TIME,
)

EARTH_RADIUS_MILES = 3958.8

_AXES = ("latitude", "longitude")
_HOURS_PER_DAY = 24
_PLAN_SCHEMA = "hour_of_day int, from_area int, to_area int, cabs long, miles double"
# Costs are rounded to integer millionths of a mile so that sums and comparisons are exact.
_COST_PER_MILE = 1e6


def plan_fleet_rebalancing(trips: DataFrame) -> DataFrame:
    """Plan the moves that balance all areas with minimum total mileage for each hour of the day."""
    imbalances = compute_area_surpluses(trips).where(F.col("surplus") != 0)
    # Partition by hour explicitly, or Spark would coalesce this small dataset into a single task.
    hourly_groups = imbalances.repartitionById(_HOURS_PER_DAY, "hour_of_day").groupBy(
        "hour_of_day"
    )
    return hourly_groups.applyInPandas(_plan_hour, _PLAN_SCHEMA)


def compute_area_surpluses(trips: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups per area and start hour, plus each area's mean position."""
    location_cols = (*ROUTE_COLUMNS, *PICKUP_POINT, *DROPOFF_POINT)
    valid_trips = trips.where(all_present(START_TIME, *location_cols)).withColumn(
        "hour_of_day", hour_of_day()
    )
    endpoints = [
        F.struct(
            F.col(area).alias("area"),
            F.col(latitude).alias("latitude"),
            F.col(longitude).alias("longitude"),
            F.lit(delta).alias("surplus"),
        )
        for area, (latitude, longitude), delta in (
            (PICKUP_AREA, PICKUP_POINT, -1),
            (DROPOFF_AREA, DROPOFF_POINT, 1),
        )
    ]
    area_window = Window.partitionBy("area")
    total_stops = F.sum("stops").over(area_window)
    sum_exprs = [F.sum(name).alias(name) for name in ("surplus", *_AXES)]
    return (
        deduplicate_trips(valid_trips, "hour_of_day", *location_cols)
        .select("hour_of_day", F.inline(F.array(*endpoints)))
        .groupBy("hour_of_day", "area")
        .agg(F.count("*").alias("stops"), *sum_exprs)
        .withColumns(
            {axis: F.sum(axis).over(area_window) / total_stops for axis in _AXES}
        )
        .drop("stops")
    )


def solve_min_cost_flow(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the source-to-sink flow matrix that meets all demand at minimum cost.

    Uses successive shortest paths. Total supply must equal total demand, and costs must be
    integer-valued.
    """
    supply, demand = supply.copy(), demand.copy()
    flow = np.zeros(cost.shape, dtype=np.int64)
    while demand.any():
        for sources, sinks in _find_augmenting_paths(
            supply > 0, demand > 0, cost, flow > 0
        ):
            # The bottleneck is zero if an earlier augmentation has already saturated this path.
            forward_edges = (sources, sinks)
            reverse_edges = (sources[:-1], sinks[1:])
            bottleneck = min(
                demand[sinks[0]], supply[sources[-1]], *flow[reverse_edges]
            )
            flow[forward_edges] += bottleneck
            flow[reverse_edges] -= bottleneck
            demand[sinks[0]] -= bottleneck
            supply[sources[-1]] -= bottleneck
    return flow


def _find_augmenting_paths(
    has_supply: np.ndarray,
    has_demand: np.ndarray,
    cost: np.ndarray,
    has_flow: np.ndarray,
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the shortest residual-graph path to each sink with unmet demand, in reverse order."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_demand), np.inf)
    source_pred = np.full(len(has_supply), -1)
    sink_pred = np.full(len(has_demand), -1)
    reverse_cost = np.where(has_flow, -cost, np.inf)

    def relax(candidates: np.ndarray, dist: np.ndarray, pred: np.ndarray) -> bool:
        improved = candidates.min(axis=1) < dist
        pred[improved], dist[improved] = candidates[improved].argmin(
            axis=1
        ), candidates[improved].min(axis=1)
        return improved.any()

    while relax(cost.T + source_dist, sink_dist, sink_pred):
        relax(reverse_cost + sink_dist, source_dist, source_pred)

    for sink in sorted(np.flatnonzero(has_demand), key=sink_dist.item):
        sources, sinks = [], []
        while sink >= 0:
            sinks.append(sink)
            sources.append(sink_pred[sink])
            sink = source_pred[sources[-1]]
        yield sources, sinks


def _plan_hour(areas: pd.DataFrame) -> pd.DataFrame:
    areas = areas.sort_values("area")
    surplus_areas = areas[areas["surplus"] > 0]
    deficit_areas = areas[areas["surplus"] < 0]
    miles = _great_circle_miles(surplus_areas, deficit_areas)
    flow = solve_min_cost_flow(
        surplus_areas["surplus"].to_numpy(),
        -deficit_areas["surplus"].to_numpy(),
        np.rint(miles * _COST_PER_MILE),
    )
    origins, destinations = np.nonzero(flow)
    return pd.DataFrame(
        {
            "hour_of_day": areas["hour_of_day"].iloc[0],
            "from_area": surplus_areas["area"].to_numpy()[origins],
            "to_area": deficit_areas["area"].to_numpy()[destinations],
            "cabs": flow[origins, destinations],
            "miles": miles[origins, destinations],
        }
    )


def _great_circle_miles(
    origins: pd.DataFrame, destinations: pd.DataFrame
) -> np.ndarray:
    """Return the haversine distance matrix, with a row per origin and a column per destination."""
    from_lat, from_lon = (np.radians(origins[[axis]].to_numpy()) for axis in _AXES)
    to_lat, to_lon = (np.radians(destinations[axis].to_numpy()) for axis in _AXES)
    lat_term = np.sin((to_lat - from_lat) / 2) ** 2
    lon_term = np.cos(from_lat) * np.cos(to_lat) * np.sin((to_lon - from_lon) / 2) ** 2
    return (
        2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.clip(lat_term + lon_term, 0, 1)))
    )
