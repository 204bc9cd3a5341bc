"""Find the minimum fleet that serves each day's trips on time, allowing empty drives in between.

Each drop-off matched to a later pickup saves one cab, so the minimum fleet follows from a maximum
bipartite matching (Vazifeh et al., 2018). Trips with the same areas and times are interchangeable,
so Spark groups and counts them. A single task solves each day's matching on those counts and
assigns ranges of cab numbers, which Spark then joins back to the individual trips.
"""

import heapq
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import epoch_seconds
from curbline.operators.cleaning import deduplicate_trips, fill_outside_areas
from curbline.schema import (
    DROPOFF_AREA,
    END_TIME,
    PICKUP_AREA,
    ROUTE_COLUMNS,
    START_TIME,
    TIME_COLUMNS,
)
from curbline.storage.workspace import staged

_TRIP_GROUP_KEYS = ["trip_date", "start", "origin", "end", "destination"]
_RUN_COLUMNS = ["first_seat", "first_cab", "cabs"]
_RUNS_SCHEMA = ", ".join(
    [
        "trip_date date",
        *(f"{name} bigint" for name in _TRIP_GROUP_KEYS[1:] + _RUN_COLUMNS),
    ]
)


def cab_dispatch_schedule(trips: DataFrame) -> DataFrame:
    """Assign trips to the fewest cabs, returning ``trip_id``, ``trip_date`` and ``cab_no``.

    Cab numbers start at 1 on each date. A cab must reach a pickup strictly before its start time.
    Empty travel time is zero within an area and otherwise the median of the route's positive trip
    durations; routes without any cannot be driven empty. Trips are deduplicated, and those with a
    null timestamp or an end before their start are excluded.
    """
    valid_trips = fill_outside_areas(trips.where(F.col(END_TIME) >= F.col(START_TIME)))
    unique_trips = staged(
        deduplicate_trips(
            valid_trips, *TIME_COLUMNS, *ROUTE_COLUMNS, "trip_seconds"
        ).select(
            "trip_id",
            "trip_seconds",
            F.col(START_TIME).cast("date").alias("trip_date"),
            epoch_seconds(F.col(START_TIME)).alias("start"),
            epoch_seconds(F.col(END_TIME)).alias("end"),
            F.col(PICKUP_AREA).cast("long").alias("origin"),
            F.col(DROPOFF_AREA).cast("long").alias("destination"),
        )
    )
    travel_times = (
        unique_trips.where(
            (F.col("trip_seconds") > 0) & (F.col("origin") != F.col("destination"))
        )
        .groupBy("origin", "destination")
        .agg(F.median("trip_seconds").alias("seconds"))
    )
    dropoff_areas = unique_trips.select(
        "trip_date", F.col("destination").alias("origin")
    ).distinct()
    # Daily counts are small but expensive to process, so AQE must not coalesce their partitions.
    n_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trip_groups, travel_times = (
        df.repartition(n_partitions, "trip_date").groupBy("trip_date")
        for df in (
            unique_trips.groupBy(_TRIP_GROUP_KEYS).count(),
            staged(dropoff_areas.join(travel_times, "origin")),
        )
    )
    assignments = (
        trip_groups.cogroup(travel_times)
        .applyInPandas(_plan_day, _RUNS_SCHEMA)
        .withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("cabs") - 1)))
        .withColumn("seat", F.col("first_seat") + F.col("nth"))
        .withColumn("cab_no", F.col("first_cab") + F.col("nth"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(_TRIP_GROUP_KEYS).orderBy("trip_id")
    )
    assigned_trips = unique_trips.withColumn("seat", row_number).join(
        assignments, [*_TRIP_GROUP_KEYS, "seat"]
    )
    return assigned_trips.select("trip_id", "trip_date", "cab_no")


def _plan_day(kinds: pd.DataFrame, drives: pd.DataFrame) -> pd.DataFrame:
    """Assign runs of consecutive cab numbers to one day's trip groups.

    ``kinds`` holds the trip count per group and ``drives`` the travel time per route. A trip's
    ``seat`` is its 1-based row number within its group.
    """
    kinds = kinds.sort_values(_TRIP_GROUP_KEYS, ignore_index=True)
    pickups, pickup_ids = np.unique(
        kinds[["start", "origin"]], axis=0, return_inverse=True
    )
    dropoffs, dropoff_ids = np.unique(
        kinds[["destination", "end"]], axis=0, return_inverse=True
    )
    areas = np.union1d(pickups[:, 1], dropoffs[:, 0])
    travel_seconds = drives.pivot(
        index="destination", columns="origin", values="seconds"
    )
    travel_seconds = travel_seconds.reindex(index=areas, columns=areas)
    travel_seconds = travel_seconds.to_numpy(float, na_value=np.inf, copy=True)
    np.fill_diagonal(travel_seconds, 0)

    # Encode drop-offs as one sorted array of (area, time) keys, with a disjoint range per area.
    min_start = pickups[0, 0]
    area_offsets = np.arange(len(areas)) * (dropoffs[:, 1].max() - min_start + 1)
    dropoff_keys = (
        area_offsets[areas.searchsorted(dropoffs[:, 0])] + dropoffs[:, 1] - min_start
    )
    pickup_areas = areas.searchsorted(pickups[:, 1])

    def find_cutoffs(pickup: int) -> np.ndarray:
        deadlines = (
            pickups[pickup, 0] - min_start - travel_seconds[pickup_areas[pickup]]
        )
        return dropoff_keys.searchsorted(area_offsets + np.maximum(deadlines, 0))

    group_sizes = kinds["count"]
    solver = _MaxFlowSolver(
        group_sizes.groupby(dropoff_ids).sum(),
        dropoff_keys.searchsorted(area_offsets),
        find_cutoffs,
    )
    for pickup, demand in group_sizes.groupby(pickup_ids).sum().items():
        solver.serve(pickup, demand)
    runs = _assign_cab_numbers(
        pickup_ids.tolist(), dropoff_ids.tolist(), group_sizes.tolist(), solver.sent
    )
    runs = pd.DataFrame(runs, columns=["kind", *_RUN_COLUMNS])
    return runs.join(kinds, "kind")[_TRIP_GROUP_KEYS + _RUN_COLUMNS]


class _MaxFlowSolver:
    """Compute the maximum flow of cabs from drop-offs to pickups using augmenting paths.

    Drop-offs are indexed by area and time, and ``area_starts`` holds each area's first index. Given
    a pickup, ``find_cutoffs`` returns the first index in each area that is too late to serve it.
    """

    def __init__(
        self,
        cabs: pd.Series,
        area_starts: np.ndarray,
        find_cutoffs: Callable[[int], np.ndarray],
    ):
        self.sent = [Counter() for _ in cabs]
        self._spare = cabs.to_numpy(copy=True)
        self._hopeless = area_starts
        self._reach = find_cutoffs

    def serve(self, pickup: int, demand: int) -> None:
        """Route up to ``demand`` cabs to a pickup without reducing the flow to earlier pickups."""
        while demand and (path := self._search(pickup)):
            source_dropoff = path[0][0]
            reverse_edges = [
                (dropoff, target) for (_, target), (dropoff, _) in zip(path, path[1:])
            ]
            bottleneck = min(
                demand,
                self._spare[source_dropoff],
                *(self.sent[d][p] for d, p in reverse_edges),
            )
            for dropoff, target in path:
                self.sent[dropoff][target] += bottleneck
            for dropoff, target in reverse_edges:
                self.sent[dropoff] -= {target: bottleneck}
            self._spare[source_dropoff] -= bottleneck
            demand -= bottleneck

    def _search(self, target_pickup: int) -> list[tuple[int, int]]:
        """Find an augmenting path of (drop-off, pickup) edges from a spare cab to ``target_pickup``.

        Returns an empty list if there is none. Drop-offs visited by a failed search can never lead
        to a spare cab, so they are pruned from later searches.
        """
        visited_until = self._hopeless
        parents = {target_pickup: None}
        heap = [-target_pickup]
        while heap:
            pickup = -heapq.heappop(heap)
            new_counts = np.maximum(self._reach(pickup) - visited_until, 0)
            visited_until = visited_until + new_counts
            dropoffs = np.repeat(
                visited_until - new_counts.cumsum(), new_counts
            ) + np.arange(new_counts.sum())
            if len(available := dropoffs[self._spare[dropoffs] > 0]):
                path = [(available[-1], pickup)]
                while edge := parents[path[-1][1]]:
                    path.append(edge)
                return path
            for dropoff in dropoffs.tolist():
                for matched_pickup in self.sent[dropoff]:
                    if matched_pickup not in parents:
                        parents[matched_pickup] = dropoff, pickup
                        heapq.heappush(heap, -matched_pickup)
        self._hopeless = visited_until
        return []


def _assign_cab_numbers(
    pickup_ids: list[int],
    dropoff_ids: list[int],
    group_sizes: list[int],
    flow: list[Counter],
) -> Iterator[tuple[int, int, int, int]]:
    """Propagate runs of cab numbers through the trip groups, which must be sorted by start time."""
    incoming_runs = [[] for _ in range(max(pickup_ids) + 1)]
    next_cab_no = 1
    for group_id, (pickup, dropoff, size) in enumerate(
        zip(pickup_ids, dropoff_ids, group_sizes, strict=True)
    ):
        n_assigned = 0
        while n_assigned < size:
            if not incoming_runs[pickup]:
                incoming_runs[pickup].append(
                    range(next_cab_no, next_cab_no + size - n_assigned)
                )
                next_cab_no += size - n_assigned
            run = incoming_runs[pickup].pop()
            run, remainder = run[: size - n_assigned], run[size - n_assigned :]
            if remainder:
                incoming_runs[pickup].append(remainder)
            yield group_id, n_assigned + 1, run.start, len(run)
            n_assigned += len(run)
            while run and flow[dropoff]:
                next_pickup, cabs = flow[dropoff].popitem()
                if cabs > len(run):
                    flow[dropoff][next_pickup] = cabs - len(run)
                incoming_runs[next_pickup].append(run[:cabs])
                run = run[cabs:]
