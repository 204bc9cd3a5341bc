"""Test the dispatch schedule against a maximum bipartite matching of individual trips."""

from collections import defaultdict
from itertools import pairwise
from statistics import median

from curbline.plans import shared_sql as sql
from curbline.plans.fleet import cab_dispatch_schedule
from tests.support import collect_rows, run_sql

RIDES_SQL = f"""
WITH {sql.UNIQUE_TRIPS}
SELECT epoch(trip_start_timestamp) AS began, epoch(trip_end_timestamp) AS ended,
    pickup_community_area, dropoff_community_area, trip_seconds, trip_start_timestamp::DATE, trip_id
FROM unique_trips WHERE ended >= began ORDER BY began"""


def min_fleet_size(trips, can_follow):
    predecessors = [
        [i for i, prev in enumerate(trips) if can_follow(prev, trip)] for trip in trips
    ]
    successors = {}

    def try_augment(trip, visited):
        for prev in sorted(predecessors[trip], key=successors.__contains__):
            if prev not in visited:
                visited.add(prev)
                if prev not in successors or try_augment(successors[prev], visited):
                    successors[prev] = trip
                    return True
        return False

    return sum(not try_augment(trip, set()) for trip in range(len(trips)))


def test_schedule_serves_all_trips_on_time_with_minimum_fleet(spark, any_data):
    trips = collect_rows(run_sql(RIDES_SQL, any_data))
    schedule = collect_rows(cab_dispatch_schedule(spark, any_data))
    cab_by_trip = {(day, trip_id): cab_no for trip_id, day, cab_no in schedule}
    assert len(schedule) == len(trips)

    durations = defaultdict(list)
    cabs_by_day = defaultdict(lambda: defaultdict(list))
    for *trip, seconds, day, trip_id in trips:
        cabs_by_day[day][cab_by_trip[day, trip_id]].append(trip)
        if seconds and seconds > 0:
            durations[tuple(trip[2:])].append(seconds)
    travel_times = {route: median(seconds) for route, seconds in durations.items()}

    def can_follow(first, second):
        travel_time = (
            0
            if first[3] == second[2]
            else travel_times.get((first[3], second[2]), float("inf"))
        )
        return first[1] + travel_time < second[0]

    for cabs in cabs_by_day.values():
        assert all(
            can_follow(*pair) for chain in cabs.values() for pair in pairwise(chain)
        )
        min_cabs = min_fleet_size(
            sorted(trip for chain in cabs.values() for trip in chain), can_follow
        )
        assert sorted(cabs) == list(range(1, min_cabs + 1))
