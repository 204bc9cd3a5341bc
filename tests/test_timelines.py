"""Tests for taxi shifts, idle time and utilization against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import mean
from typing import NamedTuple

import pytest

from curbline.operators import timelines
from tests.support import assert_rows, settings, make_trip, create_typed_trips_df


class Ride(NamedTuple):
    start: datetime
    end: datetime
    trip_id: str
    seconds: int
    pickup: int
    dropoff: int


@pytest.fixture(scope="module")
def cabs():
    """Return sorted rides by taxi ID, skewed toward one taxi and with many tied start times."""
    rng = random.Random(5)
    rides_by_taxi = defaultdict(list)
    for i in range(600):
        slot = rng.choice([10, rng.randrange(2000), rng.randrange(2000)])
        start = datetime(2024, 3, 10) + timedelta(
            seconds=900 * slot + rng.choice([0, 0, 1])
        )
        end = start + timedelta(minutes=rng.choice([0, 0, 0, 15, 15, 45, 600]))
        seconds = rng.choice([1, 900, 2000, 3600, 9000])
        ride = Ride(start, end, f"t{i}", seconds, rng.randrange(4), rng.randrange(4))
        rides_by_taxi[rng.choice(["shared"] * 5 + ["a", "b", "z"])].append(ride)
    return {taxi_id: sorted(rides) for taxi_id, rides in rides_by_taxi.items()}


@pytest.fixture(scope="module")
def trips(spark, cabs):
    rows = [
        make_trip(taxi_id=taxi_id, **ride._asdict())
        for taxi_id, rides in cabs.items()
        for ride in rides
    ]
    invalid_rows = [
        make_trip("no-cab", taxi_id=None),
        make_trip("no-start", None, taxi_id="a"),
    ]
    return create_typed_trips_df(spark, rows + rows[::7] + invalid_rows)


@pytest.mark.parametrize("max_break", [0, 900, 14_400])
def test_shift_sessionization_matches_reference(cabs, trips, max_break):
    expected = []
    for taxi_id, rides in cabs.items():
        shifts = []
        for ride in rides:
            gap_cutoff = ride.start - timedelta(seconds=max_break)
            if not shifts or all(
                prior_ride.end < gap_cutoff for prior_ride in shifts[-1]
            ):
                shifts.append([])
            shifts[-1].append(ride)
        for shift in shifts:
            end = max(ride.end for ride in shift)
            seconds = sum(ride.seconds for ride in shift)
            expected.append(
                (taxi_id, shift[0].start, end, len(shift), seconds, 10.0 * len(shift))
            )
    assert_rows(timelines.sessionize_taxi_shifts(trips, max_break), expected)


@pytest.mark.parametrize("block_trips", [1, 4, 85, 1000])
def test_idle_time_is_independent_of_block_size(spark, cabs, trips, block_trips):
    idle_minutes = defaultdict(list)
    for rides in cabs.values():
        for ride, next_ride in pairwise(rides):
            minutes = (next_ride.start - ride.end) / timedelta(minutes=1)
            if 0 <= minutes <= 240:
                idle_minutes[ride.dropoff, next_ride.pickup].append(minutes)
    expected = [
        (*areas, len(minutes), mean(minutes)) for areas, minutes in idle_minutes.items()
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            timelines.compute_idle_between_trips(trips, block_trips=block_trips),
            expected,
        )


def test_utilization_does_not_double_count_overlapping_trips(cabs, trips):
    busy_seconds, active_taxis = Counter(), Counter()
    for rides in cabs.values():
        busy_timestamps = {
            ride.start + timedelta(seconds=n)
            for ride in rides
            for n in range(ride.seconds)
        }
        seconds_by_hour = Counter(
            ts.replace(minute=0, second=0) for ts in busy_timestamps
        )
        busy_seconds.update(seconds_by_hour)
        active_taxis.update(seconds_by_hour.keys())
    expected = [
        (
            hour,
            active_taxis[hour],
            busy_seconds[hour],
            busy_seconds[hour] / 3600 / active_taxis[hour],
        )
        for hour in busy_seconds
    ]
    assert_rows(timelines.compute_hourly_fleet_utilization(trips), expected)
