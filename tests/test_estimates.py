"""Test that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from curbline.functions.times import timestamp_ntz_literal
from curbline.operators import sketches
from curbline.plans import estimates
from curbline.plans import shared_sql as sql
from curbline.schema import PICKUP_AREA, START_TIME
from tests.support import assert_rows, collect_rows, run_sql


def assert_quantiles(result, exact, probabilities, rank_error):
    """Assert that approximate quantiles are within ``rank_error`` of their exact ranks.

    ``result`` rows hold two keys, a count and the quantiles. ``exact`` rows hold the same
    keys and a sorted list of all values.
    """
    groups = {row[:2]: row[2] for row in collect_rows(exact)}
    rows = collect_rows(result)
    assert_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        values, tolerance = groups[row[:2]], rank_error * row[2] + 1
        assert list(row[3:]) == sorted(row[3:])
        for probability, estimate in zip(probabilities, row[3:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )


def test_trip_quantiles(spark, any_data):
    query = f"""
        WITH {sql.TRIPS}
        SELECT pickup_community_area, measure, list(value ORDER BY value)
        FROM (UNPIVOT trips ON fare, trip_miles, trip_seconds INTO NAME measure VALUE value)
        GROUP BY ALL"""
    result = estimates.approx_trip_quantiles(spark, any_data)
    assert_quantiles(result, run_sql(query, any_data), (0.5, 0.9, 0.99), 0.001)


def test_pace_quantiles(spark, any_data):
    query = f"""
        WITH {sql.TRIPS}
        SELECT COLUMNS('_area$'), list_sort(list(trip_seconds / trip_miles)) FROM trips
        WHERE pickup_community_area <> dropoff_community_area
            AND trip_seconds > 0 AND trip_miles > 0
        GROUP BY ALL"""
    result = estimates.approx_route_pace_quantiles(spark, any_data)
    assert_quantiles(result, run_sql(query, any_data), (0.5, 0.9), 0.01)


def test_small_fleet_count_is_exact(spark, any_data):
    query = f"""
        WITH {sql.UNIQUE_TRIPS}
        SELECT trip_start_timestamp::DATE AS day, pickup_community_area, count(DISTINCT taxi_id)
        FROM unique_trips WHERE day IS NOT NULL AND taxi_id IS NOT NULL GROUP BY CUBE (1, 2)"""
    assert_rows(
        estimates.approx_active_taxis(spark, any_data), run_sql(query, any_data)
    )


def test_large_fleet_estimate_is_accurate_and_independent_of_order_and_duplicates(
    spark,
):
    trips = spark.range(200_000).select(
        F.col("id").cast("string").alias("taxi_id"),
        timestamp_ntz_literal("2024-01-01").alias(START_TIME),
        (F.col("id") % 2).cast("int").alias(PICKUP_AREA),
    )
    counts = collect_rows(sketches.approx_active_taxis(trips))
    assert len(counts) == 6
    for _, area, taxi_count in counts:
        assert abs(taxi_count / (200_000 if area is None else 100_000) - 1) < 0.03
    assert_rows(sketches.approx_active_taxis(trips.union(trips).repartition(3)), counts)


def test_sketches_stay_within_error_bound_when_partitions_exceed_merge_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_MERGE_LANES", 3)
    trips = spark.range(0, 400_000, numPartitions=10).select(
        F.lit(8).alias(PICKUP_AREA),
        F.col("id").alias("fare"),
        F.lit(None).alias("tips"),
    )
    [row] = sketches.approx_trip_quantiles(trips, ["fare", "tips"]).collect()
    assert row[:3] == (8, "fare", 400_000)
    assert row[3:] == pytest.approx((200_000, 360_000, 396_000), abs=400)
