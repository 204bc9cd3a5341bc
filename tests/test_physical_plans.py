"""Check Spark physical plans for scans, shuffles, predicate pushdown and redundant computation."""

import re

import pytest

from curbline.operators.star import trip_fact
from curbline.plans import (
    cleaning,
    congestion,
    demand,
    estimates,
    fleet,
    ingestion,
    inputs,
    profiling,
)
from curbline.plans.warehouse import trip_details
from tests.support import get_physical_plan, settings

# Maximum number of shuffles per query. Shuffles after the first move only aggregated rows,
# except in the three timeline queries at the end.
EXPECTED_SHUFFLES = {
    cleaning.clean_trips: 0,
    profiling.fast_trip_anomalies: 0,
    profiling.trip_summary_stats: 1,
    demand.peak_demand_hours: 1,
    demand.peak_hour_hotspots: 1,
    demand.daily_trips_moving_avg: 2,
    demand.area_peak_hours: 2,
    congestion.top_congested_routes: 1,
    congestion.route_congestion_by_hour: 2,
    congestion.pooling_candidates: 2,
    congestion.route_traffic_matrix: 3,
    ingestion.ingest_api_window: 1,
    fleet.fleet_recommendation: 2,
    fleet.area_flow_balance: 2,
    fleet.taxi_shifts: 3,
    fleet.minimum_fleet_size: 3,
    fleet.fleet_utilization_by_hour: 3,
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_plan_has_one_scan_bounded_shuffles_and_no_joins_or_python_udfs(
    spark, sample_data, query
):
    plan = get_physical_plan(query(spark, sample_data))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian|Python|Pandas", plan)
    assert plan.count("Exchange") <= EXPECTED_SHUFFLES[query]


def test_fact_table_is_built_and_joined_to_dimensions_without_shuffle(
    spark, sample_data
):
    assert "Exchange" not in get_physical_plan(
        trip_fact(inputs.history(spark, sample_data))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            trip_details(spark, sample_data)
        )


@pytest.mark.parametrize(
    ("query", "filters"),
    [
        (
            profiling.fast_trip_anomalies,
            "LessThan(trip_seconds,60), GreaterThan(trip_miles,10.0)",
        ),
        (
            profiling.slow_trip_anomalies,
            "GreaterThan(trip_seconds,3600), LessThan(trip_miles,1.0)",
        ),
        (congestion.route_congestion_by_hour, "GreaterThan(trip_seconds,0)"),
    ],
)
def test_filters_are_pushed_down_to_parquet_scan(spark, sample_data, query, filters):
    assert (
        filters
        in get_physical_plan(query(spark, sample_data)).split("PushedFilters")[1]
    )


@pytest.mark.parametrize(
    ("query", "measures"),
    [
        (demand.top_pickup_areas, set()),
        (estimates.approx_trip_quantiles, {"trip_miles", "trip_seconds"}),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_data, query, measures):
    read_schema = get_physical_plan(query(spark, sample_data)).split("ReadSchema")[1]
    base_columns = {
        "pickup_community_area",
        "fare",
        "tips",
        "tolls",
        "extras",
        "payment_type",
        "company",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == base_columns | measures


def test_timestamp_used_in_filter_and_group_by_is_parsed_once(spark, sample_data):
    plan = get_physical_plan(demand.daily_trips_moving_avg(spark, sample_data))
    assert plan.count(" as timestamp_ntz)") == 1
