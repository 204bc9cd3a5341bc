"""Test that published analyses share warehouse scans. All trips are synthetic."""

import re
from dataclasses import replace
from datetime import datetime

import pytest

from curbline import jobs
from curbline.jobs.publish import STANDARD_ANALYSES, AnalysisSources
from curbline.operators import demand
from curbline.plans import inputs
from curbline.plans.reports import ANALYSIS_SQL
from curbline.schema import FEED_SCHEMA, TRIP_SCHEMA
from curbline.warehouse.store import write_warehouse
from tests.support import (
    ID_COLUMNS,
    assert_matches_sql,
    assert_rows,
    with_read_counter,
    create_df,
    get_physical_plan,
    record,
    settings,
    make_trip,
    create_typed_trips_df,
    write_dataset,
)

UNMETERED_TRIPS = [
    make_trip("unmetered", None, None, seconds=None, miles=None, pickup=None)
] * 1001

BOUNDARY_TRIPS = [
    *UNMETERED_TRIPS,
    *[make_trip("just-too-rare", dropoff=9)] * 1000,
    *[make_trip("frequent", datetime(2024, 1, 2, 12), seconds=900)] * 995,
    *(
        make_trip("banded", miles=miles)
        for miles in (None, -1.0, 0.0, 1.0, 5.0, 5.5, 10.0, 10.5)
    ),
    make_trip("untimed", seconds=None),
    make_trip("fast", datetime(2023, 12, 31, 23, 59, 59), seconds=59, miles=11.0),
    make_trip("slow", datetime(2024, 1, 1), seconds=2**31 - 1, miles=0.5),
    make_trip("last", datetime(2024, 4, 11, 23, 59, 59), fare=-3.0),
    make_trip("late", datetime(2024, 4, 12), None, seconds=2**31 - 1, fare=80.0),
]


def test_standard_analyses_scan_fact_table_four_times(spark, tmp_path):
    star_schema = write_warehouse(
        create_typed_trips_df(spark, BOUNDARY_TRIPS), tmp_path
    )
    rows_read = spark.sparkContext.accumulator(0)
    sources = AnalysisSources(
        replace(star_schema, trips=with_read_counter(star_schema.trips, rows_read))
    )
    for analysis in STANDARD_ANALYSES.values():
        assert analysis(sources).collect()
    assert rows_read.value == 4 * len(BOUNDARY_TRIPS)


def test_publishing_does_not_sort_stored_history_again(spark, tmp_path):
    history = create_df(
        spark,
        [make_trip(None), *(make_trip(f"t{n}") for n in range(200))] * 2,
        TRIP_SCHEMA,
    )
    feed = create_df(
        spark, [record(n, f"t{n}", miles=7.0) for n in range(0, 210, 3)], FEED_SCHEMA
    )
    updated = jobs.update_warehouse(feed, tmp_path / "warehouse", history)

    def check_plan_and_select_miles(sources):
        plan_above_history_scan = re.search(
            "(?s)LeftAnti(.*?)FileScan", get_physical_plan(sources.trips)
        )[1]
        assert "Sort" not in plan_above_history_scan
        return sources.trips.select("trip_id", "trip_miles")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        paths = tmp_path / "warehouse", tmp_path / "results"
        results = jobs.publish_analyses(
            spark, *paths, analyses={"miles": check_plan_and_select_miles}
        )
    assert_rows(results["miles"], updated.trips.select("trip_id", "trip_miles"))


@pytest.mark.parametrize(
    "history", [BOUNDARY_TRIPS, UNMETERED_TRIPS, []], ids=["edges", "nulls", "empty"]
)
def test_shared_scan_results_match_reference_sql(spark, tmp_path, history):
    data_dir = write_dataset(tmp_path / "data", taxi_trips=history)
    trips = inputs.history(spark, data_dir)
    results = jobs.publish_analyses(
        spark, tmp_path / "warehouse", tmp_path / "results", trips
    )
    for name, statement in ANALYSIS_SQL.items():
        assert_matches_sql(results[name].drop(*ID_COLUMNS), statement, data_dir)


def test_default_preaggregation_preserves_counts_by_area_weekday_and_hour(spark):
    trips = create_typed_trips_df(spark, BOUNDARY_TRIPS)
    for aggregate in (
        demand.demand_grid,
        demand.trips_by_weekday,
        demand.top_dropoff_areas,
    ):
        assert_rows(aggregate(demand.preaggregate(trips)), aggregate(trips))
