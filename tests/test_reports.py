"""Test the additional reports against hand-computed results on a small dataset."""

from datetime import date, datetime

import pytest

from curbline.operators import quality, versions
from curbline.operators.cleaning import parse_timestamps
from curbline.operators.fleet import DECREASE, INCREASE, MAINTAIN
from curbline.plans import congestion, demand, estimates, fleet, profiling, warehouse
from curbline.schema import FEED_SCHEMA
from tests.support import (
    assert_rows,
    create_df,
    record,
    make_trip,
    create_typed_trips_df,
    write_dataset,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
TRACTS = {"pickup_census_tract": 1, "dropoff_census_tract": 2}


def at(hour, minute=0, day=1):
    return datetime(2024, 1, day, hour, minute)


TRIPS = [
    *[make_trip("copied", at(12), at(12, 15), **TRACTS)] * 2,
    make_trip("shares", at(12, 14), at(13), seconds=1200, tips=4.0, **TRACTS),
    make_trip("back", at(12, 15), at(13), pickup=32, dropoff=8),
    make_trip("early", at(6, day=2), at(6, day=2), seconds=400, company="B", fare=20.0),
    make_trip("undated", None, None, dropoff=None),
    make_trip("no-company", end=at(13), company=None, fare=7.0),
    make_trip("no-tips", end=at(13), tips=None, payment_type=""),
]

EXPECTED_RESULTS = {
    demand.area_peak_hours: [
        (8, 1, 12, 3, 0.75),
        (8, 2, 6, 1, 0.25),
        (32, 1, 12, 1, 1.0),
    ],
    demand.demand_spike_days: [(FIRST, 4, 2.5, 1.6), (SECOND, 1, 2.5, 0.4)],
    congestion.route_congestion_by_hour: [
        (8, 32, 12, 3, 400.0, 400 / 350),
        (8, 32, 6, 1, 200.0, 200 / 350),
        (32, 8, 12, 1, 300.0, 1.0),
    ],
    congestion.route_traffic_matrix: [
        (8, 32, 4, 1, 0.8, 8.0),
        (8, 0, 1, 0, 0.2, 2.0),
        (32, 8, 1, 4, 1.0, 2.0),
    ],
    congestion.pooling_candidates: [(8, 32, 3, 3, 1), (32, 8, 1, 0, 0)],
    fleet.fleet_recommendation_by_company: [
        ("A", 8, 12, 3, INCREASE),
        ("A", 8, None, 1, DECREASE),
        ("A", 32, 12, 1, DECREASE),
        ("B", 8, 6, 1, MAINTAIN),
    ],
    fleet.area_flow_balance: [
        (8, 6, 1, 0, -1, -1),
        (8, 12, 3, 0, -3, -4),
        (8, 13, 0, 1, 1, -3),
        (32, 6, 0, 1, 1, 1),
        (32, 12, 1, 2, 1, 2),
        (32, 13, 0, 1, 1, 3),
    ],
    # Counts distinct trip ids, including incomplete trips. A 12:15 arrival cannot serve a 12:15 pickup.
    fleet.minimum_fleet_size: [(FIRST, 8, 4, 4), (FIRST, 32, 1, 1), (SECOND, 8, 1, 1)],
    fleet.company_scorecard: [
        ("A", "2024-01", 4, 44.0, 0.1, 0.8),
        ("B", "2024-01", 1, 20.0, 0.0, 0.2),
        ("A", None, 1, 10.0, 0.0, 1.0),
    ],
    warehouse.warehouse_reconciliation: [
        (FIRST, 6, 1, 1, 4, 1, 17.0),
        (SECOND, 1, 0, 0, 1, 0, 0.0),
        (None, 1, 0, 0, 1, 0, 0.0),
    ],
    estimates.approx_heavy_tract_routes: [(1, 2, 3)],
}

# One trip: initial delivery, redelivery, fare update, revert, redelivery, fare and start time update.
RECORDS = [
    record(1, received_at=at(13)),
    record(2, received_at=at(14)),
    record(3, received_at=at(15), fare=12.0),
    record(5, received_at=at(12, day=2)),
    record(6, received_at=at(13, day=2)),
    record(20, received_at=at(14, day=2), start="soon", fare=None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("worked-out"), taxi_trips=TRIPS)


@pytest.fixture(scope="module")
def feed(spark):
    return parse_timestamps(create_df(spark, RECORDS, FEED_SCHEMA))


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_report_matches_hand_computed_results(spark, data_dir, query):
    assert_rows(query(spark, data_dir), EXPECTED_RESULTS[query])


def test_raw_profile_distinguishes_nulls_from_empty_strings(spark, data_dir):
    profile = profiling.raw_null_profile(spark, data_dir)
    result = profile.filter("column_name IN ('company', 'payment_type', 'tips')")
    expected = [
        ("company", 1, 0, 2, 0.125),
        ("payment_type", 0, 1, 2, 0),
        ("tips", 1, 0, 2, 0.125),
    ]
    assert_rows(result, expected)


def test_revert_to_earlier_values_counts_as_correction(feed):
    expected = [(FIRST, 3, 1, 1, 1, 0, 0), (SECOND, 3, 0, 2, 1, 1, 1)]
    assert_rows(quality.build_feed_delivery_report(feed), expected)


@pytest.mark.parametrize("section_bits", [1, 2, 20])
def test_versions_are_contiguous_across_sequence_buckets(spark, feed, section_bits):
    history = create_typed_trips_df(spark, [make_trip(tips=1.0)] * 2)
    versions_df = versions.build_trip_version_history(history, feed, section_bits)
    assert_rows(
        versions_df.select(
            "version_no", "feed_seq", "valid_from", "valid_to", "changed_columns"
        ),
        [
            (1, None, None, at(13), None),
            (2, 1, at(13), at(15), "tips"),
            (3, 3, at(15), at(12, day=2), "fare"),
            (4, 5, at(12, day=2), at(14, day=2), "fare"),
            (5, 20, at(14, day=2), None, "trip_start_timestamp,fare"),
        ],
    )
