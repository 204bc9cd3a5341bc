"""Tests for the analyses on twelve trips with hand-computed expected results."""

from datetime import date

import pytest

from curbline.operators import anomalies, congestion, demand, fleet, profiling, star
from curbline.operators.cleaning import clean_trips, normalize_columns, parse_timestamps
from curbline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from tests.support import assert_rows, create_df, collect_rows, make_trip

FIELDS = (
    "start",
    "seconds",
    "miles",
    "pickup",
    "dropoff",
    "fare",
    "payment_type",
    "company",
)
TRIPS = [
    ("01/01/2024 12:00:00 AM", 600, 1.0, 8, 32, 5.0, "Cash", "A"),
    ("01/01/2024 12:00:00 AM", 600, 1.0, 8, 32, 5.0, "Cash", "A"),
    ("01/01/2024 12:00:00 PM", 1500, 5.0, 8, 32, 10.0, "Cash", "B"),
    ("01/02/2024 08:45:00 PM", 3601, 0.0, 8, 32, 3.0, "Cash", "A"),
    ("01/07/2024 09:00:00 PM", 59, 10.5, 76, None, 50.0, "Card", "B"),
    ("03/10/2024 02:30:00 AM", 60, 12.0, 76, None, 60.0, "Card", "B"),
    ("04/11/2024 11:45:00 PM", 3600, 0.5, None, None, 20.0, "Card", "A"),
    ("04/12/2024 12:00:00 AM", 30, 10.0, 8, 8, 20.0, "Card", "A"),
    (None, None, None, 32, 8, 10.0, "Cash", "A"),
    ("01/03/2024 05:00:00 PM", 900, 3.0, 8, 32, None, "Cash", "A"),
    ("01/03/2024 05:00:00 PM", 900, 3.0, 8, 32, 14.0, "Cash", None),
    ("01/03/2024 05:00:00 PM", 900, 3.0, 8, 32, 7.0, None, "C"),
]


@pytest.fixture(scope="module")
def clean(spark):
    rows = (
        make_trip(end=values[0], **dict(zip(FIELDS, values, strict=True)))
        for values in TRIPS
    )
    return clean_trips(create_df(spark, rows, TRIP_SCHEMA))


@pytest.fixture(scope="module")
def tables(clean):
    return star.StarSchema(
        star.company_dim(clean), star.transaction_fact(clean), star.trip_fact(clean)
    )


def test_renames_columns_by_position_and_rejects_wrong_column_count(spark):
    wide_df = spark.range(1).selectExpr(*(f"id AS c{i}" for i in range(24)))
    assert normalize_columns(wide_df.drop("c0")).columns == list(TRIP_COLUMNS)
    for invalid_df in (wide_df, wide_df.drop("c0", "c1")):
        with pytest.raises(ValueError, match="23 columns"):
            normalize_columns(invalid_df)


def test_parse_timestamps_is_idempotent(clean):
    assert_rows(parse_timestamps(clean), clean)


def test_dimensions_keep_nulls_and_fact_table_drops_incomplete_trips(clean, tables):
    assert [table.count() for table in tables.tables().values()] == [4, 9, 9]
    assert collect_rows(profiling.null_profile(star.with_fares(tables))) == [
        (1, 1, 0, 1)
    ]

    all_trips = star.trip_fact(clean, keep_incomplete=True)
    unfiltered_tables = star.StarSchema(
        tables.companies, tables.transactions, all_trips
    )
    assert star.trip_details(unfiltered_tables).count() == 12
    assert collect_rows(profiling.null_profile(star.with_fares(unfiltered_tables))) == [
        (1, 1, 1, 1)
    ]


def test_averages_fares_over_distinct_transactions_or_trips(tables):
    transaction_averages = profiling.avg_fare_by_payment(tables.transactions)
    assert_rows(
        transaction_averages,
        [(None, 7.0), ("Card", 130 / 3), ("Cash", 8.0)],
        ordered=True,
    )
    trip_averages = profiling.avg_fare_by_payment(star.with_fares(tables))
    assert_rows(trip_averages, [("Card", 37.5), ("Cash", 6.6)], ordered=True)


def test_summary_duration_column_defaults_to_miles(tables):
    trips = star.with_fares(tables)
    common_stats = (3, 60, 183 / 9, 0, 12, 5)
    assert_rows(profiling.trip_summary_stats(trips), [(*common_stats, 0, 12, 5)])
    assert_rows(
        profiling.trip_summary_stats(trips, "trip_seconds"),
        [(*common_stats, 30, 3601, 1256.25)],
    )


def test_histograms_sort_by_label_and_default_nulls_to_highest_bucket(tables):
    fares = [("$10-$20", 2), ("$20-$50", 1), ("$5-$10", 3), ("<$5", 1), (">$50", 2)]
    assert collect_rows(profiling.fare_distribution(tables.transactions)) == fares
    with_null_bucket = profiling.fare_distribution(
        tables.transactions, (20,), "unknown"
    )
    assert collect_rows(with_null_bucket) == [("<$20", 5), (">$20", 3), ("unknown", 1)]
    miles = [("1-5 miles", 3), ("5-10 miles", 1), ("<1 mile", 2), (">10 miles", 3)]
    assert collect_rows(profiling.distance_distribution(tables.trips)) == miles


def test_moving_average_uses_row_based_window_and_excludes_end_date(tables):
    days = [date(2024, *day) for day in ((1, 1), (1, 2), (1, 7), (3, 10), (4, 11))]
    expected = list(zip(days, [1.5, 1.4, 1.4, 1.4, 1.0], strict=True))
    assert_rows(demand.daily_trips_moving_avg(tables.trips), expected, ordered=True)
    january = demand.daily_trips_moving_avg(
        tables.trips, days[0], "2024-02-01", half_width=1
    )
    assert_rows(
        january, [(days[0], 2.0), (days[1], 5 / 3), (days[2], 1.0)], ordered=True
    )


def test_hours_and_weekdays_use_wall_clock_time(tables):
    hours = [(None, 1), (0, 3), (2, 1), (12, 1), (20, 1), (21, 1), (23, 1)]
    assert collect_rows(demand.trips_by_hour(tables.trips)) == hours
    weekdays = [(None, 1), (1, 2), (2, 3), (3, 1), (5, 1), (6, 1)]
    assert collect_rows(demand.trips_by_weekday(tables.trips)) == weekdays


def test_top_k_breaks_ties_by_ascending_key(tables):
    assert collect_rows(demand.peak_demand_hours(tables.trips, k=3)) == [
        (0, 3),
        (None, 1),
        (2, 1),
    ]
    assert collect_rows(demand.top_pickup_areas(tables.trips, k=3)) == [
        (8, 5),
        (76, 2),
        (0, 1),
    ]
    assert collect_rows(demand.peak_hour_hotspots(tables.trips)) == [
        (8, 12, 1),
        (8, 20, 1),
    ]


def test_anomaly_thresholds_are_exclusive(tables):
    assert collect_rows(
        anomalies.fast_trip_anomalies(tables.trips).select("trip_seconds")
    ) == [(59,)]
    assert collect_rows(
        anomalies.slow_trip_anomalies(tables.trips).select("trip_seconds")
    ) == [(3601,)]
    assert_rows(anomalies.anomaly_summary(tables.trips), [(1, 1, 2, 9, 200 / 9)])


def test_null_pace_trips_count_toward_min_trips_but_not_average(tables):
    trips = tables.trips
    assert collect_rows(congestion.route_congestion(trips, min_trips=3)) == [
        (8, 32, 500.0)
    ]
    assert collect_rows(congestion.route_congestion(trips, min_trips=4)) == []
    city_routes = congestion.route_congestion(trips, min_trips=0, exclude_outside=True)
    assert collect_rows(city_routes) == [(8, 32, 500.0), (32, 8, None)]
    assert (
        congestion.congested_routes_from(trips, 8, 3, min_seconds_per_mile=499).count()
        == 1
    )
    assert (
        congestion.congested_routes_from(trips, 8, 3, min_seconds_per_mile=500).count()
        == 0
    )


def test_fleet_recommendation_compares_to_mean_of_observed_area_hours(tables):
    busiest, *others = collect_rows(fleet.fleet_recommendation(tables.trips))
    assert busiest == (8, 0, 3, fleet.INCREASE)
    assert [row[2:] for row in others] == [(1, fleet.DECREASE)] * 6


@pytest.mark.parametrize(
    ("counts", "advice"),
    [
        (
            [3, 4, 5, 8],
            [fleet.DECREASE, fleet.MAINTAIN, fleet.MAINTAIN, fleet.INCREASE],
        ),
        (
            [3, 4, 4, 4],
            [fleet.MAINTAIN, fleet.INCREASE, fleet.INCREASE, fleet.INCREASE],
        ),
    ],
)
def test_recommends_maintain_when_count_equals_threshold(spark, counts, advice):
    demand_df = create_df(
        spark, ({"total_trips": count} for count in counts), "total_trips long"
    )
    assert_rows(
        fleet.recommend_fleet_changes(demand_df), list(zip(counts, advice, strict=True))
    )
