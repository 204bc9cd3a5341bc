"""Compare each named query with independent reference SQL on typical, edge-case and empty data."""

import pytest

from curbline.plans import (
    cleaning,
    congestion,
    demand,
    estimates,
    fleet,
    ingestion,
    network,
    profiling,
    reports,
    streams,
    warehouse,
)
from tests.support import ID_COLUMNS, assert_matches_sql

ORDERED_QUERIES = {
    profiling.avg_fare_by_payment: profiling.TUPLE_FARE_BY_PAYMENT_SQL,
    profiling.avg_fare_by_payment_per_trip: profiling.TRIP_FARE_BY_PAYMENT_SQL,
    profiling.fare_distribution: profiling.TUPLE_FARE_BANDS_SQL,
    profiling.fare_distribution_per_trip: profiling.TRIP_FARE_BANDS_SQL,
    profiling.distance_distribution: profiling.DISTANCE_BANDS_SQL,
    profiling.distance_distribution_null_bin: profiling.DISTANCE_BANDS_WITH_UNKNOWN_SQL,
    demand.daily_trips_moving_avg: demand.MOVING_AVERAGE_SQL,
    demand.demand_spike_days: demand.SPIKE_DAYS_SQL,
    demand.trips_by_hour: demand.TRIPS_BY_HOUR_SQL,
    demand.trips_by_weekday: demand.TRIPS_BY_WEEKDAY_SQL,
    demand.peak_demand_hours: demand.PEAK_HOURS_SQL,
    demand.top_pickup_areas: demand.TOP_PICKUP_AREAS_SQL,
    demand.top_dropoff_areas: demand.TOP_DROPOFF_AREAS_SQL,
    demand.high_demand_pickups: demand.HIGH_DEMAND_PICKUPS_SQL,
    demand.peak_hour_hotspots: demand.PEAK_HOUR_HOTSPOTS_SQL,
    congestion.avg_duration_by_hour: congestion.HOURLY_SECONDS_SQL,
    congestion.avg_duration_by_hour_minutes: congestion.HOURLY_MINUTES_SQL,
    congestion.route_congestion: congestion.ROUTE_PACE_SQL,
    congestion.top_congested_routes: congestion.SLOWEST_ROUTES_SQL,
    congestion.top_congested_routes_in_city: congestion.SLOWEST_CITY_ROUTES_SQL,
    congestion.congested_routes_from: congestion.WATCHED_AREA_ROUTES_SQL,
    fleet.fleet_recommendation: fleet.FLEET_ADVICE_SQL,
}

UNORDERED_QUERIES = {
    ingestion.ingest_csv: ingestion.CSV_TRIPS_SQL,
    ingestion.csv_quarantine: ingestion.CSV_QUARANTINE_SQL,
    ingestion.normalize_columns: ingestion.HEADER_MAPPING_SQL,
    ingestion.infer_csv_schema: ingestion.CSV_COLUMN_TYPES_SQL,
    ingestion.ingest_json: ingestion.JSON_TRIPS_SQL,
    ingestion.infer_json_schema: ingestion.JSON_FIELD_CENSUS_SQL,
    ingestion.ingest_api_pages: ingestion.API_TRIPS_SQL,
    ingestion.ingest_api_window: ingestion.API_TRIPS_IN_WINDOW_SQL,
    ingestion.api_pages_to_refetch: ingestion.PAGES_TO_REFETCH_SQL,
    cleaning.clean_trips: cleaning.CLEAN_TRIPS_SQL,
    cleaning.parse_timestamps: cleaning.PARSED_TIMES_SQL,
    cleaning.format_timestamps: cleaning.FORMATTED_TIMES_SQL,
    cleaning.fill_outside_areas: cleaning.FILLED_AREAS_SQL,
    cleaning.label_outside_areas: cleaning.LABELLED_AREAS_SQL,
    cleaning.merge_history_and_feed: cleaning.MERGED_TRIPS_SQL,
    cleaning.trip_version_history: cleaning.TRIP_VERSIONS_SQL,
    warehouse.trip_details: warehouse.TRIP_DETAILS_SQL,
    warehouse.warehouse_roundtrip: warehouse.KEY_AUDIT_SQL,
    warehouse.warehouse_catalog: warehouse.TABLE_DESCRIPTION_SQL,
    warehouse.csv_to_warehouse: warehouse.CSV_TRIP_DETAILS_SQL,
    warehouse.warehouse_month_reload: warehouse.MONTH_SUMMARY_SQL,
    warehouse.warehouse_reconciliation: warehouse.RECONCILIATION_SQL,
    profiling.trip_count: profiling.TRIP_COUNT_SQL,
    profiling.trip_summary_stats: profiling.SUMMARY_STATS_SQL,
    profiling.trip_summary_stats_seconds: profiling.TIMED_SUMMARY_STATS_SQL,
    profiling.null_profile: profiling.NULL_PROFILE_SQL,
    profiling.raw_null_profile: profiling.RAW_COLUMN_PROFILE_SQL,
    profiling.feed_delivery_report: profiling.FEED_DELIVERIES_SQL,
    profiling.anomaly_summary: profiling.ANOMALY_SUMMARY_SQL,
    demand.area_peak_hours: demand.AREA_PEAK_HOURS_SQL,
    congestion.route_congestion_by_hour: congestion.HOURLY_ROUTE_PACE_SQL,
    congestion.route_traffic_matrix: congestion.TRAFFIC_MATRIX_SQL,
    congestion.pooling_candidates: congestion.POOLING_SQL,
    congestion.congestion_heatmap: congestion.HEATMAP_SQL,
    fleet.fleet_recommendation_by_company: fleet.COMPANY_FLEET_ADVICE_SQL,
    fleet.company_scorecard: fleet.COMPANY_SCORECARD_SQL,
    fleet.area_flow_balance: fleet.FLOW_BALANCE_SQL,
    fleet.minimum_fleet_size: fleet.MINIMUM_FLEET_SQL,
    fleet.fleet_utilization_by_hour: fleet.UTILIZATION_SQL,
    fleet.taxi_shifts: fleet.SHIFTS_SQL,
    fleet.idle_between_trips: fleet.IDLE_TIME_SQL,
    network.area_steady_state: network.STEADY_STATE_SQL,
    network.fastest_area_paths: network.FASTEST_PATHS_SQL,
    network.congestion_zones: network.CONGESTION_ZONES_SQL,
    estimates.approx_heavy_tract_routes: estimates.HEAVY_TRACT_ROUTES_SQL,
    streams.stream_json_ingest: streams.STREAMED_JSON_TRIPS_SQL,
    streams.stream_latest_trips: streams.LATEST_TRIPS_SQL,
    streams.stream_anomaly_alerts: streams.ANOMALY_ALERTS_SQL,
    streams.stream_taxi_last_position: streams.LAST_POSITIONS_SQL,
    streams.stream_area_demand_windows: streams.HOURLY_DEMAND_SQL,
    streams.stream_demand_vs_history: streams.DEMAND_VS_HISTORY_SQL,
    streams.stream_fleet_recommendation: streams.LIVE_FLEET_ADVICE_SQL,
    streams.stream_route_congestion: streams.SLIDING_ROUTE_PACE_SQL,
    reports.publish_analyses: reports.ANALYSIS_SIZES_SQL,
    reports.csv_to_fleet_advice: reports.CSV_FLEET_ADVICE_SQL,
    reports.feed_to_published_analyses: reports.ADVICE_CHANGES_SQL,
}

SURROGATE_KEY_QUERIES = {
    warehouse.company_dim: warehouse.COMPANIES_WITHOUT_IDS_SQL,
    warehouse.transaction_fact: warehouse.TRANSACTIONS_WITHOUT_IDS_SQL,
    warehouse.trip_fact: warehouse.TRIP_FACT_WITHOUT_IDS_SQL,
    warehouse.trip_fact_complete: warehouse.COMPLETE_FACT_WITHOUT_IDS_SQL,
    warehouse.warehouse_upsert_feed: warehouse.CURRENT_FACT_WITHOUT_IDS_SQL,
    warehouse.api_to_warehouse: warehouse.API_FACT_WITHOUT_IDS_SQL,
    profiling.fast_trip_anomalies: profiling.FAST_TRIPS_WITHOUT_IDS_SQL,
    profiling.slow_trip_anomalies: profiling.SLOW_TRIPS_WITHOUT_IDS_SQL,
}


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_ordered_query_matches_reference_sql(spark, any_data, query):
    assert_matches_sql(
        query(spark, any_data), ORDERED_QUERIES[query], any_data, ordered=True
    )


@pytest.mark.parametrize("query", UNORDERED_QUERIES)
def test_unordered_query_matches_reference_sql(spark, any_data, query):
    assert_matches_sql(query(spark, any_data), UNORDERED_QUERIES[query], any_data)


@pytest.mark.parametrize("query", SURROGATE_KEY_QUERIES)
def test_query_matches_reference_sql_excluding_surrogate_keys(spark, any_data, query):
    result = query(spark, any_data)
    surrogate_keys = result.select(
        *(name for name in ID_COLUMNS if name in result.columns)
    ).toArrow()
    assert surrogate_keys.columns
    assert all(
        column.type == "int64" and column.null_count == 0
        for column in surrogate_keys.columns
    )
    assert_matches_sql(result.drop(*ID_COLUMNS), SURROGATE_KEY_QUERIES[query], any_data)
