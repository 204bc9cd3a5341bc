"""Queries that run all analyses against a single persisted warehouse."""

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs import publish, refresh, study
from curbline.plans import congestion, demand, fleet, inputs, profiling, warehouse
from curbline.plans import shared_sql as sql
from curbline.sources import dataset
from curbline.storage.workspace import new_work_folder


def publish_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse and all 21 standard analyses, and return the row count per analysis."""
    output_dirs = new_work_folder(spark, "warehouse"), new_work_folder(
        spark, "analyses"
    )
    results = publish.publish_analyses(
        spark, *output_dirs, trips=inputs.history(spark, data_dir)
    )
    return publish.count_result_rows(results)


ANALYSIS_SQL = {
    "trip_details": warehouse.TRIP_DETAILS_SQL,
    "trip_count": profiling.TRIP_COUNT_SQL,
    "avg_fare_by_payment": profiling.TUPLE_FARE_BY_PAYMENT_SQL,
    "daily_trips_moving_avg": demand.MOVING_AVERAGE_SQL,
    "trip_summary_stats": profiling.SUMMARY_STATS_SQL,
    "null_profile": profiling.NULL_PROFILE_SQL,
    "fare_distribution": profiling.TUPLE_FARE_BANDS_SQL,
    "distance_distribution": profiling.DISTANCE_BANDS_SQL,
    "trips_by_hour": demand.TRIPS_BY_HOUR_SQL,
    "trips_by_weekday": demand.TRIPS_BY_WEEKDAY_SQL,
    "top_pickup_areas": demand.TOP_PICKUP_AREAS_SQL,
    "top_dropoff_areas": demand.TOP_DROPOFF_AREAS_SQL,
    "fast_trip_anomalies": profiling.FAST_TRIPS_WITHOUT_IDS_SQL,
    "slow_trip_anomalies": profiling.SLOW_TRIPS_WITHOUT_IDS_SQL,
    "peak_demand_hours": demand.PEAK_HOURS_SQL,
    "high_demand_pickups": demand.HIGH_DEMAND_PICKUPS_SQL,
    "avg_duration_by_hour": congestion.HOURLY_SECONDS_SQL,
    "top_congested_routes": congestion.SLOWEST_ROUTES_SQL,
    "peak_hour_hotspots": demand.PEAK_HOUR_HOTSPOTS_SQL,
    "route_congestion": congestion.ROUTE_PACE_SQL,
    "fleet_recommendation": fleet.FLEET_ADVICE_SQL,
}

ANALYSIS_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS analysis, count(*) AS row_count FROM ({query})"
    for name, query in ANALYSIS_SQL.items()
)


def csv_to_fleet_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV exports through the warehouse to fleet recommendations."""
    output_dirs = new_work_folder(spark, "warehouse"), new_work_folder(
        spark, "analyses"
    )
    return study.csv_to_fleet_advice(
        spark, inputs.restore_csv_exports(spark, data_dir), *output_dirs
    )


CSV_FLEET_ADVICE_SQL = f"WITH {sql.CSV_TRIPS} {sql.fleet_advice()}"


def feed_to_published_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the warehouse, publish all analyses, and compare recommendations."""
    output_dirs = new_work_folder(spark, "warehouse"), new_work_folder(
        spark, "analyses"
    )
    history_df = dataset.read(spark, data_dir, dataset.HISTORY)
    feed_df = dataset.read(spark, data_dir, dataset.FEED)
    return refresh.feed_to_published_analyses(feed_df, *output_dirs, history_df)


ADVICE_CHANGES_SQL = f"""
WITH {sql.CURRENT_TRIPS},
earlier AS (
    WITH trips AS (
        SELECT DISTINCT * REPLACE ({sql.FILLED_AREAS}) FROM history WHERE {sql.IS_COMPLETE}
    ) {sql.fleet_advice()}
),
later AS (
    WITH trips AS (
        SELECT * REPLACE ({sql.FILLED_AREAS}) FROM current_trips WHERE {sql.IS_COMPLETE}
    ) {sql.fleet_advice()}
)
SELECT coalesce(a.pickup_community_area, b.pickup_community_area) AS pickup_community_area,
    coalesce(a.hour_of_day, b.hour_of_day) AS hour_of_day,
    coalesce(a.total_trips, 0) AS trips_before, coalesce(b.total_trips, 0) AS trips_after,
    a.fleet_recommendation AS advice_before, b.fleet_recommendation AS advice_after
FROM earlier AS a FULL JOIN later AS b ON a.pickup_community_area = b.pickup_community_area
    AND a.hour_of_day IS NOT DISTINCT FROM b.hour_of_day
"""
