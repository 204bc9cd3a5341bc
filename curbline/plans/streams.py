"""Streaming queries that process all available input and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from curbline.plans import inputs
from curbline.plans import shared_sql as sql
from curbline.schema import JSON_LINE_SCHEMA, LOCATION_COLUMNS, START_TIME
from curbline.sources import dataset
from curbline.storage.workspace import new_work_folder
from curbline.streaming import demand, ingest, revisions, trips
from curbline.streaming.sources import stream_feed, stream_table

_RECORDS = f"{sql.FEED}, records AS (SELECT * REPLACE ({sql.FILLED_AREAS}) FROM feed)"


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, dataset.path(data_dir, dataset.FEED))


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON Lines API records into a typed table with exactly-once semantics."""
    lines_df = stream_table(
        spark, dataset.path(data_dir, dataset.JSON_LINES), JSON_LINE_SCHEMA
    )
    ingested_df = ingest.start_json_ingest(
        lines_df, new_work_folder(spark, "live-ingest")
    ).wait()
    return ingested_df.drop("file_name", *LOCATION_COLUMNS)


STREAMED_JSON_TRIPS_SQL = f"""
WITH {sql.JSON_RECORDS}
SELECT * EXCLUDE (file_name, {sql.LOCATIONS}) REPLACE ({sql.ISO_TIMES}) FROM json_records
"""


def stream_latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each trip, deduplicating resends and applying corrections."""
    work_dir = new_work_folder(spark, "live-trips")
    return trips.start_latest_trips(_read_feed_stream(spark, data_dir), work_dir).wait()


LATEST_TRIPS_SQL = f"""
WITH {sql.FEED}
SELECT * EXCLUDE (feed_seq, received_at, {sql.LOCATIONS}), feed_seq,
    count(*) OVER trip AS record_count, min(received_at) OVER trip AS first_received_at
FROM feed WINDOW trip AS (PARTITION BY trip_id) QUALIFY feed_seq = max(feed_seq) OVER trip
"""


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per trip and anomaly type (fast or slow) on the first matching record."""
    work_dir = new_work_folder(spark, "live-alerts")
    return trips.start_anomaly_alerts(
        _read_feed_stream(spark, data_dir), work_dir
    ).wait()


ANOMALY_ALERTS_SQL = f"""
SELECT trip_id, if({sql.IS_FAST}, 'fast', 'slow') AS anomaly,
    feed_seq, received_at, taxi_id, company, trip_seconds, trip_miles
FROM trip_feed WHERE {sql.IS_FAST} OR {sql.IS_SLOW}
QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY trip_id, anomaly)
"""


def stream_taxi_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest dropoff location and time for each taxi."""
    work_dir = new_work_folder(spark, "live-positions")
    return trips.start_taxi_positions(
        _read_feed_stream(spark, data_dir), work_dir
    ).wait()


LAST_POSITIONS_SQL = f"""
WITH {_RECORDS}
SELECT taxi_id, trip_end_timestamp AS free_since, dropoff_community_area AS community_area,
    trip_id, company, dropoff_centroid_latitude, dropoff_centroid_longitude
FROM records WHERE taxi_id IS NOT NULL AND free_since IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY free_since DESC, feed_seq DESC) = 1
"""


def stream_area_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per area in hourly tumbling windows, excluding late-arriving records."""
    work_dir = new_work_folder(spark, "live-demand")
    return demand.start_area_demand(_read_feed_stream(spark, data_dir), work_dir).wait()


HOURLY_DEMAND_SQL = f"""
WITH {_RECORDS}
SELECT date_trunc('hour', trip_start_timestamp) AS window_start, pickup_community_area,
    count(DISTINCT trip_id) AS total_trips
FROM records WHERE received_at <= trip_start_timestamp + INTERVAL 24 HOUR GROUP BY ALL
"""


def stream_demand_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live hourly demand in each area with its historical baseline to detect surges."""
    history_df = inputs.history(spark, data_dir, filtered_on=[START_TIME])
    work_dir = new_work_folder(spark, "live-surges")
    return demand.start_demand_vs_history(
        _read_feed_stream(spark, data_dir), history_df, work_dir
    ).wait()


DEMAND_VS_HISTORY_SQL = f"""
WITH {_RECORDS}, {sql.UNIQUE_TRIPS},
live AS (
    SELECT date_trunc('hour', trip_start_timestamp) AS window_start, pickup_community_area,
        weekday(trip_start_timestamp) AS day, hour(trip_start_timestamp) AS slot,
        count(DISTINCT trip_id) AS total_trips
    FROM records WHERE trip_start_timestamp IS NOT NULL GROUP BY ALL
),
past AS (
    SELECT pickup_community_area, weekday(trip_start_timestamp) AS day,
        hour(trip_start_timestamp) AS slot, count(*) AS past_trips
    FROM unique_trips GROUP BY ALL
),
calendar AS (
    SELECT weekday(trip_start_timestamp) AS day, count(DISTINCT trip_start_timestamp::DATE) AS dates
    FROM unique_trips GROUP BY ALL
)
SELECT window_start, pickup_community_area, total_trips,
    coalesce(past_trips / dates, 0) AS expected_trips,
    total_trips / nullif(expected_trips, 0) AS demand_ratio
FROM live LEFT JOIN past USING (pickup_community_area, day, slot) LEFT JOIN calendar USING (day)
"""


def stream_fleet_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update demand and fleet recommendations per area and hour as trips and corrections arrive."""
    work_dir = new_work_folder(spark, "live-advice")
    return revisions.start_fleet_recommendation(
        _read_feed_stream(spark, data_dir), work_dir
    ).wait()


LIVE_FLEET_ADVICE_SQL = f"""
WITH {_RECORDS},
trips AS (FROM records QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY trip_id))
{sql.fleet_advice()}
"""


def stream_route_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average seconds per mile for each route in one-hour sliding windows."""
    work_dir = new_work_folder(spark, "live-congestion")
    return revisions.start_route_congestion(
        _read_feed_stream(spark, data_dir), work_dir
    ).wait()


SLIDING_ROUTE_PACE_SQL = f"""
WITH {_RECORDS},
trips AS (FROM records QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY trip_id)),
members AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, trip_start_timestamp)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        pickup_community_area, dropoff_community_area, trip_seconds / trip_miles AS pace
    FROM trips
    WHERE pickup_community_area <> dropoff_community_area AND trip_start_timestamp IS NOT NULL
        AND trip_seconds > 0 AND trip_miles > 0
)
SELECT * EXCLUDE (pace), count(*) AS total_trips, avg(pace) AS avg_duration_per_mile,
    count(*) FILTER (pace > 300) AS congested_trips
FROM members GROUP BY ALL
"""
