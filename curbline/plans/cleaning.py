"""Queries that clean trips and merge the historical export with the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.times import parse_export_time, parse_iso_time
from curbline.jobs.merge import write_merged_trips, write_trip_versions
from curbline.operators import cleaning
from curbline.operators.rows import union_all
from curbline.plans import shared_sql as sql
from curbline.schema import COMMON_COLUMNS, ROUTE_COLUMNS, TIME_COLUMNS
from curbline.sources import dataset
from curbline.storage.workspace import new_work_folder


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ID and census tract columns from the raw trips and parse both timestamps."""
    return cleaning.clean_trips(
        dataset.read(spark, data_dir, dataset.HISTORY), parse_export_time
    )


CLEAN_TRIPS_SQL = f"""
WITH {sql.HISTORY}
SELECT * EXCLUDE (trip_id, taxi_id, pickup_census_tract, dropoff_census_tract) FROM history
"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse 12-hour or ISO timestamps from both sources and flag unparseable values."""
    raw_timestamps = union_all(
        dataset.read(spark, data_dir, table).select(
            F.lit(name).alias("source"), "trip_id", *TIME_COLUMNS
        )
        for name, table in (("history", dataset.HISTORY), ("feed", dataset.FEED))
    )
    return cleaning.parse_timestamps(raw_timestamps, flag="unreadable")


PARSED_TIMES_SQL = f"""
WITH texts(source, trip_id, start_text, end_text) AS (
    SELECT 'history', trip_id, trip_start_timestamp, trip_end_timestamp FROM taxi_trips
    UNION ALL
    SELECT 'feed', trip_id, trip_start_timestamp, trip_end_timestamp FROM trip_feed
)
SELECT source, trip_id,
    coalesce({sql.export_time("start_text")}, {sql.iso_time("start_text")}) AS trip_start_timestamp,
    coalesce({sql.export_time("end_text")}, {sql.iso_time("end_text")}) AS trip_end_timestamp,
    (start_text IS NOT NULL AND trip_start_timestamp IS NULL)
        OR (end_text IS NOT NULL AND trip_end_timestamp IS NULL) AS unreadable
FROM texts
"""


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed's ISO timestamps to the export's 12-hour format."""
    feed = dataset.read(spark, data_dir, dataset.FEED).select(
        "feed_seq", "trip_id", *TIME_COLUMNS
    )
    return cleaning.format_timestamps(
        cleaning.parse_timestamps(feed, parse_iso_time)
    ).drop(*TIME_COLUMNS)


FORMATTED_TIMES_SQL = f"""
WITH {sql.FEED}
SELECT feed_seq, trip_id,
    strftime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') AS formatted_timestamp,
    strftime(trip_end_timestamp, '%m/%d/%Y %I:%M:%S %p') AS formatted_end_timestamp
FROM feed
"""


def fill_outside_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null pickup and drop-off areas (outside the city) with area code 0."""
    raw = dataset.read(spark, data_dir, dataset.HISTORY)
    return cleaning.fill_outside_areas(raw.select("trip_id", *ROUTE_COLUMNS))


FILLED_AREAS_SQL = f"SELECT trip_id, {sql.FILLED_AREAS} FROM taxi_trips"


def label_outside_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast area codes to strings, with a readable label for locations outside the city."""
    raw = dataset.read(spark, data_dir, dataset.HISTORY)
    return cleaning.label_outside_areas(raw.select("trip_id", *ROUTE_COLUMNS))


LABELLED_AREAS_SQL = """
SELECT trip_id,
    ifnull(pickup_community_area::VARCHAR, 'Outside Chicago') AS pickup_community_area,
    ifnull(dropoff_community_area::VARCHAR, 'Outside Chicago') AS dropoff_community_area
FROM taxi_trips
"""


def merge_history_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export with the feed and write the latest version of each trip."""
    history = dataset.read(spark, data_dir, dataset.HISTORY)
    feed = dataset.read(spark, data_dir, dataset.FEED)
    return write_merged_trips(history, feed, new_work_folder(spark, "merged-trips"))


MERGED_TRIPS_SQL = f"WITH {sql.CURRENT_TRIPS} SELECT * FROM current_trips"


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every trip version with its validity interval and changed columns."""
    history = dataset.read(spark, data_dir, dataset.HISTORY)
    feed = dataset.read(spark, data_dir, dataset.FEED)
    return write_trip_versions(history, feed, new_work_folder(spark, "trip-versions"))


_CHANGES = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER trip, '{name}', NULL)"
    for name in COMMON_COLUMNS[1:]
)

TRIP_VERSIONS_SQL = f"""
WITH {sql.HISTORY}, {sql.FEED},
records AS (
    SELECT DISTINCT * EXCLUDE ({sql.LOCATIONS}) FROM history
    UNION ALL BY NAME
    SELECT * EXCLUDE ({sql.LOCATIONS}) FROM feed
),
compared AS (
    SELECT *, if(row_number() OVER trip > 1, concat_ws(',', {_CHANGES}), NULL) AS changed_columns
    FROM records WINDOW trip AS (PARTITION BY trip_id ORDER BY feed_seq NULLS FIRST)
)
SELECT trip_id, (row_number() OVER versions)::INT AS version_no, feed_seq,
    received_at AS valid_from, lead(received_at) OVER versions AS valid_to, changed_columns,
    {", ".join(COMMON_COLUMNS[1:])}
FROM compared WHERE changed_columns IS DISTINCT FROM ''
WINDOW versions AS (PARTITION BY trip_id ORDER BY feed_seq NULLS FIRST)
"""
