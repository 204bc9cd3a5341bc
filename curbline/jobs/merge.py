"""Merge the historical export and the API feed into a table or a warehouse."""

from pyspark.sql import DataFrame

from curbline.functions.times import parse_export_time, parse_iso_time
from curbline.operators.cleaning import parse_timestamps
from curbline.operators.merge import merge_history_and_feed
from curbline.operators.star import StarSchema
from curbline.operators.versions import build_trip_version_history
from curbline.storage.files import join_path, write_table
from curbline.warehouse import incremental
from curbline.warehouse.store import open_warehouse

# Parquet's default 1 MB dictionary fits 15,000 taxi ids; larger fleets fall back to plain encoding.
# Trip ids are nearly unique, so dictionary encoding them would only waste memory.
_TRIP_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(32 * 1024 * 1024),
    "parquet.enable.dictionary#trip_id": "false",
}


def write_merged_trips(
    history: DataFrame, feed: DataFrame, output_folder: str
) -> DataFrame:
    """Write the current version of every trip in the two raw sources to the ``trips`` table."""
    merged = merge_history_and_feed(
        parse_timestamps(history, parse_export_time),
        parse_timestamps(feed, parse_iso_time),
    )
    return write_table(
        merged, join_path(output_folder, "trips"), options=_TRIP_PARQUET_OPTIONS
    )


def write_trip_versions(
    history: DataFrame, feed: DataFrame, output_folder: str
) -> DataFrame:
    """Write the version history of every trip in the two raw sources to the ``versions`` table."""
    versions = build_trip_version_history(
        parse_timestamps(history, parse_export_time),
        parse_timestamps(feed, parse_iso_time),
    )
    return write_table(
        versions, join_path(output_folder, "versions"), options=_TRIP_PARQUET_OPTIONS
    )


def update_warehouse(
    feed: DataFrame,
    folder: str,
    history: DataFrame | None = None,
    compact: bool = False,
) -> StarSchema:
    """Upsert raw feed records into a warehouse, validating ids; the first run needs ``history``."""
    if history is not None:
        incremental.load_history(parse_timestamps(history, parse_export_time), folder)
    incremental.apply_feed(parse_timestamps(feed, parse_iso_time), folder)
    if compact:
        incremental.compact(feed.sparkSession, folder)
    return open_warehouse(feed.sparkSession, folder)
