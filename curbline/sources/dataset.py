"""The six raw tables of a dataset, each stored as a Parquet file or directory of the same name.

``taxi_trips``      the historical export, one row per trip, with 12-hour timestamp strings
``trip_feed``       records delivered by the live API, with ISO timestamp strings
``trip_csv_lines``  archived CSV export files, one row per line
``trip_json_lines`` archived API record files, one row per line
``trip_api_pages``  the log of paginated API downloads, one row per request
``trip_api_pulls``  the request parameters of those downloads, one row per pull
"""

from pyspark.sql import DataFrame, SparkSession

from curbline.schema import (
    API_LOG_SCHEMA,
    API_PULL_SCHEMA,
    CSV_LINE_SCHEMA,
    FEED_SCHEMA,
    JSON_LINE_SCHEMA,
    TRIP_SCHEMA,
)
from curbline.storage.files import join_path, read_table

HISTORY = "taxi_trips"
FEED = "trip_feed"
CSV_LINES = "trip_csv_lines"
JSON_LINES = "trip_json_lines"
API_LOG = "trip_api_pages"
API_PULLS = "trip_api_pulls"

SCHEMAS = {
    HISTORY: TRIP_SCHEMA,
    FEED: FEED_SCHEMA,
    CSV_LINES: CSV_LINE_SCHEMA,
    JSON_LINES: JSON_LINE_SCHEMA,
    API_LOG: API_LOG_SCHEMA,
    API_PULLS: API_PULL_SCHEMA,
}


def path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in the dataset."""
    return join_path(data_dir, f"{table}.parquet")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema, dropping any extra partition columns."""
    df = read_table(spark, path(data_dir, table), SCHEMAS[table])
    return df.drop(*set(df.columns) - set(SCHEMAS[table].names))
