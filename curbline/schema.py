"""Column names and explicit schemas shared by every source, table and analysis."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

START_TIME = "trip_start_timestamp"
END_TIME = "trip_end_timestamp"
PICKUP_AREA = "pickup_community_area"
DROPOFF_AREA = "dropoff_community_area"
MONTH = "trip_month"

TIME_COLUMNS = (START_TIME, END_TIME)
ROUTE_COLUMNS = (PICKUP_AREA, DROPOFF_AREA)
TRACT_COLUMNS = ("pickup_census_tract", "dropoff_census_tract")
PAYMENT_COLUMNS = ("fare", "tips", "tolls", "extras", "payment_type")
PICKUP_POINT = ("pickup_centroid_latitude", "pickup_centroid_longitude")
DROPOFF_POINT = ("dropoff_centroid_latitude", "dropoff_centroid_longitude")
LOCATION_COLUMNS = ("pickup_centroid_location", "dropoff_centroid_location")

# Sentinel values for locations outside the city limits, where the source leaves the area null.
OUTSIDE_AREA = 0
OUTSIDE_LABEL = "Outside Chicago"

# The source trip columns, in CSV export order. Timestamps are unparsed strings.
TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("taxi_id", StringType()),
        StructField("trip_start_timestamp", StringType()),
        StructField("trip_end_timestamp", StringType()),
        StructField("trip_seconds", IntegerType()),
        StructField("trip_miles", DoubleType()),
        StructField("pickup_census_tract", LongType()),
        StructField("dropoff_census_tract", LongType()),
        StructField("pickup_community_area", IntegerType()),
        StructField("dropoff_community_area", IntegerType()),
        StructField("fare", DoubleType()),
        StructField("tips", DoubleType()),
        StructField("tolls", DoubleType()),
        StructField("extras", DoubleType()),
        StructField("trip_total", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("company", StringType()),
        StructField("pickup_centroid_latitude", DoubleType()),
        StructField("pickup_centroid_longitude", DoubleType()),
        StructField("pickup_centroid_location", StringType()),
        StructField("dropoff_centroid_latitude", DoubleType()),
        StructField("dropoff_centroid_longitude", DoubleType()),
        StructField("dropoff_centroid_location", StringType()),
    ]
)

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
TRIP_WIDTH = len(TRIP_COLUMNS)

# Columns common to the export and the feed. Locations are excluded because their formats differ.
COMMON_COLUMNS = tuple(name for name in TRIP_COLUMNS if name not in LOCATION_COLUMNS)

# Sources read every field as a string first, so one malformed value does not invalidate the record.
TRIP_TEXT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TRIP_COLUMNS]
)

_GEO_POINT = StructType(
    [
        StructField("type", StringType()),
        StructField("coordinates", ArrayType(DoubleType())),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("feed_seq", LongType()),
        StructField("received_at", TimestampNTZType()),
        *(
            (
                StructField(field.name, _GEO_POINT)
                if field.name in LOCATION_COLUMNS
                else field
            )
            for field in TRIP_SCHEMA
        ),
    ]
)

CSV_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

JSON_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line", StringType()),
    ]
)

API_LOG_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("pull_id", LongType()),
        StructField("page_offset", LongType()),
        StructField("page_limit", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# Request parameters for a download. A null filter bound or row limit means unbounded.
API_PULL_SCHEMA = StructType(
    [
        StructField("pull_id", LongType()),
        StructField("endpoint", StringType()),
        StructField("start_from", TimestampNTZType()),
        StructField("start_to", TimestampNTZType()),
        StructField("first_offset", LongType()),
        StructField("row_limit", LongType()),
        StructField("page_limit", IntegerType()),
    ]
)
