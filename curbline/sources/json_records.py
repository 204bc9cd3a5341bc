"""Parsing of API records, which are JSON objects keyed by trip column name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from curbline.functions.json_text import json_type, parse_json, quote_numbers
from curbline.operators.cleaning import parse_numbers
from curbline.operators.rows import block_filter_pushdown
from curbline.schema import LOCATION_COLUMNS, TRIP_COLUMNS, TRIP_TEXT_SCHEMA
from curbline.sources.text_files import scan_lines
from curbline.storage.workspace import checkpoint

# Rejection reasons for lines that are not trip records.
NOT_AN_OBJECT = "not_an_object"
NO_TRIP_ID = "no_trip_id"

_GEO_JSON_POINT_PATTERN = r'^\{.*?"coordinates":\[([^,\[\]]+),([^,\[\]]+)\].*'


def cast_records(df: DataFrame) -> DataFrame:
    """Flatten the string-typed ``record`` struct into the 23 typed trip columns.

    GeoJSON locations are converted to WKT, ``POINT (longitude latitude)``, to match the export.
    """
    typed_df = parse_numbers(df.select("*", "record.*").drop("record"))
    return typed_df.withColumns(
        {name: _geojson_to_wkt(F.col(name)) for name in LOCATION_COLUMNS}
    )


def record_rejection_reason() -> Column:
    """Return the rejection reason for the string-typed ``record`` struct, or null for a valid trip."""
    return F.when(F.isnull("record"), NOT_AN_OBJECT).when(
        F.isnull("record.trip_id"), NO_TRIP_ID
    )


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON ``line`` of a batch or streaming DataFrame and add the trip columns.

    ``fault`` is null for a valid trip and otherwise holds the rejection reason. Only rejected rows
    keep their raw text in ``line``.
    """
    record = parse_json(quote_numbers(F.col("line")), TRIP_TEXT_SCHEMA)
    parsed_df = block_filter_pushdown(lines.withColumn("record", record), "record")
    parsed_df = parsed_df.withColumn("fault", record_rejection_reason())
    return cast_records(
        parsed_df.withColumn("line", F.when(F.isnotnull("fault"), F.col("line")))
    )


def read_trips_json(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read trips from a JSON Lines file or directory, leaving timestamps as strings.

    With ``infer``, Spark infers the schema from the records instead.
    """
    if infer:
        return spark.read.json(str(path))
    records = parse_record_lines(scan_lines(spark, path))
    return records.filter(F.isnull("fault")).select(*TRIP_COLUMNS)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Return the count and share of JSON objects containing each top-level field, by JSON type."""
    fields = parse_json(F.col("line"), MapType(StringType(), VariantType()))
    objects = block_filter_pushdown(lines.select(fields.alias("fields")), "fields")
    # Each object yields exactly one row with ``pos`` 0 (null if empty), so it is counted once.
    is_first_row = F.zeroifnull("pos") == 0
    counts = checkpoint(
        objects.filter(F.isnotnull("fields"))
        .select(F.posexplode_outer("fields"))
        .groupBy(
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(is_first_row).alias("objects"),
        )
    )
    share = F.col("record_count") / counts.agg(F.sum("objects")).scalar()
    return (
        counts.filter(F.isnotnull("field_name"))
        .withColumn("share", share)
        .drop("objects")
    )


def _geojson_to_wkt(location: Column) -> Column:
    return F.regexp_replace(location, _GEO_JSON_POINT_PATTERN, "POINT ($1 $2)")
