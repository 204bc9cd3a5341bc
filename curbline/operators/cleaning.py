"""Convert raw records to typed trips. Only :func:`deduplicate_trips` requires a shuffle."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from curbline.functions.numbers import parse_plain_number
from curbline.functions.times import EXPORT_TIMESTAMP_FORMAT, format_time, parse_time
from curbline.schema import (
    END_TIME,
    OUTSIDE_AREA,
    OUTSIDE_LABEL,
    PAYMENT_COLUMNS,
    ROUTE_COLUMNS,
    START_TIME,
    TIME_COLUMNS,
    TRACT_COLUMNS,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    TRIP_WIDTH,
)

TimeParser = Callable[[Column], Column]

NUMERIC_TYPES = {
    field.name: field.dataType
    for field in TRIP_SCHEMA
    if isinstance(field.dataType, NumericType)
}


def normalize_columns(raw_df: DataFrame) -> DataFrame:
    """Rename the columns of an export to their standard names, by position."""
    if len(raw_df.columns) != TRIP_WIDTH:
        raise ValueError(
            f"a trip export has {TRIP_WIDTH} columns, not {len(raw_df.columns)}"
        )
    return raw_df.toDF(*TRIP_COLUMNS)


def parse_numbers(records: DataFrame, flag: str | None = None) -> DataFrame:
    """Parse the numeric trip columns; strings that are not plain numbers become null.

    ``flag`` names an optional boolean column to add, true where any value failed to parse.
    """
    parsed_cols = {
        name: parse_plain_number(F.col(name), dtype)
        for name, dtype in NUMERIC_TYPES.items()
    }
    return _convert_columns(records, parsed_cols, flag)


def parse_timestamps(
    trips: DataFrame, parser: TimeParser = parse_time, flag: str | None = None
) -> DataFrame:
    """Parse the start and end timestamps with ``parser``; unparseable strings become null.

    ``flag`` names an optional boolean column to add, true where either timestamp failed to parse.
    Non-string columns are left unchanged.
    """
    dtypes = dict(trips.dtypes)
    parsed_cols = {
        name: parser(F.col(name)) for name in TIME_COLUMNS if dtypes[name] == "string"
    }
    return _convert_columns(trips, parsed_cols, flag)


def format_timestamps(
    trips: DataFrame, layout: str = EXPORT_TIMESTAMP_FORMAT
) -> DataFrame:
    """Add the start and end timestamps as strings formatted with the ``layout`` pattern."""
    return trips.withColumns(
        {
            "formatted_timestamp": format_time(F.col(START_TIME), layout),
            "formatted_end_timestamp": format_time(F.col(END_TIME), layout),
        }
    )


def clean_trips(raw_df: DataFrame, parser: TimeParser = parse_time) -> DataFrame:
    """Drop the ID and census tract columns and parse the timestamps. No rows are removed."""
    return parse_timestamps(raw_df.drop("trip_id", "taxi_id", *TRACT_COLUMNS), parser)


def fill_outside_areas(trips: DataFrame, code: int = OUTSIDE_AREA) -> DataFrame:
    """Fill null areas (outside the city) with ``code`` so they group and compare like any other."""
    return trips.fillna(dict.fromkeys(ROUTE_COLUMNS, code))


def label_outside_areas(trips: DataFrame, label: str = OUTSIDE_LABEL) -> DataFrame:
    """Cast both area columns to string and fill nulls (outside the city) with ``label``."""
    return trips.withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit(label))
            for name in ROUTE_COLUMNS
        }
    )


def all_present(*columns: str) -> Column:
    """Return true where all ``columns`` are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_complete() -> Column:
    """Return true for trips eligible for the warehouse: company and payment values are non-null."""
    return all_present("company", *PAYMENT_COLUMNS)


def deduplicate_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Select ``trip_id`` and ``columns``, deduplicated to one row per trip.

    Rows that share a trip ID are exact duplicates, so ``distinct`` is sufficient. Duplicates within
    a partition are removed before the shuffle, and only the selected columns are shuffled.
    """
    return trips.select("trip_id", *columns).distinct()


def _convert_columns(
    df: DataFrame, conversions: dict[str, Column], flag: str | None
) -> DataFrame:
    if flag is None:
        return df.withColumns(conversions)
    # Conversions preserve nulls, so one failed if and only if the row's null count increased.
    null_count = sum((F.isnull(name).cast("int") for name in conversions), F.lit(0))
    return (
        df.withColumn(flag, null_count)
        .withColumns(conversions)
        .withColumn(flag, null_count > F.col(flag))
    )
