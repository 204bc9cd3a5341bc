"""Parsing of the paginated API download log, which has one row per request.

A page is identified by its offset within a pull. A response is valid if it has status 200 and a
complete JSON array body. Only a page's first valid response is used, so retries add no duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from curbline.functions.json_text import parse_json, quote_numbers
from curbline.functions.times import (
    TimestampLike,
    parse_iso_time,
    timestamp_ntz_literal,
)
from curbline.operators.cleaning import parse_timestamps
from curbline.operators.rows import block_filter_pushdown, first_per_key
from curbline.schema import START_TIME, TRIP_TEXT_SCHEMA
from curbline.sources.json_records import cast_records

HTTP_OK = 200
PAGE_KEY = ("pull_id", "page_offset")

# Reasons a page still needs to be fetched.
FAILED = "failed"
NEXT = "next"


def parse_bodies(log_df: DataFrame) -> DataFrame:
    """Replace ``body`` with its string-typed ``elements``, or null for an invalid response.

    The other functions accept a raw or parsed log, so a job that calls several can parse it once.
    """
    if "elements" in log_df.columns:
        return log_df
    elements = F.when(F.col("http_status") == HTTP_OK, _parse_records(F.col("body")))
    return block_filter_pushdown(
        log_df.withColumn("elements", elements).drop("body"), "elements"
    )


def page_elements(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each page into one string-typed ``record`` per element, null for non-objects.

    ``record_index`` is the position in the page. ``extra_columns`` lists log columns to keep.
    """
    valid_df = parse_bodies(log_df.filter(F.col("http_status") == HTTP_OK)).filter(
        F.isnotnull("elements")
    )
    return first_per_key(valid_df, PAGE_KEY, "response_id").select(
        *PAGE_KEY,
        *extra_columns,
        F.posexplode("elements").alias("record_index", "record")
    )


def extract_page_trips(log_df: DataFrame) -> DataFrame:
    """Return typed trips and their ``record_index`` from every page with a valid response."""
    return cast_records(page_elements(log_df).filter(F.isnotnull("record")))


def extract_trips_between(
    log_df: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return trips starting between ``start`` and ``end`` inclusive, with parsed timestamps.

    Other records are nulled before :func:`extract_page_trips`, so they are not shuffled and the rest
    keep their indexes. A response with no records left can still be the page's first valid one.
    """

    def null_if_out_of_range(record: Column) -> Column:
        trip_start = parse_iso_time(record[START_TIME])
        return F.when(
            trip_start.between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            ),
            record,
        )

    pruned_df = parse_bodies(log_df).withColumn(
        "elements", F.transform("elements", null_if_out_of_range)
    )
    return parse_timestamps(
        extract_page_trips(block_filter_pushdown(pruned_df, "elements")), parse_iso_time
    )


def get_page_status(log_df: DataFrame) -> DataFrame:
    """Return one row per logged page with its ``attempts`` and ``last_status``.

    ``records`` is the element count of the first valid response, or null. ``page_limit`` comes from
    that response, falling back to the latest one. Response bodies are not shuffled.
    """
    elements = (
        F.col("elements")
        if "elements" in log_df.columns
        else _parse_elements(F.col("body"))
    )
    record_count = F.when(F.col("http_status") == HTTP_OK, F.array_size(elements))
    valid_response_id = F.when(F.isnotnull("records"), F.col("response_id"))
    limit = F.coalesce(
        F.min_by("page_limit", valid_response_id), F.max_by("page_limit", "response_id")
    )
    return (
        log_df.withColumn("records", record_count)
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", "response_id").alias("last_status"),
            F.min_by("records", valid_response_id).alias("records"),
            limit.alias("page_limit"),
        )
    )


def find_unfinished_pulls(pages: DataFrame) -> DataFrame:
    """Return each pull's last :func:`get_page_status` row if the page is full, implying another."""
    return first_per_key(pages, ["pull_id"], F.desc("page_offset")).filter(
        is_full_page()
    )


def is_full_page() -> Column:
    """Return a predicate for :func:`get_page_status` rows that reached their page limit."""
    return (F.col("page_limit") > 0) & (F.col("records") >= F.col("page_limit"))


def find_pages_to_refetch(pages: DataFrame) -> DataFrame:
    """Return the pages a resumed download must fetch, given stored :func:`get_page_status` output.

    These are the pages that never succeeded, and the next page of a pull that ends on a full one.
    """
    failed_pages = pages.filter(F.isnull("records")).select(
        *PAGE_KEY, F.lit(FAILED).alias("reason"), "attempts", "last_status"
    )
    next_pages = find_unfinished_pulls(pages).select(
        "pull_id",
        (F.col("page_offset") + F.col("page_limit")).alias("page_offset"),
        F.lit(NEXT).alias("reason"),
        F.lit(0).alias("attempts"),
    )
    return failed_pages.unionByName(next_pages, allowMissingColumns=True)


def _parse_elements(body: Column) -> Column:
    return parse_json(body, ArrayType(VariantType()))


def _parse_records(body: Column) -> Column:
    """Parse the body into an array of string-typed records, with null for non-object elements."""
    quoted_body = quote_numbers(body)
    # A single non-object element fails the array parse; only then fall back to per-element parsing.
    fallback_records = F.transform(
        _parse_elements(quoted_body),
        lambda element: parse_json(F.to_json(element), TRIP_TEXT_SCHEMA),
    )
    return F.coalesce(
        parse_json(quoted_body, ArrayType(TRIP_TEXT_SCHEMA)), fallback_records
    )
