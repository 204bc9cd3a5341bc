"""Merge the historical export and the live feed into the latest version of each trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.repeats import DuplicateKeys
from curbline.operators.rows import first_per_key
from curbline.schema import COMMON_COLUMNS


def merge_history_and_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each trip's latest feed record, including nulls, falling back to its historical row.

    Both inputs must have parsed timestamps. The ``source`` column records each row's origin. A
    single shuffle removes duplicates, resends and superseded versions; single-record trips bypass
    it. The inputs are scanned several times and must not change between scans.
    """
    history_records = history.select(*COMMON_COLUMNS, F.lit("history").alias("source"))
    feed_records = feed.select(
        *COMMON_COLUMNS, F.lit("feed").alias("source"), "feed_seq"
    )
    sources = [history_records, feed_records]
    unique_records, duplicate_candidates = DuplicateKeys.of(sources, "trip_id").split(
        sources
    )
    latest_records = first_per_key(
        duplicate_candidates, ["trip_id"], F.desc_nulls_last("feed_seq")
    )
    return unique_records.unionByName(latest_records).drop("feed_seq")
