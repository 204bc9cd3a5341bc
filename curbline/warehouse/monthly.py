"""Maintenance of a warehouse whose fact table is partitioned by month."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.times import parse_time, timestamp_ntz_literal
from curbline.operators.cleaning import TimeParser, clean_trips, parse_timestamps
from curbline.operators.rows import block_filter_pushdown
from curbline.operators.star import FACT_TABLE, StarSchema, trip_fact
from curbline.schema import MONTH, START_TIME
from curbline.storage.files import join_path, contains, write_table
from curbline.storage.workspace import scratch
from curbline.warehouse import store


def reload_month(
    source: DataFrame, folder: str, month: str, parser: TimeParser = parse_time
) -> StarSchema:
    """Overwrite one fact partition (``yyyy-MM``) with its trips from a raw or cleaned ``source``.

    Other partitions are left untouched. New companies and payment tuples are appended to the
    dimensions. If the source has no trips for the month, the partition ends up empty.
    """
    spark = source.sparkSession
    fact_path = join_path(folder, FACT_TABLE)
    month_start = datetime.strptime(month, "%Y-%m")
    if contains(spark, fact_path, "*.parquet") or store.supports_incremental_loads(
        spark, folder
    ):
        raise store.WarehouseError(f"the fact in {folder} is not stored by month")

    with scratch(spark) as stage:
        trips_df = stage(
            clean_trips(_filter_by_start_month(source, month_start, parser))
        )
        store.begin_load(spark, folder, part=f"{month_start:%Y-%m}")
        fact_df = trip_fact(trips_df, *store.extend_dimensions(trips_df, folder))
        write_table(fact_df, join_path(fact_path, f"{MONTH}={month_start:%Y-%m}"))
    store.finish_load(spark, folder, uuid.uuid4().hex)
    return store.open_warehouse(spark, folder)


def summarize_months(fact_df: DataFrame) -> DataFrame:
    """Return the trip count, total miles, and earliest and latest start time for each month."""
    return fact_df.groupBy(MONTH).agg(
        F.count("*").alias("trip_count"),
        F.sum("trip_miles").alias("total_miles"),
        F.min(START_TIME).alias("first_start"),
        F.max(START_TIME).alias("last_start"),
    )


def _filter_by_start_month(
    source: DataFrame, first: datetime, parser: TimeParser
) -> DataFrame:
    start_time = F.col(START_TIME)
    if dict(source.dtypes)[START_TIME] == "string":
        source = block_filter_pushdown(parse_timestamps(source, parser), START_TIME)
    next_month = first.replace(
        year=first.year + first.month // 12, month=first.month % 12 + 1
    )
    return source.filter(
        (start_time >= timestamp_ntz_literal(first))
        & (start_time < timestamp_ntz_literal(next_month))
    )
