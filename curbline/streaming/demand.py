"""Streaming hourly demand per pickup area."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import HOUR, floor_time
from curbline.operators.cleaning import fill_outside_areas
from curbline.operators.joins import skew_aware_join
from curbline.operators.quality import MAX_DELAY_HOURS, is_late
from curbline.operators.rows import block_filter_pushdown, create_empty_df
from curbline.schema import PICKUP_AREA, START_TIME
from curbline.storage.files import join_path, is_write_complete, read_table, write_table
from curbline.storage.workspace import checkpoint
from curbline.streaming.sinks import LiveTable, start_appends, start_foreach_batch
from curbline.streaming.state import deduplicate_stream
from curbline.warehouse.upserts import UpsertTable

_WINDOW_KEY = ("window_start", PICKUP_AREA)
_BASELINE_KEY = (PICKUP_AREA, "weekday", "hour")


def start_area_demand(
    feed: DataFrame,
    folder: str,
    interval: str | None = None,
    max_delay: int = MAX_DELAY_HOURS,
) -> LiveTable:
    """Start a stream that counts distinct trips per pickup area and hourly start-time window.

    Records with no start time, or received more than ``max_delay`` hours after it, are quarantined
    in the ``set_aside`` subdirectory with a ``reason``. The check depends only on the record itself,
    not on earlier records, so it is deterministic on replay.
    """
    reason = F.when(F.isnull(START_TIME), "undated").when(is_late(max_delay), "late")
    flagged_df = block_filter_pushdown(feed, START_TIME).withColumn("reason", reason)
    is_on_time = F.isnull("reason")
    quarantine = start_appends(
        flagged_df.filter(~is_on_time), join_path(folder, "set_aside"), interval
    )
    counts = _start_counting(
        _deduplicate_window_trips(flagged_df.filter(is_on_time)), folder, interval
    )
    return LiveTable(counts.queries + quarantine.queries, counts.read)


def start_demand_vs_history(
    feed: DataFrame, history: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Start a stream comparing hourly demand to the ``history`` baseline by area, weekday and hour.

    The baseline is computed and stored on the first run, so every batch joins against the same data.
    """
    spark, baseline, baseline_path = (
        feed.sparkSession,
        compute_demand_baseline(history),
        join_path(folder, "norm"),
    )
    if not is_write_complete(spark, baseline_path):
        write_table(baseline, baseline_path)
    baseline = read_table(spark, baseline_path, baseline.schema)

    def compare_to_baseline(counts: DataFrame) -> DataFrame:
        time_cols = {
            "weekday": F.weekday("window_start"),
            "hour": F.hour("window_start"),
        }
        return skew_aware_join(
            counts.withColumns(time_cols), baseline, _BASELINE_KEY, "left"
        ).select(
            *_WINDOW_KEY,
            "total_trips",
            F.zeroifnull("expected_trips").alias("expected_trips"),
            (F.col("total_trips") / F.col("expected_trips")).alias("demand_ratio"),
        )

    valid_df = block_filter_pushdown(feed, START_TIME).filter(F.isnotnull(START_TIME))
    return _start_counting(
        _deduplicate_window_trips(valid_df), folder, interval, compare_to_baseline
    )


def compute_demand_baseline(history: DataFrame) -> DataFrame:
    """Compute mean distinct trips per pickup area, weekday and hour over the dates in ``history``."""
    valid_df = fill_outside_areas(history).filter(F.isnotnull(START_TIME))
    hourly_counts = valid_df.groupBy(
        F.col(START_TIME).cast("date").alias("date"),
        PICKUP_AREA,
        F.hour(START_TIME).alias("hour"),
    ).agg(F.count_distinct("trip_id").alias("trips"))
    # Flag one row per date so that distinct dates can be counted without rescanning the trips.
    row_number = F.row_number().over(
        Window.partitionBy("date").orderBy(PICKUP_AREA, "hour")
    )
    dates_per_weekday = F.sum("dates").over(Window.partitionBy("weekday"))
    return (
        hourly_counts.withColumns(
            {"weekday": F.weekday("date"), "marks_date": row_number == 1}
        )
        .groupBy(*_BASELINE_KEY)
        .agg(F.sum("trips").alias("trips"), F.count_if("marks_date").alias("dates"))
        .select(
            *_BASELINE_KEY, (F.col("trips") / dates_per_weekday).alias("expected_trips")
        )
    )


def _deduplicate_window_trips(records: DataFrame) -> DataFrame:
    """Deduplicate records by hourly window, pickup area and trip ID."""
    windowed_df = fill_outside_areas(records).withColumn(
        "window_start", floor_time(F.col(START_TIME), HOUR)
    )
    return deduplicate_stream(windowed_df.select(*_WINDOW_KEY, "trip_id"))


def _start_counting(
    window_trips: DataFrame,
    folder: str,
    interval: str | None,
    enrich: Callable[[DataFrame], DataFrame] = lambda counts: counts,
) -> LiveTable:
    """Start a stream that adds new trips to the stored counts, applying ``enrich`` to changed rows."""

    def count_trips(df: DataFrame) -> DataFrame:
        return df.groupBy(*_WINDOW_KEY).agg(F.count("*").alias("total_trips"))

    spark = window_trips.sparkSession
    schema = enrich(count_trips(create_empty_df(spark, window_trips.schema))).schema
    table = UpsertTable(spark, join_path(folder, "table"), schema, _WINDOW_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint because the lookup reads the counts twice, but state must be updated only once.
        batch_counts = checkpoint(count_trips(batch_df))
        total = F.col("total_trips") + F.zeroifnull("previous.total_trips")
        updated_counts = table.with_previous(batch_counts, before=batch_id).withColumn(
            "total_trips", total
        )
        table.upsert(enrich(updated_counts), batch_id)

    return LiveTable(
        (start_foreach_batch(window_trips, upsert_batch, folder, interval),), table.read
    )
