"""Per-taxi timeline operators: shift sessionization, idle time and fleet utilization.

Unregistered meters all report the same taxi id, so the data can be heavily skewed on that key.
No operator here sends all of a taxi's trips to a single task: trips are either pre-aggregated
into time buckets, or split into blocks whose boundaries are reconciled afterwards.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbline.functions.times import HOUR, epoch_seconds, from_epoch_seconds
from curbline.operators.cleaning import all_present, deduplicate_trips
from curbline.schema import (
    DROPOFF_AREA,
    END_TIME,
    PICKUP_AREA,
    ROUTE_COLUMNS,
    START_TIME,
)
from curbline.storage.workspace import checkpoint

# A longer gap ends a shift and no longer counts as idle time between trips.
MAX_BREAK_SECONDS = 4 * HOUR

BLOCK_TRIPS = 2**16


def sessionize_taxi_shifts(
    trips: DataFrame, max_break: int = MAX_BREAK_SECONDS
) -> DataFrame:
    """Sessionize each taxi's trips into shifts, splitting on gaps over ``max_break`` seconds.

    Trips that start in the same ``max_break``-second time bucket always belong to the same shift.
    Pre-aggregating by bucket leaves only a few rows per taxi and day for the window to sort.
    """
    slot_totals = (
        deduplicate_trips(
            _get_trip_intervals(trips),
            "taxi_id",
            "start",
            "end",
            "trip_seconds",
            "fare",
        )
        .groupBy("taxi_id", F.floor(F.col("start") / max(max_break, 1)).alias("slot"))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.count("*").alias("trips"),
            F.sum("trip_seconds").alias("seconds"),
            F.sum("fare").alias("fare"),
        )
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("slot")
    max_previous_end = F.max("end").over(
        taxi_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slot_totals.withColumn(
            "after_break", F.col("start") - max_previous_end > max_break
        )
        .withColumn("shift_no", F.count_if("after_break").over(taxi_window))
        .groupBy("taxi_id", "shift_no")
        .agg(
            from_epoch_seconds(F.min("start")).alias("shift_start"),
            from_epoch_seconds(F.max("end")).alias("shift_end"),
            F.sum("trips").alias("trip_count"),
            F.zeroifnull(F.sum("seconds")).alias("metered_seconds"),
            F.zeroifnull(F.sum("fare")).alias("total_fare"),
        )
        .drop("shift_no")
    )


def compute_idle_between_trips(
    trips: DataFrame, max_idle: int = MAX_BREAK_SECONDS, block_trips: int = BLOCK_TRIPS
) -> DataFrame:
    """Compute the idle gap count and average idle time per drop-off area and next pickup area.

    Trips are range-partitioned and sorted by taxi, start, end and trip id, which balances the
    partitions regardless of skew, then split into blocks of ``block_trips`` rows. Within a block,
    each trip is paired with the taxi's next trip. Only a taxi's first and last trip in each block
    are used for pairing across blocks.
    """
    sort_columns = ("taxi_id", "start", "end", "trip_id")
    indexed_trips = (
        deduplicate_trips(
            _get_trip_intervals(trips), "taxi_id", "start", "end", *ROUTE_COLUMNS
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("block", F.col("place") - F.col("place") % block_trips)
        .withColumnsRenamed({PICKUP_AREA: "area", DROPOFF_AREA: "from_area"})
    )
    idle_seconds = F.col("next_start") - F.col("end")
    is_idle_gap = idle_seconds.between(0, max_idle)
    is_last = F.isnull("next_start")

    def add_next_pickup(df: DataFrame, window: WindowSpec) -> DataFrame:
        lead_columns = {"next_start": F.lead("start"), "to_area": F.lead("area")}
        return df.withColumns(
            {name: lead.over(window) for name, lead in lead_columns.items()}
        )

    # For cross-block pairing, collapse a taxi's trips in a block to first pickup and last drop-off.
    block_window = Window.partitionBy("block", "taxi_id").orderBy("place")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_pickup = (
        F.first(name).over(running_window).alias(name) for name in ("start", "area")
    )
    block_span = F.when(is_last, F.struct("taxi_id", "block", *first_pickup, "end"))
    # Each query plan resamples the range bounds, so both branches below must share one checkpoint.
    block_aggregates = checkpoint(
        add_next_pickup(indexed_trips, block_window)
        .withColumn("run", block_span)
        .filter(is_idle_gap | is_last)
        .groupBy("from_area", "to_area", "run")
        .agg(F.count("*").alias("gaps"), F.sum(idle_seconds).alias("idle"))
    )

    block_spans = block_aggregates.filter(F.isnotnull("run")).select(
        "from_area", "run.*"
    )
    cross_block_gaps = (
        add_next_pickup(block_spans, Window.partitionBy("taxi_id").orderBy("block"))
        .filter(is_idle_gap)
        .select(
            "from_area", "to_area", F.lit(1).alias("gaps"), idle_seconds.alias("idle")
        )
    )
    within_block_gaps = block_aggregates.filter(F.isnull("run")).drop("run")
    return (
        within_block_gaps.unionByName(cross_block_gaps)
        .groupBy("from_area", "to_area")
        .agg(
            F.sum("gaps").alias("gap_count"),
            (F.sum("idle") / F.sum("gaps") / 60).alias("avg_idle_minutes"),
        )
    )


def compute_hourly_fleet_utilization(trips: DataFrame) -> DataFrame:
    """Compute, per clock hour, the number of occupied taxis and their share of time occupied.

    Trips are split into segments at hour boundaries, keeping only the longest segment per taxi
    and start second. Each taxi therefore has at most 3,600 segments per hour. Time covered by
    duplicate or overlapping trips is counted once.
    """
    valid_trips = trips.filter(
        all_present("taxi_id", START_TIME) & (F.col("trip_seconds") > 0)
    ).select("taxi_id", epoch_seconds(F.col(START_TIME)).alias("start"), "trip_seconds")
    start, hour = F.col("start"), F.col("hour")
    end = start + F.col("trip_seconds")
    hour_buckets = F.sequence(start - F.pmod(start, F.lit(HOUR)), end - 1, F.lit(HOUR))
    segments = (
        valid_trips.withColumn("hour", F.explode(hour_buckets))
        .groupBy("hour", "taxi_id", F.greatest(start, hour).alias("begin"))
        .agg(F.max(F.least(end, hour + HOUR)).alias("until"))
    )
    taxi_hour_window = Window.partitionBy("hour", "taxi_id").orderBy("begin")
    covered_until = F.max("until").over(
        taxi_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_seconds = F.greatest(
        F.col("until") - F.greatest("begin", "covered_until"), F.lit(0)
    )
    return (
        segments.withColumn("covered_until", covered_until)
        .groupBy("hour")
        .agg(
            F.count_if(F.isnull("covered_until")).alias("active_taxis"),
            F.sum(uncovered_seconds).alias("busy_seconds"),
        )
        .select(
            from_epoch_seconds(hour).alias("hour_start"),
            "active_taxis",
            "busy_seconds",
            (F.col("busy_seconds") / (F.col("active_taxis") * HOUR)).alias(
                "utilization"
            ),
        )
    )


def _get_trip_intervals(trips: DataFrame) -> DataFrame:
    """Keep trips with a taxi id and end >= start, adding both times as epoch seconds."""
    valid_trips = trips.filter(
        F.isnotnull("taxi_id") & (F.col(END_TIME) >= F.col(START_TIME))
    )
    return valid_trips.withColumns(
        {
            "start": epoch_seconds(F.col(START_TIME)),
            "end": epoch_seconds(F.col(END_TIME)),
        }
    )
