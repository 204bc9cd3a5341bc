"""Streaming aggregates that support retractions.

Each trip is represented by one record, which a later arrival may supersede. The state store holds
each trip's current contribution and emits a changelog of additions and retractions. Each batch
applies those changes to the stored results without rereading earlier trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.cleaning import fill_outside_areas
from curbline.operators.congestion import CONGESTED_PACE, changes_area, is_metered, pace
from curbline.operators.demand import demand_grid, hour_of_day
from curbline.operators.fleet import recommend_fleet_changes
from curbline.operators.rows import create_empty_df
from curbline.schema import PICKUP_AREA, ROUTE_COLUMNS, START_TIME
from curbline.storage.files import join_path
from curbline.storage.workspace import checkpoint
from curbline.streaming.sinks import LiveTable, start_foreach_batch
from curbline.streaming.state import build_changelog
from curbline.warehouse.upserts import UpsertTable

_GRID_CELL_KEY = (PICKUP_AREA, "hour_of_day")
_ROUTE_WINDOW_KEY = ("window_start", *ROUTE_COLUMNS)

# Paces are summed as fixed-point integers, so retractions leave no rounding error. Each magnitude
# bucket spans this many powers of two and has its own unit and partial sums.
_MAGNITUDE_BITS = 32
_FRACTION_BITS = 53
_SUM_COLUMNS = ("trips", "congested", "units")


def start_fleet_recommendation(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Start a stream of the demand grid and fleet recommendations, using each trip's latest record."""
    spark = feed.sparkSession
    grid_cell = F.struct(PICKUP_AREA, hour_of_day())
    changelog = build_changelog(
        fill_outside_areas(feed), "trip_id", grid_cell, F.col("feed_seq")
    )
    schema = recommend_fleet_changes(
        demand_grid(create_empty_df(spark, feed.schema))
    ).schema
    table = UpsertTable(spark, join_path(folder, "table"), schema, _GRID_CELL_KEY)

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.withColumnRenamed("sign", "total_trips")
        grid = (
            deltas.unionByName(table.read(before=batch_id).select(deltas.columns))
            .groupBy(*_GRID_CELL_KEY)
            .agg(F.sum("total_trips").alias("total_trips"))
            .filter(F.col("total_trips") > 0)
        )
        # Replace the whole table: any change shifts the mean, which affects every recommendation.
        table.replace(recommend_fleet_changes(grid), batch_id)

    return LiveTable(
        (start_foreach_batch(changelog, apply_changes, folder, interval),), table.read
    )


def start_route_congestion(
    feed: DataFrame,
    folder: str,
    interval: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> LiveTable:
    """Start a stream of route pace over sliding start-time windows, using each trip's first record."""
    spark = feed.sparkSession
    is_eligible = changes_area() & is_metered() & F.isnotnull(START_TIME)
    trip = F.when(
        is_eligible, F.struct(START_TIME, *ROUTE_COLUMNS, pace().alias("pace"))
    )
    inverted_seq = F.bitwise_not("feed_seq")
    changelog = build_changelog(fill_outside_areas(feed), "trip_id", trip, inverted_seq)

    def aggregate_by_window(changes: DataFrame) -> DataFrame:
        windowed_df = changes.withColumn("window", F.window(START_TIME, length, slide))
        return _merge_partial_sums(
            _to_partial_sums(
                windowed_df.withColumn("window_start", F.col("window.start"))
            )
        )

    schema = aggregate_by_window(create_empty_df(spark, changelog.schema)).schema
    table = UpsertTable(spark, join_path(folder, "table"), schema, _ROUTE_WINDOW_KEY)

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint because the lookup reads the changes twice, but state must be updated only once.
        affected_df = table.with_previous(
            checkpoint(aggregate_by_window(batch_df)), before=batch_id
        )
        sums = F.concat("sums", F.coalesce("previous.sums", F.array()))
        table.upsert(
            _merge_partial_sums(affected_df.select(*_ROUTE_WINDOW_KEY, F.inline(sums))),
            batch_id,
        )

    query = start_foreach_batch(changelog, apply_changes, folder, interval)
    return LiveTable(
        (query,), lambda: table.read().filter(F.col("total_trips") > 0).drop("sums")
    )


def _magnitude_unit() -> Column:
    return F.pow(2.0, F.col("magnitude") * float(_MAGNITUDE_BITS) - _FRACTION_BITS)


def _to_partial_sums(changes: DataFrame) -> DataFrame:
    """Compute each change's contribution to its magnitude bucket; a negative ``sign`` retracts it."""
    sign, trip_pace = F.col("sign"), F.col("pace")
    return changes.withColumn(
        "magnitude", F.floor(F.log2(trip_pace) / _MAGNITUDE_BITS)
    ).withColumns(
        {
            "trips": sign,
            "congested": F.when(trip_pace > CONGESTED_PACE, sign).otherwise(0),
            "units": (sign * trip_pace / _magnitude_unit()).try_cast("decimal(28, 0)"),
        }
    )


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums into one row per route and window, with its metrics and exact ``sums``."""
    return (
        partial_sums.groupBy(*_ROUTE_WINDOW_KEY, "magnitude")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .groupBy(*_ROUTE_WINDOW_KEY)
        .agg(
            F.sum("trips").alias("total_trips"),
            F.try_divide(
                F.sum(F.col("units") * _magnitude_unit()), F.sum("trips")
            ).alias("avg_duration_per_mile"),
            F.sum("congested").alias("congested_trips"),
            F.collect_list(F.struct("magnitude", *_SUM_COLUMNS)).alias("sums"),
        )
    )
