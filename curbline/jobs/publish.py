"""Run the standard analyses on a stored warehouse and write their results."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.concurrency import run_once, run_concurrently
from curbline.operators import anomalies, cells, congestion, demand, fleet, profiling
from curbline.operators.rows import union_all
from curbline.operators.star import FACT_COLUMNS, StarSchema, trip_details, with_fares
from curbline.schema import PICKUP_AREA, ROUTE_COLUMNS
from curbline.storage.buckets import use_bucket_ordering
from curbline.storage.files import join_path, read_marker, write_marker, write_table
from curbline.storage.workspace import checkpoint
from curbline.warehouse.catalog import register_warehouse
from curbline.warehouse.store import get_load_id, write_warehouse

# Grouping sets computed in one fact table scan. Their size does not grow with daily trip volume.
BY_PICKUP_TIME = (PICKUP_AREA, "weekday", "hour")
BY_ROUTE = ROUTE_COLUMNS
BY_DATE_BAND = ("date", "distance_range")

_GROUPINGS = (BY_PICKUP_TIME, BY_ROUTE, BY_DATE_BAND)


class AnalysisSources:
    """Warehouse tables and lazily computed intermediate results shared across analyses."""

    def __init__(self, star: StarSchema):
        self.star = star
        self.trips = star.trips
        self.fact = star.trips.select(*FACT_COLUMNS)
        self.fares = run_once(lambda: with_fares(star))
        self.profile = run_once(
            lambda: checkpoint(profiling.aggregate_profile_totals(self.fares()))
        )
        self.anomalies = run_once(
            lambda: checkpoint(
                self.fact.filter(anomalies.is_fast() | anomalies.is_slow())
            )
        )
        self.routes = run_once(
            lambda: checkpoint(congestion.route_congestion(self.demand(BY_ROUTE)))
        )
        self._cells = run_once(lambda: checkpoint(_preaggregate_trips(star.trips)))

    def demand(self, grouping: tuple[str, ...] = BY_PICKUP_TIME) -> DataFrame:
        """Return one grouping set's pre-aggregated rows, for analyses at that grain or coarser."""
        if grouping not in _GROUPINGS:
            raise ValueError(
                f"the trips are counted by {_GROUPINGS}, not by {grouping}"
            )
        other_keys = set().union(*_GROUPINGS) - set(grouping)
        return cells.by(self._cells(), grouping).drop(*other_keys)


Analysis = Callable[[AnalysisSources], DataFrame]

STANDARD_ANALYSES: dict[str, Analysis] = {
    "trip_details": lambda src: trip_details(src.star),
    "trip_count": lambda src: profiling.trip_count(src.demand()),
    "avg_fare_by_payment": lambda src: profiling.avg_fare_by_payment(
        src.star.transactions
    ),
    "daily_trips_moving_avg": lambda src: demand.daily_trips_moving_avg(
        src.demand(BY_DATE_BAND)
    ),
    "trip_summary_stats": lambda src: profiling.trip_summary_stats(src.profile()),
    "null_profile": lambda src: profiling.null_profile(src.profile()),
    "fare_distribution": lambda src: profiling.fare_distribution(src.star.transactions),
    "distance_distribution": lambda src: profiling.distance_distribution(
        src.demand(BY_DATE_BAND)
    ),
    "trips_by_hour": lambda src: demand.trips_by_hour(src.demand()),
    "trips_by_weekday": lambda src: demand.trips_by_weekday(src.demand()),
    "top_pickup_areas": lambda src: demand.top_pickup_areas(src.demand()),
    "top_dropoff_areas": lambda src: demand.top_dropoff_areas(src.demand(BY_ROUTE)),
    "fast_trip_anomalies": lambda src: anomalies.fast_trip_anomalies(src.anomalies()),
    "slow_trip_anomalies": lambda src: anomalies.slow_trip_anomalies(src.anomalies()),
    "peak_demand_hours": lambda src: demand.peak_demand_hours(src.demand()),
    "high_demand_pickups": lambda src: demand.high_demand_pickups(src.demand()),
    "avg_duration_by_hour": lambda src: congestion.avg_duration_by_hour(src.demand()),
    "top_congested_routes": lambda src: congestion.sort_slowest_first(
        src.routes()
    ).limit(demand.TOP_K),
    "peak_hour_hotspots": lambda src: demand.peak_hour_hotspots(src.demand()),
    "route_congestion": lambda src: src.routes(),
    "fleet_recommendation": lambda src: fleet.fleet_recommendation(src.demand()),
}

_SOURCE_MARKER = "_WAREHOUSE_LOAD"


def publish_analyses(
    spark: SparkSession,
    warehouse_folder: str,
    output_folder: str,
    trips: DataFrame | None = None,
    analyses: Mapping[str, Analysis] = STANDARD_ANALYSES,
    database: str | None = None,
    refresh: bool = False,
) -> dict[str, DataFrame]:
    """Write each analysis of the registered warehouse to its own folder, and return the results.

    If cleaned ``trips`` are given, the warehouse is first loaded from them. Each completed result
    is marked with the warehouse load id. A rerun reuses results with a matching load id, unless
    ``refresh`` is set, and overwrites all others.
    """
    if trips is not None:
        write_warehouse(trips, warehouse_folder)
    sources = AnalysisSources(register_warehouse(spark, warehouse_folder, database))
    publish_fn = partial(
        publish, spark, stamp=get_load_id(spark, warehouse_folder), refresh=refresh
    )
    writes = (
        partial(publish_fn, partial(analysis, sources), join_path(output_folder, name))
        for name, analysis in analyses.items()
    )
    with use_bucket_ordering(spark):
        return dict(zip(analyses, run_concurrently(spark, writes), strict=True))


def publish(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    folder: str,
    stamp: str,
    refresh: bool = False,
) -> DataFrame:
    """Write a result marked with its source version ``stamp``; reuse a match unless ``refresh``."""
    marker_path = join_path(folder, _SOURCE_MARKER)
    if not refresh and read_marker(spark, marker_path) == stamp:
        return spark.read.parquet(folder)
    result = write_table(compute(), folder)
    write_marker(spark, marker_path, stamp)
    return result


def count_result_rows(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each ``analysis``, including those with no rows."""
    spark = next(iter(results.values())).sparkSession
    names = spark.range(1).select(F.explode(F.lit(list(results))).alias("analysis"))
    rows = (
        result.select(F.lit(name).alias("analysis")) for name, result in results.items()
    )
    return (
        union_all([names, *rows])
        .groupBy("analysis")
        .agg((F.count("*") - 1).alias("row_count"))
    )


def _preaggregate_trips(trips: DataFrame) -> DataFrame:
    derived = {"distance_range": profiling.distance_range(), "pace": congestion.pace()}
    mean_aggs = cells.build_aggregates(["trip_seconds", "pace"], F.count, F.sum)
    # Keep one representative distance, so re-bucketing an aggregated row gives the same bucket.
    min_distance = F.min("trip_miles").alias("trip_miles")
    return demand.preaggregate(
        trips.withColumns(derived), _GROUPINGS, [*mean_aggs, min_distance]
    )
