"""Approximate aggregations that shuffle compact sketches instead of trip rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.cleaning import all_present
from curbline.operators.congestion import changes_area, is_metered, pace
from curbline.schema import PICKUP_AREA, ROUTE_COLUMNS, START_TIME, TRACT_COLUMNS

# Square root of about a million input splits, limiting each merge level to about 1,000 sketches.
_MERGE_LANES = 1024


def approx_active_taxis(trips: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate distinct taxis per date and pickup area. A null date or area denotes a total.

    Each group gets a theta sketch, and totals are unions of those sketches. A sketch is exact up to
    ``k = 2 ** lg_nom_entries`` taxis, has a relative standard error of ``1 / sqrt(k)`` beyond that,
    and is unaffected by input order or duplicates.
    """
    # Sketches ignore empty strings, which are valid taxi IDs here, so hash the ID first.
    taxi_sketch = F.theta_sketch_agg(F.xxhash64("taxi_id"), lg_nom_entries)
    valid_trips = trips.filter(all_present("taxi_id", START_TIME))
    sketches = _aggregate_sketches(
        valid_trips.withColumn("trip_date", F.col(START_TIME).cast("date")),
        ("trip_date", PICKUP_AREA),
        {"cabs": taxi_sketch},
        lambda name: F.theta_union_agg(name, lg_nom_entries),
    )
    for key in ("trip_date", PICKUP_AREA):
        sketches = sketches.withColumn(key, F.explode(F.array(key, F.lit(None))))
    # An all-null row produces the grand total even for empty input, which a cube would not.
    return (
        sketches.unionByName(
            trips.sparkSession.range(1).select(), allowMissingColumns=True
        )
        .groupBy("trip_date", PICKUP_AREA)
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("cabs", lg_nom_entries)).alias(
                "active_taxis"
            )
        )
    )


def approx_trip_quantiles(
    trips: DataFrame,
    measures: Sequence[str] = ("fare", "trip_miles", "trip_seconds"),
    percentiles: Sequence[int] = (50, 90, 99),
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate percentiles of each measure per pickup area using KLL sketches.

    Results are exact up to ``sketch_size`` values. Beyond that they are nondeterministic, with a
    standard error in normalized rank of about ``1 / sketch_size``.
    """
    values = {measure: F.col(measure) for measure in measures}
    return (
        _build_quantile_sketches(trips, [PICKUP_AREA], values, sketch_size)
        .unpivot(PICKUP_AREA, list(measures), "measure", "sketch")
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {
                f"p{percentile}": _quantile("sketch", percentile / 100)
                for percentile in percentiles
            }
        )
        .drop("sketch")
    )


def approx_route_pace_quantiles(trips: DataFrame, sketch_size: int = 1024) -> DataFrame:
    """Estimate median and 90th-percentile pace per route, as in :func:`approx_trip_quantiles`."""
    metered_trips = trips.filter(changes_area() & is_metered())
    return _build_quantile_sketches(
        metered_trips, ROUTE_COLUMNS, {"paces": pace()}, sketch_size
    ).select(
        *ROUTE_COLUMNS,
        F.kll_sketch_get_n_double("paces").alias("total_trips"),
        _quantile("paces", 0.5).alias("median_pace"),
        _quantile("paces", 0.9).alias("p90_pace"),
    )


def find_frequent_tract_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find directed census tract pairs with at least ``min_share`` of trips that have both tracts.

    Partial aggregate size is bounded by the number of tract pairs rather than the row count, so
    exact counts are as compact as a sketch and ``estimated_trips`` has no error.
    """
    valid_trips = trips.filter(all_present(*TRACT_COLUMNS))
    routes = valid_trips.groupBy(*TRACT_COLUMNS).agg(
        F.count("*").alias("estimated_trips")
    )
    total_trips = routes.agg(F.sum("estimated_trips")).scalar()
    return routes.filter(F.col("estimated_trips") / total_trips >= min_share)


def _aggregate_sketches(
    rows: DataFrame,
    key: Sequence[str],
    sketch_exprs: Mapping[str, Column],
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Build the named sketches for each group using a two-level tree aggregation.

    Each task emits a sketch of up to a few hundred kilobytes per group. These are first merged in
    intermediate buckets, since a single task could not handle the sketches of a million splits.
    """
    merge_bucket = (F.spark_partition_id() % _MERGE_LANES).alias("_lane")
    return (
        rows.select("*", merge_bucket)
        .groupBy(*key, "_lane")
        .agg(*(expr.alias(name) for name, expr in sketch_exprs.items()))
        .groupBy(*key)
        .agg(*(merge_fn(name).alias(name) for name in sketch_exprs))
    )


def _build_quantile_sketches(
    rows: DataFrame, key: Sequence[str], values: Mapping[str, Column], size: int
) -> DataFrame:
    sketch_exprs = {
        name: F.kll_sketch_agg_double(value.cast("double"), size)
        for name, value in values.items()
    }
    return _aggregate_sketches(
        rows, key, sketch_exprs, lambda name: F.kll_merge_agg_double(name, size)
    )


def _quantile(sketch_col: str, probability: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch_col, F.lit(probability))
