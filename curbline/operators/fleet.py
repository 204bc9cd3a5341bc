"""Fleet sizing metrics and recommendations by area and time."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import format_month
from curbline.operators.demand import demand_grid
from curbline.operators.rows import union_all
from curbline.schema import DROPOFF_AREA, END_TIME, MONTH, PICKUP_AREA, START_TIME

# Thresholds for adding and withdrawing cabs, as multiples of the mean demand per area and hour.
INCREASE_THRESHOLD = 1.0
DECREASE_THRESHOLD = 0.8

# Recommendation labels as they appear in the reports.
INCREASE = "Increase fleet"
MAINTAIN = "Maintain fleet"
DECREASE = "Decrease fleet"


def recommend_fleet_changes(
    grid: DataFrame,
    upper: float = INCREASE_THRESHOLD,
    lower: float = DECREASE_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a recommendation to each demand grid row by comparing its trips with the group mean.

    A group holds one row per area and hour regardless of trip volume. The comparison uses decimals
    and avoids division, so a row exactly on a threshold always gets ``MAINTAIN``.
    """
    group_window = Window.partitionBy(*by)
    scaled_trips = F.col("total_trips") * F.count("*").over(group_window)
    group_total = F.sum("total_trips").over(group_window)
    recommendation = (
        F.when(scaled_trips > group_total * F.lit(Decimal(str(upper))), INCREASE)
        .when(scaled_trips < group_total * F.lit(Decimal(str(lower))), DECREASE)
        .otherwise(MAINTAIN)
    )
    return grid.withColumn("fleet_recommendation", recommendation)


def fleet_recommendation(
    trips: DataFrame,
    upper: float = INCREASE_THRESHOLD,
    lower: float = DECREASE_THRESHOLD,
) -> DataFrame:
    """Return a recommendation for every pickup area and hour that has trips, busiest first."""
    recommendations = recommend_fleet_changes(demand_grid(trips), upper, lower)
    return recommendations.orderBy(F.desc("total_trips"), PICKUP_AREA, "hour_of_day")


def fleet_recommendation_by_company(
    trips: DataFrame,
    upper: float = INCREASE_THRESHOLD,
    lower: float = DECREASE_THRESHOLD,
) -> DataFrame:
    """Return fleet recommendations for each company, relative to that company's own demand."""
    return recommend_fleet_changes(
        demand_grid(trips, "company"), upper, lower, by=["company"]
    )


def advice_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two results of :func:`fleet_recommendation` side by side; a missing cell has no advice."""

    def get_side_value(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    sides = {"before": before, "after": after}
    return (
        union_all(df.withColumn("side", F.lit(side)) for side, df in sides.items())
        .groupBy(PICKUP_AREA, "hour_of_day")
        .agg(
            *(
                F.zeroifnull(get_side_value(side, "total_trips")).alias(f"trips_{side}")
                for side in sides
            ),
            *(
                get_side_value(side, "fleet_recommendation").alias(f"advice_{side}")
                for side in sides
            ),
        )
    )


def company_scorecard(trips: DataFrame) -> DataFrame:
    """Compute trip count, market share, revenue and tip rate per company and start month."""
    trip_revenue = F.col("fare") + F.col("tips") + F.col("tolls") + F.col("extras")
    monthly_trips = F.sum("trip_count").over(Window.partitionBy(MONTH))
    return (
        trips.groupBy("company", format_month(F.col(START_TIME)).alias(MONTH))
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(trip_revenue).alias("revenue"),
            F.try_divide(F.sum("tips"), F.sum("fare")).alias("tip_rate"),
        )
        .withColumn("market_share", F.col("trip_count") / monthly_trips)
    )


def area_flow_balance(trips: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per area and hour, with cumulative net inflow since midnight."""
    running_window = Window.partitionBy("community_area").orderBy("hour_of_day")
    return (
        _explode_stops(trips)
        .groupBy("community_area", F.hour("time").alias("hour_of_day"))
        .agg(*_stop_counts())
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_inflow", F.sum("net_inflow").over(running_window))
    )


def minimum_fleet_size(trips: DataFrame) -> DataFrame:
    """Compute the cabs each area needs at midnight to serve the day's pickups without empty driving.

    This is the maximum of cumulative pickups minus earlier drop-offs. Stops are first aggregated by
    timestamp, so a window partition holds at most a day's timestamps, even in the busiest area.
    """
    running_window = Window.partitionBy("trip_date", "community_area").orderBy("time")
    earlier_dropoffs = F.sum("dropoffs").over(running_window) - F.col("dropoffs")
    # Timestamps without pickups never raise the maximum `lead`, and the first is never negative.
    return (
        _explode_stops(trips.filter(F.col(END_TIME) >= F.col(START_TIME)))
        .groupBy("community_area", "time")
        .agg(*_stop_counts())
        .withColumn("trip_date", F.col("time").cast("date"))
        .withColumn("lead", F.sum("pickups").over(running_window) - earlier_dropoffs)
        .groupBy("trip_date", "community_area")
        .agg(F.sum("pickups").alias("pickups"), F.max("lead").alias("cabs_needed"))
        .filter(F.col("pickups") > 0)
    )


def _explode_stops(trips: DataFrame) -> DataFrame:
    """Explode trips into pickup and drop-off rows in a single scan, dropping null timestamps."""
    stop_structs = [
        F.struct(
            F.col(area_col).alias("community_area"),
            F.col(time_col).alias("time"),
            F.lit(time_col == START_TIME).alias("is_pickup"),
        )
        for area_col, time_col in ((PICKUP_AREA, START_TIME), (DROPOFF_AREA, END_TIME))
    ]
    return trips.select(F.inline(F.array(*stop_structs))).filter(
        F.col("time").isNotNull()
    )


def _stop_counts() -> tuple[Column, Column]:
    is_pickup = F.col("is_pickup")
    return F.count_if(is_pickup).alias("pickups"), F.count_if(~is_pickup).alias(
        "dropoffs"
    )
