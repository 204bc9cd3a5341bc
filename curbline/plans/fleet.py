"""Queries on fleet sizing and cab activity."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators import dispatch, fleet, rebalancing, timelines
from curbline.operators.cleaning import deduplicate_trips, fill_outside_areas
from curbline.plans import inputs
from curbline.plans import shared_sql as sql
from curbline.schema import ROUTE_COLUMNS, START_TIME, TIME_COLUMNS

_TRIP_INTERVALS = f"""{sql.UNIQUE_TRIPS},
spans AS (
    SELECT *, trip_start_timestamp AS began, trip_end_timestamp AS ended
    FROM unique_trips WHERE ended >= began
)"""


def fleet_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend increasing, maintaining or decreasing the fleet for each pickup area and hour."""
    return fleet.fleet_recommendation(inputs.trips(spark, data_dir))


FLEET_ADVICE_SQL = (
    f"WITH {sql.TRIPS} {sql.fleet_advice()} ORDER BY 3 DESC, 1, 2 NULLS FIRST"
)


def fleet_recommendation_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet recommendations by company, pickup area and hour."""
    return fleet.fleet_recommendation_by_company(inputs.trips(spark, data_dir))


COMPANY_FLEET_ADVICE_SQL = f"WITH {sql.TRIPS} {sql.fleet_advice('company')}"


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip count, revenue, tip rate and market share for each company."""
    return fleet.company_scorecard(inputs.trips(spark, data_dir))


COMPANY_SCORECARD_SQL = f"""
WITH {sql.TRIPS}
SELECT company, strftime(trip_start_timestamp, '%Y-%m') AS trip_month, count(*) AS trip_count,
    sum(fare) + sum(tips) + sum(tolls) + sum(extras) AS revenue,
    sum(tips) / nullif(sum(fare), 0) AS tip_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY trip_month) AS market_share
FROM trips GROUP BY company, trip_month
"""


def area_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickups with drop-offs by area and hour to identify cab surpluses and deficits."""
    return fleet.area_flow_balance(inputs.trips(spark, data_dir))


FLOW_BALANCE_SQL = f"""
WITH {sql.TRIPS},
leaving(community_area, hour_of_day, cabs) AS (
    SELECT pickup_community_area, hour(trip_start_timestamp)::INT, count(*) FROM trips GROUP BY ALL
),
arriving(community_area, hour_of_day, cabs) AS (
    SELECT dropoff_community_area, hour(trip_end_timestamp)::INT, count(*) FROM trips GROUP BY ALL
)
SELECT community_area, hour_of_day, coalesce(leaving.cabs, 0) AS pickups,
    coalesce(arriving.cabs, 0) AS dropoffs, dropoffs - pickups AS net_inflow,
    sum(net_inflow) OVER (PARTITION BY community_area ORDER BY hour_of_day)::BIGINT
        AS running_inflow
FROM leaving FULL JOIN arriving USING (community_area, hour_of_day) WHERE hour_of_day IS NOT NULL
"""


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many cabs each area needs at the start of each day to avoid repositioning."""
    history = fill_outside_areas(
        inputs.history(spark, data_dir, filtered_on=TIME_COLUMNS)
    )
    return fleet.minimum_fleet_size(
        deduplicate_trips(history, *TIME_COLUMNS, *ROUTE_COLUMNS)
    )


MINIMUM_FLEET_SQL = f"""
WITH {_TRIP_INTERVALS},
stops(community_area, moment, change) AS (
    SELECT pickup_community_area, began, 1 FROM spans
    UNION ALL
    SELECT dropoff_community_area, ended, -1 FROM spans
),
balances AS (
    SELECT *, moment::DATE AS trip_date, sum(change) OVER (
        PARTITION BY trip_date, community_area ORDER BY moment, change DESC
    ) AS cabs_out
    FROM stops
)
SELECT trip_date, community_area, count(*) AS pickups,
    greatest(max(cabs_out), 0)::BIGINT AS cabs_needed
FROM balances WHERE change = 1 GROUP BY ALL
"""


def fleet_utilization_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each clock hour that active cabs are occupied."""
    return timelines.compute_hourly_fleet_utilization(
        inputs.history(spark, data_dir, filtered_on=[START_TIME])
    )


UTILIZATION_SQL = f"""
WITH {sql.UNIQUE_TRIPS},
rides AS (
    SELECT taxi_id, epoch(trip_start_timestamp)::BIGINT AS began, began + trip_seconds AS ended
    FROM unique_trips WHERE taxi_id IS NOT NULL AND began IS NOT NULL AND trip_seconds > 0
),
changes(taxi_id, moment, change) AS (
    SELECT taxi_id, began, 1 FROM rides UNION ALL SELECT taxi_id, ended, -1 FROM rides
),
occupied AS (
    SELECT taxi_id, moment AS began, lead(moment) OVER in_order AS ended FROM changes
    WINDOW in_order AS (PARTITION BY taxi_id ORDER BY moment)
    QUALIFY sum(change) OVER in_order > 0 AND ended > began
),
pieces AS (
    SELECT *, unnest(range(floor(began / 3600)::BIGINT * 3600, ended, 3600)) AS slot FROM occupied
)
SELECT make_timestamp(slot * 1000000) AS hour_start, count(DISTINCT taxi_id) AS active_taxis,
    sum(least(ended, slot + 3600) - greatest(began, slot))::BIGINT AS busy_seconds,
    busy_seconds / (3600 * active_taxis) AS utilization
FROM pieces GROUP BY slot
"""


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cab's trips into shifts."""
    return timelines.sessionize_taxi_shifts(
        inputs.history(spark, data_dir, filtered_on=TIME_COLUMNS)
    )


SHIFTS_SQL = f"""
WITH {_TRIP_INTERVALS},
marked AS (
    SELECT *, coalesce(began > INTERVAL 4 HOUR + max(ended) OVER (
        PARTITION BY taxi_id ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM spans WHERE taxi_id IS NOT NULL
),
assigned AS (
    SELECT *, max(began) FILTER (opens) OVER (PARTITION BY taxi_id ORDER BY began) AS shift_start
    FROM marked
)
SELECT taxi_id, shift_start, max(ended) AS shift_end, count(*) AS trip_count,
    coalesce(sum(trip_seconds), 0)::BIGINT AS metered_seconds, coalesce(sum(fare), 0) AS total_fare
FROM assigned GROUP BY ALL
"""


def idle_between_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate idle time between consecutive trips by drop-off area and next pickup area."""
    history = inputs.history(spark, data_dir, filtered_on=TIME_COLUMNS)
    return timelines.compute_idle_between_trips(fill_outside_areas(history))


IDLE_TIME_SQL = f"""
WITH {_TRIP_INTERVALS},
gaps AS (
    SELECT dropoff_community_area AS from_area, lead(pickup_community_area) OVER cab AS to_area,
        date_diff('second', ended, lead(began) OVER cab) / 60 AS minutes
    FROM spans WHERE taxi_id IS NOT NULL
    WINDOW cab AS (PARTITION BY taxi_id ORDER BY began, ended, trip_id)
)
SELECT from_area, to_area, count(*) AS gap_count, avg(minutes) AS avg_idle_minutes
FROM gaps WHERE minutes BETWEEN 0 AND 240 GROUP BY ALL
"""


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan hourly repositioning of empty cabs from surplus areas to deficit areas."""
    return rebalancing.plan_fleet_rebalancing(
        inputs.history(spark, data_dir, filtered_on=[START_TIME])
    )


def cab_dispatch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day's trips to the fewest cabs that can serve them, allowing repositioning."""
    return dispatch.cab_dispatch_schedule(
        inputs.history(spark, data_dir, filtered_on=TIME_COLUMNS)
    )
