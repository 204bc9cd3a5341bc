"""Data profiling and data quality queries for trips."""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.times import parse_iso_time
from curbline.operators import anomalies, profiling, quality
from curbline.operators.cleaning import parse_timestamps
from curbline.operators.star import trip_fact
from curbline.plans import inputs
from curbline.plans import shared_sql as sql
from curbline.schema import COMMON_COLUMNS
from curbline.sources import dataset


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in the warehouse."""
    return profiling.trip_count(inputs.trips(spark, data_dir))


TRIP_COUNT_SQL = f"WITH {sql.TRIPS} SELECT count(*) AS trip_count FROM trips"


def avg_fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fare per payment type over distinct payment tuples."""
    return profiling.avg_fare_by_payment(inputs.get_payment_tuples(spark, data_dir))


def avg_fare_by_payment_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average fare per payment type, weighting each trip equally."""
    return profiling.avg_fare_by_payment(inputs.trips(spark, data_dir))


_MEAN_FARES = (
    "SELECT payment_type, avg(fare) AS price FROM {} GROUP BY 1 ORDER BY 1 NULLS FIRST"
)
TUPLE_FARE_BY_PAYMENT_SQL = f"WITH {sql.PAYMENTS} {_MEAN_FARES.format('payments')}"
TRIP_FARE_BY_PAYMENT_SQL = f"WITH {sql.TRIPS} {_MEAN_FARES.format('trips')}"


def trip_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and average fare and distance; the duration columns repeat the distance."""
    return profiling.trip_summary_stats(inputs.trips(spark, data_dir))


def trip_summary_stats_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max and average fare, distance and duration in seconds."""
    return profiling.trip_summary_stats(
        inputs.trips(spark, data_dir), duration_col="trip_seconds"
    )


def _summary_sql(**measures: str) -> str:
    agg_exprs = (
        f"{statistic}({column}) AS {statistic}_{name}"
        for name, column in measures.items()
        for statistic in ("min", "max", "avg")
    )
    return f"WITH {sql.TRIPS} SELECT {', '.join(agg_exprs)} FROM trips"


SUMMARY_STATS_SQL = _summary_sql(
    fare="fare", distance="trip_miles", duration="trip_miles"
)
TIMED_SUMMARY_STATS_SQL = _summary_sql(
    fare="fare", distance="trip_miles", duration="trip_seconds"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse trips with a null start time, end time, fare or distance."""
    return profiling.null_profile(inputs.trips(spark, data_dir))


NULL_PROFILE_SQL = f"""
WITH {sql.TRIPS}
SELECT nullif(count(*), 0) - count(trip_start_timestamp) AS null_trip_start,
    nullif(count(*), 0) - count(trip_end_timestamp) AS null_trip_end,
    nullif(count(*), 0) - count(fare) AS null_fare,
    nullif(count(*), 0) - count(trip_miles) AS null_distance
FROM trips
"""


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values in every raw column."""
    return quality.profile_columns(dataset.read(spark, data_dir, dataset.HISTORY))


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
        count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
        count(DISTINCT {name}) AS distinct_count, null_count / nullif(count(*), 0) AS null_share
    FROM taxi_trips""" for name in dataset.SCHEMAS[dataset.HISTORY].names)


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, corrected, resent, late-arriving and undated feed records per day."""
    feed_df = parse_timestamps(
        dataset.read(spark, data_dir, dataset.FEED), parse_iso_time
    )
    return quality.build_feed_delivery_report(feed_df)


FEED_DELIVERIES_SQL = f"""
WITH {sql.FEED},
deliveries AS (
    SELECT *, row_number() OVER trip = 1 AS new_trip,
        content IS DISTINCT FROM lag(content) OVER trip AS new_values
    FROM (SELECT *, struct_pack({", ".join(COMMON_COLUMNS)}) AS content FROM feed)
    WINDOW trip AS (PARTITION BY trip_id ORDER BY feed_seq)
)
SELECT received_at::DATE AS received_date, count(*) AS records,
    count(*) FILTER (new_trip) AS new_trips,
    count(*) FILTER (new_values AND NOT new_trip) AS corrections,
    count(*) FILTER (NOT new_values) AS resends,
    count(*) FILTER (received_at > trip_start_timestamp + INTERVAL 24 HOUR) AS late_records,
    count(*) FILTER (trip_start_timestamp IS NULL) AS undated_records
FROM deliveries GROUP BY ALL
"""


def fare_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct payment tuples in five fare buckets."""
    return profiling.fare_distribution(inputs.get_payment_tuples(spark, data_dir))


def fare_distribution_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in five fare buckets."""
    return profiling.fare_distribution(inputs.trips(spark, data_dir))


# Both histograms compute the bucket index by counting the boundaries a value has crossed.
_FARE_BANDS = """
SELECT ['<$5', '$5-$10', '$10-$20', '$20-$50', '>$50'][
    coalesce(1 + (fare >= 5)::INT + (fare > 10)::INT + (fare > 20)::INT + (fare > 50)::INT, 5)
] AS fare_range, count(*) AS trip_count
FROM {} GROUP BY 1 ORDER BY 1
"""
TUPLE_FARE_BANDS_SQL = f"WITH {sql.PAYMENTS} {_FARE_BANDS.format('payments')}"
TRIP_FARE_BANDS_SQL = f"WITH {sql.TRIPS} {_FARE_BANDS.format('trips')}"


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in four distance buckets; null distances go in the highest bucket."""
    return profiling.distance_distribution(inputs.trips(spark, data_dir))


def distance_distribution_null_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per distance bucket, with a separate bucket for null distances."""
    return profiling.distance_distribution(
        inputs.trips(spark, data_dir), null_label="unknown"
    )


_DISTANCE_BANDS = """
SELECT coalesce(['<1 mile', '1-5 miles', '5-10 miles', '>10 miles'][
    1 + (trip_miles >= 1)::INT + (trip_miles > 5)::INT + (trip_miles > 10)::INT
], '{}') AS distance_range, count(*) AS trip_count
FROM trips GROUP BY 1 ORDER BY 1
"""
DISTANCE_BANDS_SQL = f"WITH {sql.TRIPS} {_DISTANCE_BANDS.format('>10 miles')}"
DISTANCE_BANDS_WITH_UNKNOWN_SQL = (
    f"WITH {sql.TRIPS} {_DISTANCE_BANDS.format('unknown')}"
)


def fast_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that cover more than 10 miles in under a minute."""
    return anomalies.fast_trip_anomalies(trip_fact(inputs.history(spark, data_dir)))


FAST_TRIPS_WITHOUT_IDS_SQL = f"""
WITH {sql.TRIPS} SELECT {sql.FACT_VALUES} FROM trips WHERE {sql.IS_FAST}
"""


def slow_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that last over an hour and cover less than a mile."""
    return anomalies.slow_trip_anomalies(trip_fact(inputs.history(spark, data_dir)))


SLOW_TRIPS_WITHOUT_IDS_SQL = f"""
WITH {sql.TRIPS} SELECT {sql.FACT_VALUES} FROM trips WHERE {sql.IS_SLOW}
"""


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fast and slow trip anomalies and compute their percentage of all trips."""
    return anomalies.anomaly_summary(inputs.trips(spark, data_dir))


ANOMALY_SUMMARY_SQL = f"""
WITH {sql.TRIPS}
SELECT count(*) FILTER {sql.IS_FAST} AS fast_trips, count(*) FILTER {sql.IS_SLOW} AS slow_trips,
    fast_trips + slow_trips AS anomalies, count(*) AS total_trips,
    100 * anomalies / nullif(total_trips, 0) AS anomaly_pct
FROM trips
"""
