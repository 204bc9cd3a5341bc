"""Rule-based detection of trips with inconsistent duration and distance readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fast anomaly covers over ten miles in under a minute, a slow one under a mile in over an hour.
FAST_MAX_SECONDS = 60
FAST_MIN_MILES = 10
SLOW_MIN_SECONDS = 3600
SLOW_MAX_MILES = 1


def is_fast(
    max_seconds: int = FAST_MAX_SECONDS, min_miles: float = FAST_MIN_MILES
) -> Column:
    """Return true for trips that cover more than ``min_miles`` in less than ``max_seconds``."""
    return (F.col("trip_seconds") < max_seconds) & (F.col("trip_miles") > min_miles)


def is_slow(
    min_seconds: int = SLOW_MIN_SECONDS, max_miles: float = SLOW_MAX_MILES
) -> Column:
    """Return true for trips that cover less than ``max_miles`` in more than ``min_seconds``."""
    return (F.col("trip_seconds") > min_seconds) & (F.col("trip_miles") < max_miles)


def anomaly_type() -> Column:
    """Classify a trip as ``fast`` or ``slow``, or return null if neither rule matches."""
    return F.when(is_fast(), "fast").when(is_slow(), "slow")


def fast_trip_anomalies(
    trips: DataFrame,
    max_seconds: int = FAST_MAX_SECONDS,
    min_miles: float = FAST_MIN_MILES,
) -> DataFrame:
    """Return trips that are impossibly fast."""
    return trips.filter(is_fast(max_seconds, min_miles))


def slow_trip_anomalies(
    trips: DataFrame,
    min_seconds: int = SLOW_MIN_SECONDS,
    max_miles: float = SLOW_MAX_MILES,
) -> DataFrame:
    """Return trips that are implausibly slow."""
    return trips.filter(is_slow(min_seconds, max_miles))


def anomaly_summary(trips: DataFrame) -> DataFrame:
    """Count anomalies by type and compute their combined percentage of all trips."""
    fast_count = F.count_if(is_fast())
    slow_count = F.count_if(is_slow())
    total_count = F.count("*")
    return trips.agg(
        fast_count.alias("fast_trips"),
        slow_count.alias("slow_trips"),
        (fast_count + slow_count).alias("anomalies"),
        total_count.alias("total_trips"),
        F.try_divide((fast_count + slow_count) * 100, total_count).alias("anomaly_pct"),
    )
