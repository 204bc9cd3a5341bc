"""Live tables with one record per trip or per taxi.

Each is a streaming aggregate that selects its record by ``feed_seq`` rather than arrival order.
A micro-batch accesses state only for the keys it contains, and only those rows are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.anomalies import anomaly_type, is_fast, is_slow
from curbline.operators.cleaning import all_present, fill_outside_areas
from curbline.operators.rows import block_filter_pushdown
from curbline.schema import COMMON_COLUMNS, DROPOFF_AREA, DROPOFF_POINT, END_TIME
from curbline.streaming.sinks import LiveTable, start_upserts

_ALERT_COLUMNS = (
    "feed_seq",
    "received_at",
    "taxi_id",
    "company",
    "trip_seconds",
    "trip_miles",
)


def start_latest_trips(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain each trip's latest record, record count and first received timestamp."""
    record = F.struct(
        *(name for name in COMMON_COLUMNS if name != "trip_id"), "feed_seq"
    )
    trips_df = (
        feed.groupBy("trip_id")
        .agg(
            F.max_by(record, "feed_seq").alias("latest"),
            F.count("*").alias("record_count"),
            F.min("received_at").alias("first_received_at"),
        )
        .select("trip_id", "latest.*", "record_count", "first_received_at")
    )
    return start_upserts(trips_df, ["trip_id"], folder, interval)


def start_anomaly_alerts(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain one alert per trip and anomaly type, based on the first matching record.

    Redelivered records do not create duplicate alerts, and later corrections do not retract them.
    """
    alerts_df = (
        feed.filter(is_fast() | is_slow())
        .groupBy("trip_id", anomaly_type().alias("anomaly"))
        .agg(F.min_by(F.struct(*_ALERT_COLUMNS), "feed_seq").alias("first"))
        .select("trip_id", "anomaly", "first.*")
    )
    return start_upserts(alerts_df, ["trip_id", "anomaly"], folder, interval)


def start_taxi_positions(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain each taxi's last dropoff location and time. Late data never replaces a newer one."""
    dropoff = F.struct(
        F.col(END_TIME).alias("free_since"),
        F.col(DROPOFF_AREA).alias("community_area"),
        "trip_id",
        "company",
        *DROPOFF_POINT,
    )
    positions_df = (
        block_filter_pushdown(fill_outside_areas(feed), END_TIME)
        .filter(all_present("taxi_id", END_TIME))
        .groupBy("taxi_id")
        .agg(F.max_by(dropoff, F.struct(END_TIME, "feed_seq")).alias("last"))
        .select("taxi_id", "last.*")
    )
    return start_upserts(positions_df, ["taxi_id"], folder, interval)
