"""Queries that train a model on the trips and apply it."""

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs.predict import backtest_demand, backtest_durations
from curbline.models import clusters, outliers
from curbline.plans import inputs
from curbline.schema import START_TIME
from curbline.storage.workspace import new_work_folder

# Models are trained on trips before this date and evaluated on the rest.
CUTOFF = "2024-04-15"


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per area for the two weeks after the cutoff."""
    history = inputs.history(spark, data_dir, filtered_on=[START_TIME])
    backtest = backtest_demand(
        history, CUTOFF, new_work_folder(spark, "demand-forecast")
    )
    return backtest.predictions.drop("baseline_trips")


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each trip after the cutoff from its distance, areas and start time."""
    history = inputs.history(spark, data_dir, filtered_on=[START_TIME])
    backtest = backtest_durations(
        history, CUTOFF, new_work_folder(spark, "trip-durations")
    )
    return backtest.predictions.drop("baseline_seconds")


def learned_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trips that are outliers for their route and hour but pass both rule-based checks."""
    return outliers.learned_trip_anomalies(inputs.history(spark, data_dir))


def pickup_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pickup points into twenty hotspots where cabs should wait."""
    return clusters.pickup_hotspot_clusters(inputs.trips(spark, data_dir))


def area_demand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pickup areas into three daily demand profiles."""
    return clusters.area_demand_profiles(
        inputs.trips(spark, data_dir, filtered_on=[START_TIME])
    )
