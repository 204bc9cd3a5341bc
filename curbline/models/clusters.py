"""Clustering of pickup points and areas for cab stand placement and fleet scheduling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.models.kmeans import fit_kmeans
from curbline.operators.cleaning import all_present
from curbline.operators.demand import demand_grid
from curbline.schema import PICKUP_AREA, PICKUP_POINT, START_TIME
from curbline.storage.workspace import checkpoint


def pickup_hotspot_clusters(trips: DataFrame, k: int = 20) -> DataFrame:
    """Return each pickup point with its trip count, cluster id and trip-weighted centroid."""
    geolocated_trips = trips.filter(all_present(*PICKUP_POINT))
    points = checkpoint(
        geolocated_trips.groupBy(*PICKUP_POINT).agg(F.count("*").alias("trip_count"))
    )
    clusters = fit_kmeans(points, PICKUP_POINT, "trip_count", k)
    latitudes, longitudes = (
        F.lit(coordinates).cast("array<double>")
        for coordinates in clusters.centres.T.tolist()
    )
    return points.withColumn("cluster_id", clusters.cluster_id).withColumns(
        {
            "center_latitude": F.get(latitudes, "cluster_id"),
            "center_longitude": F.get(longitudes, "cluster_id"),
        }
    )


def area_demand_profiles(trips: DataFrame, k: int = 3) -> DataFrame:
    """Cluster pickup areas by their hour-of-day demand distribution, normalized for volume."""
    hour = F.col("hour_of_day")
    hourly_trips = F.col("total_trips")
    shares = {
        f"share_{h}": F.zeroifnull(F.sum(F.when(hour == h, hourly_trips)))
        / F.sum(hourly_trips)
        for h in range(24)
    }
    areas = checkpoint(
        demand_grid(trips.filter(F.isnotnull(START_TIME)))
        .groupBy(PICKUP_AREA)
        .agg(
            F.sum(hourly_trips).alias("total_trips"),
            F.min_by(hour, F.struct(-hourly_trips, hour)).alias("peak_hour"),
            *(share.alias(name) for name, share in shares.items()),
        )
    )
    clusters = fit_kmeans(areas.groupBy(*shares).count(), list(shares), "count", k)
    return areas.withColumn("cluster_id", clusters.cluster_id).drop(*shares)
