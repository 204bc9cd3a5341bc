"""Grid heatmap of taxi activity, including cells that trips only pass through.

Each trip is modeled as a straight segment from pickup to drop-off at constant speed. Trips are
pre-aggregated by segment and hour, so a frequent segment is rasterized once rather than per trip.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.anomalies import anomaly_type
from curbline.operators.cleaning import deduplicate_trips
from curbline.operators.congestion import is_metered
from curbline.operators.demand import hour_of_day
from curbline.schema import DROPOFF_POINT, PICKUP_POINT, START_TIME

CELLS_PER_DEGREE = 100
# A segment with a smaller fraction of its length in a cell only touches an edge or corner.
MIN_SHARE = 1e-9


class _SegmentAxis(NamedTuple):
    """One coordinate of a segment in grid units, parameterized from t=0 (start) to t=1 (end)."""

    first: Column
    last: Column

    def cells(self, t_start: Column, t_end: Column) -> Column:
        """Explode to one row per cell that the segment crosses from ``t_start`` to ``t_end``."""
        cell_bounds = (
            F.floor(self.first + t * (self.last - self.first)) for t in (t_start, t_end)
        )
        return F.explode(F.sequence(*cell_bounds))

    def clip(self, cell: Column, t_start: Column, t_end: Column) -> dict[str, Column]:
        """Clip the parameter interval to ``cell`` and return its new ``begin`` and ``end``."""
        crossings = [
            F.try_divide(cell + n - self.first, self.last - self.first) for n in (0, 1)
        ]
        t_enter = F.least(*crossings)
        t_exit = F.greatest(*crossings)
        return {"begin": F.greatest(t_start, t_enter), "end": F.least(t_end, t_exit)}


def build_congestion_heatmap(
    trips: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate trip count, seconds, miles and pace by grid cell and start hour.

    Trips are deduplicated and their direction is ignored. Anomalies are excluded, as are trips
    that lack a start time, positive meter readings or valid pickup and drop-off coordinates.
    """
    is_valid = F.isnotnull(START_TIME) & is_metered() & anomaly_type().isNull()
    endpoints = []
    for latitude, longitude in (
        map(F.col, point) for point in (PICKUP_POINT, DROPOFF_POINT)
    ):
        is_valid &= latitude.between(-90, 90) & longitude.between(-180, 180)
        endpoints.append(
            F.array(latitude * cells_per_degree, longitude * cells_per_degree)
        )
    columns = START_TIME, *PICKUP_POINT, *DROPOFF_POINT, "trip_seconds", "trip_miles"
    segments = (
        deduplicate_trips(trips.filter(is_valid), *columns)
        .groupBy(*PICKUP_POINT, *DROPOFF_POINT, hour_of_day())
        .agg(
            F.count("*").alias("trips"),
            F.sum("trip_seconds").alias("seconds"),
            F.sum("trip_miles").alias("miles"),
        )
        .withColumns({"first": F.least(*endpoints), "last": F.greatest(*endpoints)})
        .withColumns({"begin": F.lit(0.0), "end": F.lit(1.0)})
    )
    span = F.col("begin"), F.col("end")
    for axis_index, cell_col in enumerate(("lat_cell", "lon_cell")):
        axis = _SegmentAxis(F.col("first")[axis_index], F.col("last")[axis_index])
        segments = segments.withColumn(cell_col, axis.cells(*span)).withColumns(
            axis.clip(F.col(cell_col), *span)
        )
        segments = segments.withColumn(cell_col, F.col(cell_col).cast("int"))

    length_fraction = F.col("end") - F.col("begin")
    return (
        segments.filter(length_fraction >= MIN_SHARE)
        .groupBy("lat_cell", "lon_cell", "hour_of_day")
        .agg(
            F.sum("trips").alias("total_trips"),
            F.sum(length_fraction * F.col("seconds")).alias("cab_seconds"),
            F.sum(length_fraction * F.col("miles")).alias("cab_miles"),
        )
        .withColumn("seconds_per_mile", F.try_divide("cab_seconds", "cab_miles"))
    )
