"""Detect outliers by route and hour among trips that the two fixed anomaly rules do not flag.

Baselines use the median and interquartile range (IQR) of duration, distance and fare, which are
robust to outliers. Values are compared on an ``asinh`` scale, which behaves like a log scale but
also supports negative values. A reading of exactly zero usually means that the meter reported
nothing, so zeros are excluded from the baselines but are still scored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.operators.anomalies import anomaly_type
from curbline.operators.cleaning import deduplicate_trips, fill_outside_areas
from curbline.operators.histograms import (
    histogram_count,
    histograms,
    histogram_percentile,
)
from curbline.operators.joins import skew_aware_join
from curbline.schema import ROUTE_COLUMNS, START_TIME
from curbline.storage.workspace import checkpoint, staged

MEASURES = ("trip_seconds", "trip_miles", "fare")

# Below this sample size, an hour falls back to the route baseline, and a route to the city baseline.
MIN_READINGS = 30
# Minimum robust z-score, in standard deviations, for a trip to be reported.
MIN_SCORE = 5.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Flat fares have zero spread; this floor keeps small differences from producing huge scores.
_MIN_SPREAD = 0.1
# Histogram bin width, much finer than the minimum spread.
_BIN_WIDTH = 0.01
_UNKNOWN_HOUR = -1
_BASELINE_KEYS = (*ROUTE_COLUMNS, "hour")


def learned_trip_anomalies(
    trips: DataFrame, min_score: float = MIN_SCORE, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Return trips that score at least ``min_score``, ranked by descending anomaly score.

    The score is the trip's largest robust z-score. ``odd_measure`` names the measure that deviates
    most, and ``usual_value`` is its baseline median. ``is_zero`` distinguishes a missing meter
    reading from an incorrect one. Tied scores share a rank.
    """
    unflagged = fill_outside_areas(trips.filter(anomaly_type().isNull()))
    readings = staged(
        deduplicate_trips(unflagged, START_TIME, *ROUTE_COLUMNS, *MEASURES)
    ).withColumn("hour", F.coalesce(F.hour(START_TIME), F.lit(_UNKNOWN_HOUR)))
    baselines = checkpoint(_compute_baselines(readings, min_readings))
    z_scores = {measure: _robust_z_score(measure) for measure in MEASURES}
    score_structs = [
        F.struct(
            z_score.alias("deviation"),
            F.lit(measure).alias("odd_measure"),
            F.sinh(f"{measure}_median").alias("usual_value"),
            (F.col(measure) == 0).alias("is_zero"),
        )
        for measure, z_score in z_scores.items()
    ]
    outliers = checkpoint(
        skew_aware_join(readings, baselines, _BASELINE_KEYS)
        .filter(F.greatest(*z_scores.values()) >= min_score)
        .withColumn("worst", F.greatest(*score_structs))
        .select(
            "trip_id",
            START_TIME,
            *ROUTE_COLUMNS,
            *MEASURES,
            "worst.odd_measure",
            F.round("worst.usual_value", 2).alias("usual_value"),
            F.round("worst.deviation", 2).alias("anomaly_score"),
            "worst.is_zero",
        )
    )
    return _rank_by_score(outliers)


def _compute_baselines(readings: DataFrame, min_readings: int) -> DataFrame:
    """Compute the median and spread of each measure for every route and hour that has trips."""
    quartiles = checkpoint(_compute_quartiles(readings, min_readings))
    city_row = quartiles.filter(F.isnull(ROUTE_COLUMNS[0])).first()
    baseline_cols = {}
    for measure in MEASURES:
        route_quartiles = F.max(F.when(F.isnull("hour"), F.col(measure))).over(
            Window.partitionBy(*ROUTE_COLUMNS)
        )
        city_quartiles = F.lit(city_row[measure] if city_row else None).cast(
            "array<double>"
        )
        q1, median, q3 = (
            F.coalesce(measure, route_quartiles, city_quartiles)[i] for i in range(3)
        )
        baseline_cols[f"{measure}_median"] = median
        baseline_cols[f"{measure}_spread"] = F.greatest(
            (q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD)
        )
    return (
        quartiles.withColumns(baseline_cols).filter(F.isnotnull("hour")).drop(*MEASURES)
    )


def _compute_quartiles(readings: DataFrame, min_readings: int) -> DataFrame:
    """Compute the quartiles of each measure by route and hour, by route, and citywide.

    Each reading is counted once, in the histogram for its route and hour. The route and city levels
    merge those histograms, so the result does not depend on how the trips are partitioned.
    """
    is_city_level = F.grouping(ROUTE_COLUMNS[0]) == 1
    hist_df = histograms(
        readings,
        _BASELINE_KEYS,
        {name: F.nullifzero(name) for name in MEASURES},
        _BIN_WIDTH,
    )

    def build_quartiles(measure: str) -> Column:
        quartiles = F.transform(
            histogram_percentile(measure, [0.25, 0.5, 0.75]), F.asinh
        )
        return F.when(
            is_city_level | (histogram_count(measure) >= min_readings), quartiles
        ).alias(measure)

    return hist_df.groupingSets(
        [_BASELINE_KEYS, ROUTE_COLUMNS, ()], *_BASELINE_KEYS
    ).agg(*map(build_quartiles, MEASURES))


def _rank_by_score(outliers: DataFrame) -> DataFrame:
    """Rank trips using a histogram of their two-decimal scores to avoid sorting them in one task."""
    higher_scores_window = Window.orderBy(F.desc("anomaly_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.zeroifnull(F.sum("count").over(higher_scores_window)) + 1
    ranks = (
        outliers.groupBy("anomaly_score")
        .count()
        .select("anomaly_score", rank.alias("anomaly_rank"))
    )
    ranked = skew_aware_join(outliers, ranks, ["anomaly_score"]).select(
        "anomaly_rank", *outliers.columns
    )
    return ranked.orderBy("anomaly_rank", "trip_id")


def _robust_z_score(measure: str) -> Column:
    return F.abs(F.asinh(measure) - F.col(f"{measure}_median")) / F.col(
        f"{measure}_spread"
    )
