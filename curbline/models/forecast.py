"""Hourly pickup forecasts per area, based on the weekly seasonality of historical demand.

The model is multiplicative. It estimates a citywide rate for each hour of the week, scaled to the
recent demand level. Each area gets its share of that rate, adjusted by hour-of-day and then
hour-of-week factors that capture how it differs from the city. Both factors shrink toward one where
data is sparse, so low-volume areas fall back on citywide seasonality instead of fitting noise.
Dates with no recorded trips are treated as outages, not as zero-demand days.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.times import HOUR, floor_time, timestamp_ntz_literal
from curbline.models.errors import error_report
from curbline.operators.cleaning import deduplicate_trips, fill_outside_areas
from curbline.schema import PICKUP_AREA, START_TIME
from curbline.storage.workspace import checkpoint

HOURS_PER_WEEK = 7 * 24

# Half-lives, in days, of a trip's weight in the weekly seasonality and current level estimates.
SEASONALITY_HALF_LIFE = 56
LEVEL_HALF_LIFE = 7

# The expected trip count at which an area's own pattern and the prior are weighted equally.
DAILY_PRIOR_TRIPS = 10
WEEKLY_PRIOR_TRIPS = 100


@dataclass(frozen=True)
class _CitySeasonality:
    """Observed (``past``) and forecast (``coming``) citywide trips by weekday (Monday = 0) and hour.

    Both are normalized by total weighted training trips, so an area's total scales them to that area.
    """

    past: np.ndarray
    coming: np.ndarray
    recorded_days: int


def forecast_demand(
    trips: DataFrame, cutoff: str | date, hours: int = 2 * HOURS_PER_WEEK
) -> DataFrame:
    """Train on the trips before the ``cutoff`` date and forecast the following ``hours``.

    Every area with a training trip gets a row per hour, with ``predicted_trips``, the
    ``actual_trips`` recorded so far, and ``baseline_trips``, the area's mean trips per hour.
    """
    forecast_start = timestamp_ntz_literal(cutoff)
    trips_in_range = trips.where(
        F.col(START_TIME) < F.timestamp_add("HOUR", F.lit(hours), forecast_start)
    )
    hourly_counts = checkpoint(
        deduplicate_trips(fill_outside_areas(trips_in_range), PICKUP_AREA, START_TIME)
        .groupBy(PICKUP_AREA, floor_time(F.col(START_TIME), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("trips"))
    )
    training = hourly_counts.where(F.col("hour_start") < forecast_start).withColumn(
        "age", F.datediff(forecast_start.cast("date"), F.col("hour_start").cast("date"))
    )
    seasonality = _fit_city_seasonality(training)
    forecast_grid = (
        _fit_area_profiles(training)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
        .withColumn(
            "hour_start", F.timestamp_add("HOUR", F.col("ahead"), forecast_start)
        )
    )
    actuals = hourly_counts.where(F.col("hour_start") >= forecast_start)
    return forecast_grid.join(actuals, [PICKUP_AREA, "hour_start"], "left").select(
        PICKUP_AREA,
        "hour_start",
        F.zeroifnull("trips").alias("actual_trips"),
        _predict(seasonality).alias("predicted_trips"),
        (F.col("training_trips") / (24 * max(seasonality.recorded_days, 1))).alias(
            "baseline_trips"
        ),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean squared error of a forecast and its baseline."""
    errors = (
        F.avg(F.pow(F.col(name) - F.col("actual_trips"), 2))
        for name in ("predicted_trips", "baseline_trips")
    )
    return error_report(forecast, F.count("*"), *errors)


def _fit_city_seasonality(training: DataFrame) -> _CitySeasonality:
    """Estimate citywide seasonality from an aggregate with one row per weekday."""
    seasonality_weight = _recency_weight(SEASONALITY_HALF_LIFE)
    level_weight = _recency_weight(LEVEL_HALF_LIFE)
    hour, trips = F.hour("hour_start"), F.col("trips")
    trips_by_hour = {f"at_{h}": F.when(hour == h, trips) for h in range(24)}
    weekday_totals = (
        training.groupBy(F.weekday("hour_start").alias("weekday"), "age")
        .agg(
            F.sum(trips).alias("trips"),
            *(F.sum(trips_by_hour[name]).alias(name) for name in trips_by_hour),
        )
        .groupBy("weekday")
        .agg(
            F.count("*").alias("days"),
            F.sum(seasonality_weight).alias("rhythm_days"),
            F.sum(level_weight).alias("level_days"),
            F.sum(level_weight * trips).alias("level_trips"),
            *(
                F.sum(seasonality_weight * F.col(name)).alias(name)
                for name in trips_by_hour
            ),
        )
    )
    weekday_pdf = (
        weekday_totals.toPandas()
        .set_index("weekday")
        .astype(float)
        .reindex(range(7))
        .fillna(0)
    )
    observed = weekday_pdf[list(trips_by_hour)].to_numpy()
    weighted_days = weekday_pdf[["rhythm_days"]].to_numpy()

    # Impute weekdays that have no data with the mean hourly rates of the others.
    rates = np.where(
        weighted_days > 0,
        _safe_divide(observed, weighted_days),
        _safe_divide(observed.sum(axis=0), weighted_days.sum()),
    )
    recent_level = _safe_divide(
        weekday_pdf["level_trips"].sum(), weekday_pdf["level_days"] @ rates.sum(axis=1)
    )
    return _CitySeasonality(
        past=_safe_divide(observed, observed.sum()),
        coming=_safe_divide(recent_level * rates, observed.sum()),
        recorded_days=int(weekday_pdf["days"].sum()),
    )


def _fit_area_profiles(training: DataFrame) -> DataFrame:
    """Compute recency-weighted trip counts per area, in total and by hour of the week."""
    return (
        training.groupBy(PICKUP_AREA, _hour_of_week().alias("slot"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(_recency_weight(SEASONALITY_HALF_LIFE) * F.col("trips")).alias(
                "seen"
            ),
        )
        .groupBy(PICKUP_AREA)
        .agg(
            F.sum("trips").alias("training_trips"),
            F.sum("seen").alias("seen"),
            F.map_from_entries(F.collect_list(F.struct("slot", "seen"))).alias(
                "seen_in_slot"
            ),
        )
    )


def _predict(seasonality: _CitySeasonality) -> Column:
    hour_of_week = _hour_of_week()
    hour = F.hour("hour_start")

    def get_observed(slot: Column) -> Column:
        return F.zeroifnull(F.try_element_at("seen_in_slot", slot))

    def scale_to_area(city_profile: np.ndarray, index: Column) -> Column:
        return F.col("seen") * F.lit(city_profile.ravel())[index]

    observed_at_hour = sum(get_observed(hour + 24 * weekday) for weekday in range(7))
    daily_factor = _smoothed_ratio(
        observed_at_hour,
        scale_to_area(seasonality.past.sum(axis=0), hour),
        DAILY_PRIOR_TRIPS,
    )
    weekly_factor = _smoothed_ratio(
        get_observed(hour_of_week),
        scale_to_area(seasonality.past, hour_of_week) * daily_factor,
        WEEKLY_PRIOR_TRIPS,
    )
    return (
        scale_to_area(seasonality.coming, hour_of_week) * daily_factor * weekly_factor
    )


def _smoothed_ratio(observed: Column, expected: Column, prior: float) -> Column:
    return (observed + prior) / (expected + prior)


def _hour_of_week() -> Column:
    return F.weekday("hour_start") * 24 + F.hour("hour_start")


def _recency_weight(half_life: float) -> Column:
    return F.pow(0.5, F.col("age") / half_life)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.inf)
