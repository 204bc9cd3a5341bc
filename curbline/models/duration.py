"""Trip duration prediction from features available at booking time.

A ridge regression models log pace as a piecewise linear function of log miles, plus one effect each
for the pickup area, the drop-off area, and the weekday or weekend hour. Because the target is on a
log scale, the effects are multiplicative and the prediction estimates the median duration.
"""

import math
import sys
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.times import TimestampLike, timestamp_ntz_literal
from curbline.models.errors import error_report
from curbline.operators.cleaning import deduplicate_trips, fill_outside_areas
from curbline.operators.congestion import is_metered, pace
from curbline.operators.histograms import (
    histogram_count,
    histograms,
    histogram_percentile,
)
from curbline.schema import ROUTE_COLUMNS, START_TIME
from curbline.storage.workspace import checkpoint, staged

# Knots of the piecewise linear fit, in miles. The fit is linear beyond the first and last knots.
DISTANCE_KNOTS = (0.125, 0.5, 2, 8)
# A pace this many doublings from the median has an even chance of being a meter error.
HALF_WEIGHT_DOUBLINGS = 3.0
# The ridge penalty, as the trip count at which an area or hour effect is shrunk by half.
PRIOR_TRIPS = 3
# Fallback pace, in seconds per mile, when there is no training data.
DEFAULT_PACE = 180.0

_MEDIAN_PRECISION = 1e-3
_CATEGORICAL_FEATURES = (*ROUTE_COLUMNS, "traffic_hour")
_HINGE_KNOTS = {
    f"beyond_knot_{i}": math.log(knot) for i, knot in enumerate(DISTANCE_KNOTS)
}
# Exponents are clamped to this magnitude to avoid double underflow or overflow.
_MAX_EXPONENT = -math.log(sys.float_info.min)


@dataclass(frozen=True)
class DurationModel:
    """The fitted ``regression`` (``None`` without training data) and the ``median_pace``."""

    regression: PipelineModel | None
    median_pace: float

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` and ``baseline_seconds`` (miles times the median pace).

        ``trips`` must have a typed start time, miles, and both area columns.
        """
        features = _with_features(trips)
        if self.regression:
            scored = self.regression.transform(_with_hinge_features(features))
        else:
            scored = features.withColumn(
                "prediction", F.lit(math.log(self.median_pace))
            )
        max_exponent = F.lit(_MAX_EXPONENT)
        log_seconds = F.col("log_miles") + F.col("prediction")
        return scored.select(
            *trips.columns,
            F.exp(F.greatest(F.least(log_seconds, max_exponent), -max_exponent)).alias(
                "predicted_seconds"
            ),
            (F.col("trip_miles") * self.median_pace).alias("baseline_seconds"),
        )


def train_duration_model(
    trips: DataFrame, half_weight_doublings: float = HALF_WEIGHT_DOUBLINGS
) -> DurationModel:
    """Fit the model on all ``trips``, which must have a start time and positive meter readings.

    The input is scanned twice. Outliers are down-weighted: a trip whose pace is
    ``half_weight_doublings`` from the median gets half weight, and more extreme trips get less.
    """
    log2_pace = F.log2("trip_seconds") - F.log2("trip_miles")
    pace_histograms = histograms(
        trips, [], {"pace": pace(), "level": log2_pace}, _MEDIAN_PRECISION
    )
    summary = pace_histograms.agg(
        histogram_count("pace"),
        histogram_percentile("pace", 0.5),
        histogram_percentile("level", 0.5),
    )
    trip_count, median_pace, median_log2_pace = summary.first()
    if not trip_count:
        return DurationModel(None, DEFAULT_PACE)

    scaled_deviation = (log2_pace - round(median_log2_pace, 1)) / half_weight_doublings
    weight = F.col("weight")
    # Aggregate trips by route, hour and distance bucket into weighted examples, so the training
    # table's size depends on the city's geography rather than on the number of trips.
    examples = checkpoint(
        _with_features(trips)
        .withColumn("weight", 1 / (1 + scaled_deviation**8))
        .groupBy(
            *_CATEGORICAL_FEATURES,
            F.floor(F.col("log_miles") / math.log(2)).alias("distance_level"),
        )
        .agg(
            (F.sum(weight * F.col("log_miles")) / F.sum(weight)).alias("log_miles"),
            (F.sum(weight * log2_pace) / F.sum(weight) * math.log(2)).alias("label"),
            F.sum(weight).alias("trips"),
        )
    )
    regression = _build_regression_pipeline(penalty=PRIOR_TRIPS / trip_count).fit(
        _with_hinge_features(examples)
    )
    return DurationModel(regression, median_pace)


def predict_durations(trips: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Deduplicate metered trips, train on those before ``cutoff`` and predict the rest."""
    valid_trips = trips.filter(F.isnotnull(START_TIME) & is_metered())
    unique_trips = staged(
        deduplicate_trips(
            valid_trips, START_TIME, *ROUTE_COLUMNS, "trip_seconds", "trip_miles"
        )
    )
    is_training = F.col(START_TIME) < timestamp_ntz_literal(cutoff)
    model = train_duration_model(unique_trips.filter(is_training))
    return model.predict(unique_trips.filter(~is_training)).drop(
        START_TIME, *ROUTE_COLUMNS, "trip_miles"
    )


def duration_errors(predictions: DataFrame) -> DataFrame:
    """Compute the median absolute error, in seconds, of the model and its baseline."""
    errors = {
        name: F.abs(F.col(name) - F.col("trip_seconds"))
        for name in ("predicted_seconds", "baseline_seconds")
    }
    error_histograms = histograms(predictions, [], errors, _MEDIAN_PRECISION)
    medians = (histogram_percentile(name, 0.5) for name in errors)
    return error_report(
        error_histograms, histogram_count("predicted_seconds"), *medians
    )


def _build_regression_pipeline(penalty: float) -> Pipeline:
    index_columns = [f"{name}_index" for name in _CATEGORICAL_FEATURES]
    one_hot_columns = [f"{name}_indicators" for name in _CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(_CATEGORICAL_FEATURES),
                outputCols=index_columns,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
            VectorAssembler(
                inputCols=["log_miles", *_HINGE_KNOTS, *one_hot_columns],
                outputCol="features",
            ),
            LinearRegression(
                weightCol="trips", regParam=penalty, standardization=False
            ),
        ]
    )


def _with_features(trips: DataFrame) -> DataFrame:
    traffic_hour = F.hour(START_TIME) + F.when(
        F.weekday(START_TIME) >= 5, 24
    ).otherwise(0)
    features = {"log_miles": F.log("trip_miles"), "traffic_hour": traffic_hour}
    return fill_outside_areas(trips).withColumns(features)


def _with_hinge_features(df: DataFrame) -> DataFrame:
    log_miles, zero = F.col("log_miles"), F.lit(0.0)
    return df.withColumns(
        {
            name: F.greatest(log_miles - knot, zero)
            for name, knot in _HINGE_KNOTS.items()
        }
    )
