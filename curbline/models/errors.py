"""A common error report schema for all models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def error_report(
    df: DataFrame, prediction_count: Column, model_error: Column, baseline_error: Column
) -> DataFrame:
    """Return a single-row report; an ``error_ratio`` below 1 means the model beats its baseline."""
    return df.agg(
        prediction_count.alias("predictions"),
        model_error.alias("model_error"),
        baseline_error.alias("baseline_error"),
        F.try_divide(model_error, baseline_error).alias("error_ratio"),
    )
