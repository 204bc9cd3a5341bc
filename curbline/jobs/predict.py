"""Backtesting: train a model on trips before a cutoff and evaluate it on later trips."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from curbline.models.duration import duration_errors, predict_durations
from curbline.models.forecast import forecast_demand, forecast_errors
from curbline.storage.files import join_path, write_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """DataFrames backed by the stored ``predictions`` and their single-row ``errors`` summary."""

    predictions: DataFrame
    errors: DataFrame


def backtest_demand(
    trips: DataFrame, cutoff: str | date, output_folder: str
) -> BacktestResult:
    """Write two weeks of hourly demand forecasts, with model and baseline error metrics."""
    return _write_backtest(
        forecast_demand(trips, cutoff), forecast_errors, output_folder
    )


def backtest_durations(
    trips: DataFrame, cutoff: str | date, output_folder: str
) -> BacktestResult:
    """Write predicted durations for the holdout trips, with model and baseline error metrics."""
    return _write_backtest(
        predict_durations(trips, cutoff), duration_errors, output_folder
    )


def _write_backtest(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], folder: str
) -> BacktestResult:
    stored_predictions = write_table(predictions, join_path(folder, "predictions"))
    errors = write_table(evaluate(stored_predictions), join_path(folder, "errors"))
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "errors of the predictions in %s: %s", folder, errors.first().asDict()
        )
    return BacktestResult(stored_predictions, errors)
