"""Taxi trip analytics on Spark: ingestion, a Parquet warehouse, analyses, models and streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few functions that run inside Python tasks, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
