"""Named queries over a dataset directory: functions of ``(spark, data_dir)`` returning a DataFrame.

A query only connects a source to an operator or a job. Jobs that write output use a new directory
under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, a ``*_SQL`` constant next to
the query provides an independent DuckDB reference implementation, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "cleaning",
    "warehouse",
    "profiling",
    "demand",
    "congestion",
    "fleet",
    "network",
    "estimates",
    "learning",
    "streams",
    "reports",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
