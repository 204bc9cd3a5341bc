"""SparkSession configuration tuned for these jobs.

Results are the same in any session; these settings only affect performance and resource usage.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression dominates the cost of a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full pipeline or stream reuses more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "curbline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the defaults."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value.

    The override is visible to other threads, so it must not affect query results.
    """
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)
