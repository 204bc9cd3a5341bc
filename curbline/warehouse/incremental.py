"""Incremental loads that insert, update and delete individual trips in a warehouse.

The fact table stores each record's ``trip_id`` and ``version``. Historical data is bucketed by
trip id and never reshuffled; each load writes and audits only the trips it changes.
If a correction makes a trip incomplete, it is kept as a tombstone with null dimension ids and
hidden from readers, so that a late-arriving older record cannot restore it.
"""

import math
import uuid
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators.cleaning import is_complete
from curbline.operators.rows import first_per_key
from curbline.operators.star import DIMENSIONS, FACT_TABLE, StarSchema, trip_fact
from curbline.schema import LOCATION_COLUMNS, TRACT_COLUMNS
from curbline.storage.files import join_path, contains
from curbline.storage.workspace import scratch
from curbline.warehouse import store
from curbline.warehouse.audit import verify_trips, verify_warehouse
from curbline.warehouse.upserts import UpsertTable

TRIPS_PER_BUCKET = 10_000_000

# The historical load is version 0 of the fact table.
_FIRST_LOAD = 1


class RecordSource(IntEnum):
    """The source of a record. Higher values take precedence."""

    SAVED_FILE = 1
    DOWNLOAD = 2
    FEED = 3


def version(source: RecordSource, **order_columns: Column) -> Column:
    """Build a ``version`` that sorts by source, then by ``time``, ``sequence`` and ``place``."""
    field_values = order_columns | {"origin": F.lit(source.value)}
    fields = (field_values.get(name, F.lit(0)) for name in store.VERSION_TYPE.names)
    return F.struct(*fields).cast(store.VERSION_TYPE).alias("version")


def get_bucket_count(df: DataFrame) -> int:
    """Allow one bucket per ``TRIPS_PER_BUCKET``, at least one per core, up to Spark's limit."""
    spark = df.sparkSession
    n_buckets = max(
        math.ceil(df.count() / TRIPS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    return min(n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def load_history(history: DataFrame, folder: str, n_buckets: int | None = None) -> None:
    """Initialize the warehouse from historical trips with parsed timestamps, if not yet loaded.

    ``n_buckets`` cannot be changed later, so allow for growth; the default is sized to ``history``.
    """
    spark = history.sparkSession
    if store.supports_incremental_loads(spark, folder):
        if store.is_loaded(spark, folder):
            return
    elif contains(spark, join_path(folder, FACT_TABLE), "*"):
        raise store.WarehouseError(
            f"{folder} holds a warehouse without trip ids; choose another"
        )

    store.begin_load(spark, folder)
    fact_table = store.get_versioned_fact(
        spark, folder, n_buckets or get_bucket_count(history)
    )
    dimensions = store.write_dimensions(history, folder)
    fact_df = trip_fact(history, *dimensions, carry=("trip_id",)).distinct()
    stored_df = fact_table.upsert(
        fact_df.withColumn("version", F.lit(None).cast(store.VERSION_TYPE)), 0
    )
    verify_warehouse(StarSchema(*dimensions, stored_df))
    store.finish_load(spark, folder, uuid.uuid4().hex)


def apply_feed(feed: DataFrame, folder: str) -> None:
    """Apply feed records with :func:`upsert_records`, versioned by ``feed_seq``."""
    upsert_records(
        feed.select("*", version(RecordSource.FEED, sequence=F.col("feed_seq"))), folder
    )


def upsert_records(records_df: DataFrame, folder: str) -> None:
    """Insert, update and delete trips using records with parsed timestamps and a ``version``.

    Only records newer than the stored version are applied, so loads may overlap, repeat or arrive
    out of order. Dimensions are extended and ids validated first, so an interrupted load never
    leaves orphaned ids. ``records_df`` is read once.
    """
    spark = records_df.sparkSession
    fact_table = _open_versioned_fact(spark, folder)
    projected_df = records_df.drop("taxi_id", *TRACT_COLUMNS, *LOCATION_COLUMNS)
    with scratch(spark) as stage:
        latest_df = stage(first_per_key(projected_df, ["trip_id"], F.desc("version")))
        # Any record supersedes historical data, so compare only against earlier incremental loads.
        is_incremental = F.isnotnull("version.origin")
        joined_df = fact_table.with_previous(
            latest_df, among=is_incremental, since=_FIRST_LOAD
        )
        is_newer = F.coalesce(F.col("version") > F.col("previous.version"), F.lit(True))
        changes_df = joined_df.filter(is_newer).drop("previous")
        if fact_table.next_version() > _FIRST_LOAD:
            changes_df = stage(changes_df)
        changes_df = changes_df.withColumn("complete", is_complete())
        if changes_df.isEmpty():
            return
        dimensions = store.extend_dimensions(changes_df, folder)
        extra_columns = ("trip_id", "version", "complete")
        fact_df = trip_fact(
            changes_df, *dimensions, keep_incomplete=True, carry=extra_columns
        )
        verify_trips(StarSchema(*dimensions, fact_df))
        foreign_keys = {
            dim.id_column: F.when(F.col("complete"), F.col(dim.id_column))
            for dim in DIMENSIONS
        }
        fact_table.upsert(fact_df.withColumns(foreign_keys), fact_table.next_version())


def compact(spark: SparkSession, folder: str) -> None:
    """Compact all loads into a single fact table snapshot that can be read without a join."""
    fact_table = _open_versioned_fact(spark, folder)
    fact_table.replace(fact_table.read(), fact_table.next_version())


def _open_versioned_fact(spark: SparkSession, folder: str) -> UpsertTable:
    if not (
        store.supports_incremental_loads(spark, folder)
        and store.is_loaded(spark, folder)
    ):
        raise store.WarehouseError(f"the history has not been stored in {folder} yet")
    return store.get_versioned_fact(spark, folder)
