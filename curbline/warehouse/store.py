"""Read and write the three warehouse tables under a common root directory.

Three Parquet directories cannot be replaced atomically, so a load records its start and completion
in a marker file, and :func:`open_warehouse` rejects a warehouse whose load is incomplete.
Ids are derived only from content, so rerunning an interrupted load produces the same tables.

The fact table is either plain Parquet or, in a warehouse that supports
:mod:`~curbline.warehouse.incremental` loads, an upsert table keyed by trip id. Both layouts are
opened and registered the same way.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from curbline.concurrency import run_concurrently
from curbline.functions.keys import surrogate_key
from curbline.functions.times import format_month
from curbline.operators.star import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    Dimension,
    StarSchema,
    build_new_dimension_members,
    trip_fact,
)
from curbline.schema import FEED_SCHEMA, MONTH, START_TIME, TIME_COLUMNS
from curbline.storage.buckets import BucketSpec
from curbline.storage.files import (
    join_path,
    contains,
    ensure_overwritable,
    read_marker,
    read_table,
    write_marker,
    write_table,
)
from curbline.warehouse.upserts import UpsertTable

# A trip's record with the highest version takes precedence. Historical trips have a null version.
VERSION_TYPE = StructType(
    [StructField(name, LongType()) for name in ("origin", "time", "sequence", "place")]
)

_BUCKETS_MARKER = "_BUCKETS"
_LOAD_MARKER = "_LOAD"
_LOADING = "loading"
_ALL_TABLES = "all tables"

_COLUMN_TYPES = {
    **{field.name: field.dataType for field in FEED_SCHEMA},
    **{name: TimestampNTZType() for name in TIME_COLUMNS},
    **{dimension.id_column: LongType() for dimension in DIMENSIONS},
    MONTH: StringType(),
    "version": VERSION_TYPE,
}


class WarehouseError(RuntimeError):
    """Raised when a warehouse is missing, partially loaded or inconsistent."""


def write_warehouse(
    trips: DataFrame, folder: str, by_month: bool = False, keep_incomplete: bool = False
) -> StarSchema:
    """Overwrite the warehouse in ``folder`` with cleaned ``trips`` and return the stored tables.

    ``trips`` is scanned once per table, reading only that table's columns, so it should be backed
    by Parquet. With ``by_month``, the fact table is partitioned by trip start month.
    """
    spark = trips.sparkSession
    fact_path = join_path(folder, FACT_TABLE)
    ensure_overwritable(spark, fact_path, [MONTH])
    begin_load(spark, folder)
    dimensions = write_dimensions(trips, folder)
    fact_df = trip_fact(trips, *dimensions, keep_incomplete=keep_incomplete)
    if by_month:
        fact_df = fact_df.withColumn(MONTH, format_month(F.col(START_TIME))).hint(
            "rebalance", MONTH
        )
    fact_metrics = Observation()
    fact_df = fact_df.observe(fact_metrics, _checksum(*fact_df.columns))
    fact_df = write_table(fact_df, fact_path, [MONTH] if by_month else [])
    company_ids, transaction_ids = (
        df.select(dim.id_column) for df, dim in zip(dimensions, DIMENSIONS)
    )
    dim_checksum = (
        company_ids.union(transaction_ids).agg(_checksum(*company_ids.columns)).first()
    )
    finish_load(
        spark, folder, f"{fact_metrics.get.get('digest')}/{dim_checksum.digest}"
    )
    return StarSchema(*dimensions, fact_df)


def open_warehouse(
    spark: SparkSession, folder: str, loads: float = math.inf
) -> StarSchema:
    """Return the tables of a fully loaded warehouse.

    In an incremental warehouse, the fact table also includes ``trip_id`` and can be read as of a
    given number of ``loads``; 0 returns only the historical data.
    """
    get_initial_load_id(spark, folder)
    if supports_incremental_loads(spark, folder):
        snapshot_df = get_versioned_fact(spark, folder).read(before=loads + 1)
        fact_df = snapshot_df.filter(F.isnotnull("company_id")).drop("version")
    else:
        fact_path = join_path(folder, FACT_TABLE)
        partition_columns = [MONTH] if contains(spark, fact_path, f"{MONTH}=*") else []
        fact_df = read_table(
            spark, fact_path, get_table_schema(*FACT_COLUMNS, *partition_columns)
        )
    return StarSchema(*read_dimensions(spark, folder), fact_df)


def supports_incremental_loads(spark: SparkSession, folder: str) -> bool:
    """Return whether the warehouse stores trip ids and therefore supports incremental loads."""
    return contains(spark, join_path(folder, FACT_TABLE), _BUCKETS_MARKER)


def get_versioned_fact(
    spark: SparkSession, folder: str, n_buckets: int | None = None
) -> UpsertTable:
    """Return an incremental warehouse's fact table; pass ``n_buckets`` only to initialize it."""
    fact_path = join_path(folder, FACT_TABLE)
    marker_path = join_path(fact_path, _BUCKETS_MARKER)
    if n_buckets:
        write_marker(spark, marker_path, str(n_buckets))
    bucket_spec = BucketSpec(("trip_id",), int(read_marker(spark, marker_path)))
    schema = get_table_schema("trip_id", "version", *FACT_COLUMNS)
    return UpsertTable(spark, fact_path, schema, bucket_spec.key, buckets=bucket_spec)


def write_dimension(trips: DataFrame, dimension: Dimension, folder: str) -> DataFrame:
    """Overwrite one dimension with its members from ``trips`` and return the stored table."""
    return write_table(
        build_new_dimension_members(trips, dimension),
        join_path(folder, dimension.table),
    )


def write_dimensions(trips: DataFrame, folder: str) -> list[DataFrame]:
    """Run :func:`write_dimension` concurrently for the company and transaction dimensions."""
    write_tasks = [
        partial(write_dimension, trips, dimension, folder) for dimension in DIMENSIONS
    ]
    return run_concurrently(trips.sparkSession, write_tasks)


def extend_dimensions(trips: DataFrame, folder: str) -> list[DataFrame]:
    """Append new members from ``trips`` to the stored dimensions; existing ids never change."""
    spark = trips.sparkSession
    existing_dims = dict(zip(DIMENSIONS, read_dimensions(spark, folder), strict=True))

    def append_new_members(dimension: Dimension) -> None:
        new_df = build_new_dimension_members(
            trips, dimension, known=existing_dims[dimension]
        )
        new_df.write.parquet(join_path(folder, dimension.table), mode="append")

    run_concurrently(
        spark, [partial(append_new_members, dimension) for dimension in DIMENSIONS]
    )
    return read_dimensions(spark, folder)


def read_dimensions(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the company and transaction dimensions."""
    return [
        read_table(
            spark,
            join_path(folder, dim.table),
            get_table_schema(*dim.natural_key, dim.id_column),
        )
        for dim in DIMENSIONS
    ]


def get_table_schema(*columns: str) -> StructType:
    """Return the schema of a warehouse table with the given columns."""
    return StructType([StructField(name, _COLUMN_TYPES[name]) for name in columns])


def begin_load(spark: SparkSession, folder: str, part: str = _ALL_TABLES) -> None:
    """Mark ``part`` as loading, making the warehouse unavailable until :func:`finish_load`.

    Recovering from an interrupted load requires reloading the same part or the whole warehouse.
    """
    marker_path = join_path(folder, _LOAD_MARKER)
    loading_status = f"{_LOADING} {part}"
    if part != _ALL_TABLES and read_marker(spark, marker_path) != loading_status:
        get_initial_load_id(spark, folder)
    write_marker(spark, marker_path, loading_status)


def finish_load(spark: SparkSession, folder: str, token: str) -> None:
    """Mark the warehouse as available; ``token`` must uniquely identify the loaded content."""
    write_marker(spark, join_path(folder, _LOAD_MARKER), token)


def is_loaded(spark: SparkSession, folder: str) -> bool:
    """Return whether the most recently started load has completed."""
    return not (
        read_marker(spark, join_path(folder, _LOAD_MARKER)) or _LOADING
    ).startswith(_LOADING)


def get_initial_load_id(spark: SparkSession, folder: str) -> str:
    """Return the load id before any incremental loads; raise if that load has not completed."""
    token = read_marker(spark, join_path(folder, _LOAD_MARKER))
    if not token:
        raise WarehouseError(f"{folder} holds no loaded warehouse")
    if token.startswith(_LOADING):
        raise WarehouseError(
            f"{folder} is still {token}; if that load has stopped, run it again"
        )
    return token


def get_load_id(spark: SparkSession, folder: str) -> str:
    """Return an id that changes with the content and is stable when the same trips are reloaded."""
    token = get_initial_load_id(spark, folder)
    if supports_incremental_loads(spark, folder):
        return f"{token}/{get_versioned_fact(spark, folder).next_version()}"
    return token


def _checksum(*columns: str) -> Column:
    """Compute an order-independent checksum by summing row hashes."""
    return (
        F.sum(surrogate_key(*columns).cast("decimal(28, 0)"))
        .cast("string")
        .alias("digest")
    )
