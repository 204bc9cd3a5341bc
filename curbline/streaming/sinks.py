"""Streaming sinks and the handle used to manage their queries."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.operators.rows import create_empty_df
from curbline.storage.files import join_path, contains, read_table
from curbline.storage.workspace import is_local
from curbline.warehouse.upserts import UpsertTable

# Per-trip state is too large for the heap. RocksDB keeps it on disk and uploads only each batch's
# changes. Values set explicitly on the session override these defaults.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """Streaming queries and their output; ``read()`` returns it as of the last committed batch."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the queries terminate and return the result. Stop all if any one fails."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries; an interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch id."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    with _use_state_defaults(stream_df.sparkSession):
        return _start_query(writer, folder, interval)


def start_upserts(
    stream_df: DataFrame, key: Sequence[str], folder: str, interval: str | None
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregate by ``key``."""
    table = UpsertTable(
        stream_df.sparkSession, join_path(folder, "table"), stream_df.schema, key
    )
    return LiveTable(
        (start_foreach_batch(stream_df, table.upsert, folder, interval),), table.read
    )


def start_appends(
    stream_df: DataFrame,
    folder: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> LiveTable:
    """Append rows to Parquet with Spark's file sink, whose log commits each batch exactly once."""
    spark = stream_df.sparkSession
    table_path = join_path(folder, "table")
    writer = stream_df.writeStream.format("parquet").option("path", table_path)

    def read() -> DataFrame:
        if not contains(spark, table_path, "_spark_metadata/[0-9]*"):
            return create_empty_df(spark, stream_df.schema)
        return read_table(spark, table_path, stream_df.schema)

    return LiveTable(
        (_start_query(writer.partitionBy(*partition_by), folder, interval),), read
    )


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Trigger every ``interval`` (e.g. ``"1 minute"``), or use ``availableNow`` if it is unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=join_path(folder, "checkpoint")
    )


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults; a query copies the session config at startup."""
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        # Each batch commits one state store per shuffle partition, and Spark never coalesces them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
