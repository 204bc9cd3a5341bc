"""Helpers for running vectorised code on Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.llm import arrays

# Keep batches small: intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]
BatchFunction = Callable[..., Columns]
Tool = TypeVar("Tool")


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``BATCH_BYTES`` of ``text``, or one oversized text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (
            batch[batch_slice]
            for batch_slice in arrays.batch_slices(sizes, BATCH_BYTES)
        )


def to_record_batch(columns: Columns, schema: StructType) -> pa.RecordBatch:
    """Build a record batch from named arrays and cast it to the given Spark schema."""
    batch = pa.record_batch({name: columns[name] for name in schema.names})
    return batch.cast(to_arrow_schema(schema))


def table(columns: Columns, schema: StructType) -> pa.Table:
    """Like :func:`to_record_batch`, but return a table for use in grouped map functions."""
    return pa.Table.from_batches([to_record_batch(columns, schema)])


def apply_in_batches(
    batch_fn: BatchFunction, schema: StructType, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``batch_fn`` to batches of ``text`` and ``extra_cols``, returning a struct column."""

    @F.arrow_udf(schema)
    def batch_udf(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_text_batches(map(pa.RecordBatch.from_struct_array, inputs)):
            yield to_record_batch(batch_fn(*batch.columns), schema).to_struct_array()

    return batch_udf(F.struct(text.alias("text"), *extra_cols))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that builds ``factory(*args)`` once per Python worker.

    The arguments (fixed-size data such as a vocabulary or weights) are broadcast, so executors do
    not need access to the source files.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(*broadcast.value["data"])
        return broadcast.value["tool"]

    return get_or_create
