"""Convert a record stream into a changelog using keyed state in Spark's state store.

A micro-batch only accesses state for the keys it contains. Spark's stateful operators shuffle
every input row, so each task first deduplicates locally to limit the shuffle volume of hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BATCH_ID_PROPERTY = "streaming.sql.batchId"


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def build_changelog(
    records: DataFrame, key: str, value: Column, priority: Column
) -> DataFrame:
    """Emit the ``value`` struct's fields as per-key inserts (``sign`` 1) and retractions (-1).

    A key's current value comes from its record with the highest ``priority``. A null value acts
    as a tombstone: it is never emitted itself, but it retracts the previous value.

    State is kept in a streaming aggregation, so no Python code runs per key. It holds one entry
    for each micro-batch a key appeared in, regardless of the key's record count in that batch.
    """
    candidates = records.select(key, priority, value).toDF("key", "priority", "value")
    candidate = F.struct("priority", "value", "batch")
    latest_batch = F.col("newest")
    new_value = F.array_max("offers")["value"]
    old_value = F.array_max(F.filter("offers", lambda x: x["batch"] < latest_batch))[
        "value"
    ]
    changes = (
        F.struct(change_value.alias("value"), F.lit(sign).alias("sign"))
        for change_value, sign in ((new_value, 1), (old_value, -1))
    )
    return (
        _top_candidates_in_batch(candidates)
        .groupBy("key")
        .agg(F.collect_list(candidate).alias("offers"), F.max("batch").alias("newest"))
        .filter(~new_value.eqNullSafe(old_value))
        .select(F.inline(F.array(*changes)))
        .filter(F.isnotnull("value"))
        .select("value.*", "sign")
    )


def _top_candidates_in_batch(offers: DataFrame) -> DataFrame:
    """Return each key's top candidate in this micro-batch, with the replay-stable ``batch`` id."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_top_candidate_per_key, batches)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY))
        if reduced_batches := list(reduce_batches(batches)):
            top_candidates = _top_candidate_per_key(pa.concat_batches(reduced_batches))
            yield top_candidates.append_column(
                "batch", pa.repeat(batch_id, len(top_candidates))
            )

    output_schema = offers.withColumn("batch", F.lit(0).cast("long")).schema
    partitioned_by_key = offers.mapInArrow(reduce_batches, offers.schema).repartition(
        "key"
    )
    return partitioned_by_key.mapInArrow(reduce_partition, output_schema)


def _top_candidate_per_key(offers: pa.RecordBatch) -> pa.RecordBatch:
    ranked = offers.sort_by([("priority", "descending")])
    key_indices = ranked["key"].dictionary_encode(null_encoding="encode").indices
    return ranked.take(np.unique(key_indices.to_numpy(), return_index=True)[1])
