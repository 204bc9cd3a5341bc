"""Interleave sources by target weight using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block ``j`` of
a source with weight ``w`` is released at slot ``floor(j / w)`` and due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. No
deadline is missed, so every source always deviates from its target share by less than one block.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.documents import document_key, pack_with_key, text, unpack_rows
from curbline.llm.large_groups import with_offsets
from curbline.operators.rows import first_per_key
from curbline.storage.workspace import staged

# The schedule repeats every sum(weights) slots. One period is broadcast, so its size is capped.
MAX_PERIOD = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """A training run of ``n_blocks`` blocks, divided among sources by integer ``weights``.

    A document's size is its character count plus one terminator. Null is a valid source, and
    sources without a positive weight are excluded. ``seed`` sets the document order in each source.
    """

    weights: Mapping[str | None, int]
    n_blocks: int
    block_chars: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if any(
            not isinstance(weight, int) or weight < 0
            for weight in self.weights.values()
        ):
            raise ValueError("weights are whole numbers, such as parts per thousand")
        if self.period > MAX_PERIOD or self.block_chars < 1:
            raise ValueError(
                f"weights add up to {MAX_PERIOD} at most, and blocks cannot be empty"
            )

    @property
    def period(self) -> int:
        """The schedule period in slots, equal to the sum of the weights."""
        return sum(self.weights.values())


def build_temperature_mixture(
    docs: DataFrame,
    temperature: float = 2.0,
    block_chars: int = 8192,
    resolution: int = 10_000,
) -> Mixture:
    """Build a mixture that includes small sources in full and downsamples large ones.

    A source ``r`` times the mean size is capped at ``r ** (1 / temperature)`` times the mean.
    ``resolution`` roughly bounds the sum of the weights and also limits the number of sources.
    Weights are rounded up and the run consists of whole periods, so even a source smaller than one
    block is scheduled.
    """
    sizes = (
        docs.groupBy(_source())
        .agg(F.sum(_document_size()))
        .limit(resolution + 1)
        .collect()
    )
    if len(sizes) > resolution:
        raise ValueError(
            f"over {resolution} sources: group them, or raise the resolution"
        )
    mean = sum(size for _, size in sizes) / max(len(sizes), 1)
    targets = {
        name: min(size, mean * (size / mean) ** (1 / temperature))
        for name, size in sizes
    }
    block_counts = {
        name: math.ceil(size / block_chars) for name, size in targets.items()
    }
    n_periods = math.ceil(sum(block_counts.values()) / resolution)
    weights = {
        name: math.ceil(count / n_periods) for name, count in block_counts.items()
    }
    return Mixture(weights, n_periods * sum(weights.values()), block_chars)


def schedule_documents(
    docs: DataFrame, mixture: Mixture, max_epochs: int = 4
) -> DataFrame:
    """Assign documents to blocks, returning one row per document and block it overlaps.

    - ``doc_id``, ``source``, and the ``offset`` and ``length`` of the chunk within its document.
    - ``epoch`` and ``block``, both zero-based per source; the block's ``release``, ``deadline`` and
      ``slot``; and ``position``, the chunk's character offset within the run.
    - ``in_mixture``: whether the slot is within the run. Later slots hold the unused chunks.

    A source that is too small for its weight restarts at a new block, for up to ``max_epochs``
    epochs in total, and then leaves its slots empty. Deadline ties are broken by source sort order.
    A null or empty text occupies one character, and a long text may span any number of blocks.
    Rows are deduplicated by id and text, keeping the source that sorts first. Other columns are
    ignored.
    """
    chunks = _split_into_blocks(docs, mixture, max_epochs)
    return chunks.select("document.doc_id", *chunks.drop("document").columns)


def mix_documents(docs: DataFrame, mixture: Mixture, max_epochs: int = 1) -> DataFrame:
    """Return the full documents that start within the run, in :func:`schedule_documents` order."""
    first_chunks = _split_into_blocks(docs, mixture, max_epochs).filter(
        F.col("in_mixture") & (F.col("offset") == 0)
    )
    deduped = first_per_key(
        pack_with_key(docs), ["document"], F.col("row.source").cast("string")
    )
    scheduled = deduped.join(first_chunks.select("document", "position"), "document")
    return unpack_rows(scheduled.orderBy("position"))


class _Slot(NamedTuple):
    """A slot assignment. ``turn`` is the source's block index within the period."""

    source_no: int
    turn: int
    release: int
    deadline: int
    slot: int


def _earliest_deadline_first(weights: list[int]) -> Iterator[_Slot]:
    period = sum(weights)
    pending = [(0, source, 0) for source in range(len(weights))]
    ready = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            release, source, turn = heapq.heappop(pending)
            deadline = -(-(turn + 1) * period // weights[source])
            heapq.heappush(ready, (deadline, source, turn, release))
        deadline, source, turn, release = heapq.heappop(ready)
        heapq.heappush(
            pending, ((turn + 1) * period // weights[source], source, turn + 1)
        )
        yield _Slot(source, turn, release, deadline, slot)


def _build_schedule_tables(mixture: Mixture) -> tuple[pa.Table, pa.Table]:
    """Build lookup tables of sources with their block ``quota`` and of one period's slots."""

    def to_int64_array(values: Iterable[int]) -> pa.Array:
        return pa.array(values, pa.int64())

    names = [name for name, weight in mixture.weights.items() if weight]
    names.sort(key=lambda name: (name is not None, name))
    weights = [mixture.weights[name] for name in names]
    slots = list(_earliest_deadline_first(weights))
    n_periods, remainder = divmod(mixture.n_blocks, max(mixture.period, 1))
    quotas = [n_periods * weight for weight in weights]
    for slot in slots[:remainder]:
        quotas[slot.source_no] += 1
    sources = {
        "name": pa.array(names, pa.string()),
        "source_no": to_int64_array(range(len(names))),
        "weight": to_int64_array(weights),
        "quota": to_int64_array(quotas),
    }
    period = {
        name: to_int64_array(getattr(slot, name) for slot in slots)
        for name in _Slot._fields
    }
    return pa.table(sources), pa.table(period)


def _split_into_blocks(docs: DataFrame, mixture: Mixture, max_epochs: int) -> DataFrame:
    sources, period_slots = (
        F.broadcast(docs.sparkSession.createDataFrame(t))
        for t in _build_schedule_tables(mixture)
    )
    block_size = F.lit(mixture.block_chars)
    start = F.col("start")
    end = F.col("start") + F.col("size")
    blocks_per_epoch = _int_div(F.col("total") - 1, block_size) + 1
    last_epoch = F.least(
        _int_div(F.col("quota") - 1, blocks_per_epoch), F.lit(max_epochs - 1)
    )
    spanned_blocks = F.sequence(
        _int_div(start, block_size), _int_div(end - 1, block_size)
    )
    block_start = F.col("block_in_epoch") * block_size
    chunk_start = F.greatest(start, block_start)
    chunk_end = F.least(end, block_start + block_size)
    period_start = _int_div(F.col("block"), F.col("weight")) * mixture.period
    slot = period_start + F.col("slot")
    return (
        _assign_source_offsets(docs, sources, mixture.seed)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.greatest(last_epoch, F.lit(0))))
        )
        .withColumn("block_in_epoch", F.explode(spanned_blocks))
        .withColumn(
            "block", F.col("epoch") * blocks_per_epoch + F.col("block_in_epoch")
        )
        .withColumn("turn", F.col("block") % F.col("weight"))
        .join(period_slots, ["source_no", "turn"])
        .select(
            "document",
            "source",
            (chunk_start - start).alias("offset"),
            (chunk_end - chunk_start).alias("length"),
            "epoch",
            "block",
            *(
                (period_start + F.col(name)).alias(name)
                for name in ("release", "deadline", "slot")
            ),
            (slot * block_size + chunk_start - block_start).alias("position"),
            (slot < mixture.n_blocks).alias("in_mixture"),
        )
        .filter(F.col("in_mixture") | (F.col("epoch") == 0))
    )


def _assign_source_offsets(docs: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``start`` offset in its shuffled source and the source's ``total``."""
    doc_sizes = first_per_key(
        docs.select(document_key(), _source(), _document_size()), ["document"], "source"
    )
    weighted = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )
    hashed = staged(weighted.withColumn("draw", F.xxhash64(F.lit(seed), "document")))
    # Split on the hash's leading bits to get roughly sqrt(row count) buckets.
    bucket = F.shiftright("draw", 63 - hashed.count().bit_length() // 2)
    return with_offsets(
        hashed, "size", ["source_no"], ["draw", "document"], bucket, staged
    )


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _document_size() -> Column:
    return (F.length(text()).cast("long") + 1).alias("size")


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
