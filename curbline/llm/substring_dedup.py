"""Exact substring deduplication across a corpus, using Aho-Corasick automata.

1. Split each text into :mod:`~curbline.llm.stretches` (runs of windows that share an anchor) and
   count the anchors without shuffling any text. A stretch with a unique anchor has no duplicates.
2. Shard the remaining stretches by anchor and confirm repeated phrases by exact word comparison.
3. Compile each shard's phrases into an automaton and scan each stretch with only the automaton that
   can match it, so the cost does not grow with the number of automata.
4. Remove the matched spans from the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.llm import arrays, tasks
from curbline.llm.documents import annotate_packed, document_key, pack_with_key, text
from curbline.llm.phrase_automata import locate_phrases, find_repeated_phrases
from curbline.llm.stretches import find_stretches
from curbline.llm.words import SPANS_TYPE, split_words
from curbline.storage.workspace import Stage, scratch, staged

_POSITION_SCHEMA = "document struct<doc_id: bigint, text_hash: bigint>, start int"


@dataclass(frozen=True)
class ShardingSettings:
    """Partitioning settings, which affect performance but never the result.

    An anchor is ``anchor_words`` words long, and a task processes about ``shard_stretches``
    stretches at a time. To limit skew, an anchor with more than ``max_variants`` distinct stretches,
    such as a common line in many contexts, has its windows partitioned individually.
    """

    anchor_words: int = 12
    shard_stretches: int = 8192
    max_variants: int = 2048


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Remove repeated passages from ``text``; add ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it is in a window of ``window_words`` words that also occurs at any other
    position, in the same document or another. The first occurrence is removed too. Windows are
    compared on the original input, ignoring whitespace differences between words. Removing a word
    also removes its trailing whitespace.

    Null texts become empty, and texts shorter than a window are unchanged. Long texts are searched
    in full. Duplicate rows match each other regardless of id, so all their windows are removed.
    """
    if window_words < 1 or sharding.anchor_words < 1:
        raise ValueError("windows and anchors need at least one word")
    texts = docs.select(document_key(), text())
    with scratch(docs.sparkSession) as stage:
        stretch_metadata = stage(
            _outline(texts, window_words, min(sharding.anchor_words, window_words))
        )
        candidates = stage(
            _find_candidate_stretches(stretch_metadata, sharding.max_variants, stage)
        )
        stretches = stage(
            _extract_stretches(texts.join(candidates, "document"), window_words)
        )
        n_shards = max(math.ceil(stretches.count() / sharding.shard_stretches), 1)
        shard = F.pmod(F.xxhash64("route"), F.lit(n_shards))
        stretches = stretches.withColumn("shard", shard).drop("route")
        phrases = stage(_confirm_repeated_phrases(stretches, window_words))
        spans = staged(
            _locate_phrase_spans(stretches, phrases, sharding.shard_stretches, stage)
        )
    return annotate_packed(
        pack_with_key(docs).join(spans, "document", "left"),
        _remove_spans,
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}",
        text("row.text"),
        F.col("spans"),
    )


def _outline(texts: DataFrame, window_words: int, anchor_words: int) -> DataFrame:
    """Return the metadata of every stretch, without its text."""
    schema = StructType.fromDDL(
        f"{_POSITION_SCHEMA}, n_windows int, anchor bigint, variant smallint"
    )

    def compute_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tasks.split_text_batches(batches):
            columns = find_stretches(
                split_words(batch["text"]), window_words, anchor_words
            )
            columns["document"] = batch["document"].take(columns["text"])
            yield tasks.to_record_batch(columns, schema)

    return texts.mapInArrow(compute_metadata, schema)


def _find_candidate_stretches(
    stretch_metadata: DataFrame, max_variants: int, stage: Stage
) -> DataFrame:
    """Collect the stretches with a non-unique anchor into ``wanted``, per ``document``.

    Stretches whose anchor has too many variants are exploded into single windows with a null anchor.
    """
    within_variant_limit = F.approx_count_distinct("variant", rsd=0.3) <= max_variants
    anchors = stage(
        stretch_metadata.groupBy("anchor")
        .agg(F.count("*").alias("stretches"), within_variant_limit.alias("together"))
        .filter(F.col("stretches") > 1)
    )
    is_colocated = F.col("together")
    last_start = F.col("start") + F.when(is_colocated, 0).otherwise(
        F.col("n_windows") - 1
    )
    stretch = F.struct(
        "start",
        F.when(is_colocated, F.col("n_windows")).otherwise(1).alias("n_windows"),
        F.when(is_colocated, F.col("anchor")).alias("anchor"),
    )
    return (
        stretch_metadata.join(anchors, "anchor")
        .withColumn("start", F.explode(F.sequence("start", last_start)))
        .groupBy("document")
        .agg(F.collect_set(stretch).alias("wanted"))
    )


def _extract_stretches(texts: DataFrame, window_words: int) -> DataFrame:
    """Extract each ``wanted`` stretch's text, with a ``route`` key shared by identical windows."""
    schema = StructType.fromDDL(f"{_POSITION_SCHEMA}, anchor bigint, text string")

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tasks.split_text_batches(batches):
            words = split_words(batch["text"])
            row_indices = arrays.parent_indices(
                arrays.lengths_to_bounds(batch["wanted"].value_lengths().to_numpy())
            )
            start, n_windows, anchor = batch["wanted"].flatten().flatten()
            word_starts = words.bounds[row_indices] + start.to_numpy()
            lengths = n_windows.to_numpy() + window_words - 1
            for batch_slice in arrays.batch_slices(lengths, tasks.BATCH_BYTES):
                columns = {
                    "document": batch["document"].take(row_indices[batch_slice]),
                    "start": start[batch_slice],
                    "anchor": anchor[batch_slice],
                    "text": words.joined(
                        word_starts[batch_slice], lengths[batch_slice]
                    ),
                }
                yield tasks.to_record_batch(columns, schema)

    shard_key = F.coalesce("anchor", F.xxhash64("text")).alias("route")
    return texts.mapInArrow(extract_text, schema).select(
        "document", "start", "text", shard_key
    )


def _confirm_repeated_phrases(stretches: DataFrame, window_words: int) -> DataFrame:
    """Return each repeated ``phrase`` and its ``shard``, pre-aggregating duplicate stretches."""
    schema = StructType.fromDDL("shard bigint, phrase string")

    def confirm_phrases(shard: pa.Table) -> pa.Table:
        texts = shard["text"].combine_chunks()
        counts = shard["count"].to_numpy()
        phrases = find_repeated_phrases(texts, counts, window_words)
        shard_ids = pa.repeat(shard["shard"][0], len(phrases))
        return tasks.table({"shard": shard_ids, "phrase": phrases}, schema)

    return (
        stretches.groupBy("shard", "text")
        .count()
        .groupBy("shard")
        .applyInArrow(confirm_phrases, schema)
    )


def _locate_phrase_spans(
    stretches: DataFrame, phrases: DataFrame, rows_per_salt: int, stage: Stage
) -> DataFrame:
    """Return the ``spans`` where the phrases occur in each ``document``.

    Shards skewed by duplicates are salted with ``lane``. Each lane compiles the same automaton.
    """
    schema = StructType.fromDDL(f"{_POSITION_SCHEMA}, end int")

    def match_phrases(stretch_table: pa.Table, phrase_table: pa.Table) -> pa.Table:
        texts = stretch_table["text"].combine_chunks()
        row_indices, starts, ends = locate_phrases(
            phrase_table["phrase"].combine_chunks(), texts
        )
        document = stretch_table["document"].combine_chunks().take(row_indices)
        offsets = stretch_table["start"].to_numpy()[row_indices]
        return tasks.table(
            {"document": document, "start": offsets + starts, "end": offsets + ends},
            schema,
        )

    n_salts = F.greatest(F.round(F.count("*") / rows_per_salt).cast("long"), F.lit(1))
    salt_counts = stage(stretches.groupBy("shard").agg(n_salts.alias("lanes")))
    hashed_salt = F.pmod(F.xxhash64("document", "start"), "lanes")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))

    def group_with_salt(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(salt_counts, "shard").select(*df.columns, salt.alias("lane"))
        return salted.groupBy("shard", "lane")

    cogrouped = group_with_salt(stretches, hashed_salt).cogroup(
        group_with_salt(phrases, all_salts)
    )
    matches = cogrouped.applyInArrow(match_phrases, schema)
    return matches.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tasks.Columns:
    words = split_words(texts)
    text_starts = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        text_starts + offsets.to_numpy() for offsets in spans.flatten().flatten()
    )
    removed_mask = arrays.spans_to_mask(starts, ends, len(words))

    data, text_bounds = arrays.to_bytes(texts)
    starts, ends = arrays.find_true_runs(removed_mask, words.bounds)
    span_bounds = np.searchsorted(starts, words.bounds)
    byte_starts = words.offsets[starts]
    next_word_offsets = np.append(words.offsets, len(data))[ends]
    byte_lengths = (
        np.minimum(
            next_word_offsets, text_bounds[1:][arrays.parent_indices(span_bounds)]
        )
        - byte_starts
    )
    remaining_data = np.delete(data, arrays.concat_ranges(byte_starts, byte_lengths))
    return {
        "text": arrays.to_binary(
            remaining_data,
            text_bounds - arrays.lengths_to_bounds(byte_lengths)[span_bounds],
        ),
        "n_words": np.diff(words.bounds),
        "n_removed": arrays.sums(ends - starts, span_bounds),
        "removed_spans": words.spans(removed_mask),
    }
