"""Near-duplicate detection using SimHash fingerprints, compared in bit-sliced blocks."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from curbline.llm import arrays, components
from curbline.llm.bit_slices import find_pairs_within_radius
from curbline.llm.documents import annotate, document_key, pack_with_key, unpack_rows
from curbline.llm.large_groups import pair_slices
from curbline.llm.tasks import Columns
from curbline.operators.rows import first_per_key
from curbline.storage.workspace import Stage, scratch, staged

SEED = 42
SLICE_ROWS = 1024

_COMPARISONS_PER_BATCH = 1 << 23


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_parts: int = 2,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Shingles are n-grams of ``shingle_words`` ASCII-lowercased words, or all the words if there are
    fewer. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes.
    All fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is labeled with its minimum id. ``key_parts`` and ``slice_rows`` affect only cost.

    Texts without words, including nulls, have fingerprint 0 and are matched like any other. Long
    texts are hashed in full. Duplicate rows are preserved. A component with only null ids has a
    null ``component_id``. Other columns are ignored.
    """
    members, groups = _cluster_fingerprints(
        docs, shingle_words, max_distance, key_parts, slice_rows
    )
    grouped = members.join(groups.select("fingerprint", "component_id"), "fingerprint")
    return grouped.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, key_parts: int = 2
) -> DataFrame:
    """Keep exactly one row, the first by id, from each :func:`near_duplicate_groups` group."""
    _, groups = _cluster_fingerprints(
        docs, shingle_words, max_distance, key_parts, SLICE_ROWS
    )
    representatives = groups.filter(F.col("document") == F.col("keeper"))
    deduped = first_per_key(pack_with_key(docs), ["document"], "document")
    return unpack_rows(deduped.join(representatives, "document", "left_semi"))


def _cluster_fingerprints(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    key_parts: int,
    slice_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's first document and component."""
    if shingle_words < 1 or max_distance < 0 or not 1 <= key_parts <= 64 - max_distance:
        raise ValueError(
            "shingles need a word, and distance and key parts must fit in 64 bits"
        )
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    texts = docs.select(document_key(), "text")
    members = staged(annotate(texts, fingerprint_fn, "fingerprint bigint").drop("text"))
    with scratch(docs.sparkSession) as stage:
        fingerprints = stage(
            members.groupBy("fingerprint").agg(
                F.min("document").alias("document"),
                F.min("document.doc_id").alias("least_id"),
            )
        )
        edges = _build_similarity_edges(
            fingerprints, max_distance, key_parts, slice_rows, stage
        )
        roots = components.find_component_roots(edges, stage).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = fingerprints.join(roots, "fingerprint", "left")
        with_roots = stage(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        labels = with_roots.groupBy("root").agg(
            F.min("document").alias("keeper"), F.min("least_id").alias("component_id")
        )
        return members, staged(
            with_roots.join(stage(labels), "root").drop("root", "least_id")
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            (xxh64_intdigest(b" ".join(ngram), SEED) for ngram in shingles), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]

    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return {"fingerprint": np.fromiter(map(compute_simhash, raw_texts), np.int64)}


def _build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_parts: int,
    slice_rows: int,
    stage: Stage,
) -> DataFrame:
    """Connect all similar fingerprints, emitting a spanning forest per tile, not every pair."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for batch_slice in arrays.batch_slices(sizes**2, _COMPARISONS_PER_BATCH):
                members, bounds = arrays.from_lists(batch["members"][batch_slice])
                left, right = find_pairs_within_radius(members, bounds, max_distance)
                yield components.build_spanning_forest(members[left], members[right])

    masks = _blocking_key_masks(max_distance, key_parts)
    keys = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*keys)).alias("bucket")
    )
    return (
        pair_slices(bucketed, "bucket", "fingerprint", slice_rows, stage)
        .groupBy("bucket", F.least("slice", "partner"), F.greatest("slice", "partner"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
        .mapInArrow(find_edges, components.EDGE_SCHEMA)
    )


def _blocking_key_masks(max_distance: int, key_parts: int) -> list[int]:
    """Return signed bit masks such that similar fingerprints match under at least one.

    The bits are split into ``max_distance + key_parts`` parts, so at least ``key_parts`` of them
    always match. The defaults give ten keys of about 26 bits, or a few hundred fingerprints per
    bucket for 30 billion documents.
    """
    parts = np.array_split(
        np.uint64(1) << np.arange(64, dtype=np.uint64), max_distance + key_parts
    )
    masks = [np.concatenate(subset).sum() for subset in combinations(parts, key_parts)]
    return np.array(masks).view(np.int64).tolist()
