"""Exact top-k inner product search, using histogram-based selection instead of sorting scores.

Queries and candidates are packed into blocks, and each pair of blocks is a tile that one task
scores with a matrix product. The full score matrix is never stored or shuffled. Each pass builds a
score histogram per query, and the merged histograms identify the bin containing the k-th score;
the next pass refines only that bin. Once the bin width is one, the k-th score is known, and a final
pass emits the candidates that score at least that high.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.llm import arrays, tasks
from curbline.storage.workspace import staged

_SCORES_PER_BATCH = 1 << 19


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    query_block: int = 2048,
    candidate_block: int = 8192,
    bin_bits: int = 8,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored.
    Ranks start at 1 and ties go to the lower id. A query with fewer than ``k`` candidates returns
    them all. With ``skip_own``, candidates with the query's id are excluded. The block sizes and
    ``bin_bits``, the number of bits of the k-th score resolved per pass, affect only performance.

    Rows with a null id, vector or component are dropped. All other candidate rows are ranked,
    including duplicate rows and ids. Queries are deduplicated by id, keeping the vector that sorts
    first. Shorter vectors are zero-padded. Raises ``ValueError`` if a score could reach 2**61.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("k and bin_bits must be positive")
    packed_queries = _pack_vectors(queries, query_block, identity=["vec_id"], copies=1)
    # At most k copies of a duplicate row can appear in the top k.
    packed_candidates = _pack_vectors(
        candidates, candidate_block, identity=["vec_id", "vector"], copies=k
    )
    score_limit = math.ceil(
        packed_queries.longest * packed_candidates.longest * (1 + 1e-9)
    )
    if score_limit >= 2**61:
        raise ValueError(
            "scores would not fit 64 bits; quantize the vectors with a smaller scale"
        )
    search = _TileSearch(k, skip_own, score_limit, 2**bin_bits)

    initial_bounds = F.array_repeat(F.lit(-score_limit).cast("long"), F.size("ids"))
    lower_bounds = packed_queries.blocks.select("block", initial_bounds.alias("floors"))
    for shift in reversed(range(0, (2 * score_limit).bit_length(), bin_bits)):
        bin_counts = _cross_join_blocks(
            packed_queries, lower_bounds, packed_candidates
        ).mapInArrow(
            partial(search.histograms, shift=shift),
            "block bigint, query_id bigint, floor bigint, scores bigint",
        )
        lower_bounds = staged(_kth_score_lower_bounds(bin_counts, k))

    matches = _cross_join_blocks(
        packed_queries, lower_bounds, packed_candidates
    ).mapInArrow(search.finalists, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _PackedVectors:
    """Vectors packed into ``blocks`` of sorted ``ids`` and a ``matrix``, with their maximum norm."""

    blocks: DataFrame
    n_blocks: int
    longest: float


def _pack_vectors(
    vectors: DataFrame, rows_per_block: int, identity: list[str], copies: int
) -> _PackedVectors:
    """Hash-partition valid rows into blocks by ``identity``, keeping up to ``copies`` per key."""
    schema = StructType.fromDDL(
        "block bigint, ids array<bigint>, matrix binary, dtype string, longest double"
    )

    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        values, bounds = arrays.from_lists(rows["vector"].combine_chunks())
        lengths = np.diff(bounds)
        min_dtype = np.min_scalar_type(
            min(values.min(initial=-1), ~values.max(initial=0))
        )
        matrix = np.zeros((len(rows), lengths.max()), min_dtype)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = values
        block = {
            "block": rows["block"][0].as_py(),
            "ids": rows["vec_id"].to_numpy(),
            "matrix": matrix.tobytes(),
            "dtype": matrix.dtype.str,
            "longest": np.linalg.norm(matrix.astype(float), axis=1).max(),
        }
        return tasks.table({name: [value] for name, value in block.items()}, schema)

    valid_vectors = (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
        )
        .filter(F.col("vec_id").isNotNull())
        .filter(F.forall("vector", lambda x: x.isNotNull()))
    )
    n_blocks = max(math.ceil(vectors.count() / rows_per_block), 1)
    copy_number = F.row_number().over(Window.partitionBy(*identity).orderBy("vector"))
    blocks = staged(
        valid_vectors.withColumn("copy", copy_number)
        .filter(F.col("copy") <= copies)
        .select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64(*identity), F.lit(n_blocks)).alias("block"),
        )
        .groupBy("block")
        .applyInArrow(pack_block, schema)
    )
    return _PackedVectors(
        blocks, n_blocks, blocks.agg(F.max("longest")).first()[0] or 0.0
    )


def _cross_join_blocks(
    queries: _PackedVectors, lower_bounds: DataFrame, candidates: _PackedVectors
) -> DataFrame:
    """Pair every query block, along with its score lower bounds, with every candidate block."""

    def explode_block_ids(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))

    payload_columns = ["ids", "matrix", "dtype"]
    left = queries.blocks.join(lower_bounds, "block").select(
        F.col("block").alias("row"),
        explode_block_ids(candidates.n_blocks).alias("column"),
        F.struct("block", "floors", *payload_columns).alias("queries"),
    )
    right = candidates.blocks.select(
        explode_block_ids(queries.n_blocks).alias("row"),
        F.col("block").alias("column"),
        F.struct(*payload_columns).alias("candidates"),
    )
    # Force a shuffle even when one side is small, so that tile scoring is spread across tasks.
    return left.join(right.hint("merge"), ["row", "column"]).select(
        "queries", "candidates"
    )


def _kth_score_lower_bounds(bin_counts: DataFrame, k: int) -> DataFrame:
    """Return, per query, the lower edge of the lowest bin with fewer than ``k`` scores above it."""
    descending_window = Window.partitionBy("block", "query_id").orderBy(F.desc("floor"))
    bounds_by_query = F.sort_array(F.collect_list(F.struct("query_id", "floor")))
    return (
        bin_counts.groupBy("block", "query_id", "floor")
        .agg(F.sum("scores").alias("scores"))
        .withColumn("above", F.sum("scores").over(descending_window) - F.col("scores"))
        .filter(F.col("above") < k)
        .groupBy("block", "query_id")
        .agg(F.min("floor").alias("floor"))
        .groupBy("block")
        .agg(bounds_by_query["floor"].alias("floors"))
    )


@dataclass(frozen=True)
class _ScoreBatch:
    """Scores (``values``) for a batch of queries, with their k-th score lower bounds (``floors``)."""

    block: int
    query_ids: np.ndarray
    floors: np.ndarray
    vec_ids: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class _TileSearch:
    """Executor-side search over tiles. ``limit`` bounds the absolute value of every score."""

    k: int
    skip_own: bool
    limit: int
    n_bins: int

    def histograms(
        self, tiles: Iterator[pa.RecordBatch], shift: int
    ) -> Iterator[pa.RecordBatch]:
        """Count scores in bins of width ``2**shift`` from each lower bound, plus an overflow bin.

        Bins below a tile's local k-th score cannot contain the global one and are omitted. The
        lowest bin is emitted even if empty, so a query with too few candidates keeps its bound.
        """
        for scores in self._score(tiles):
            bins = (
                np.clip(
                    (scores.values - scores.floors[:, None]) >> shift, -1, self.n_bins
                )
                + 1
            )
            counts = np.stack(
                [np.bincount(row, minlength=self.n_bins + 2)[1:] for row in bins]
            )
            counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            emit_mask = (counts_above < self.k) & (
                (counts > 0) | (np.arange(self.n_bins + 1) == 0)
            )
            query_indices, bin_indices = np.nonzero(emit_mask)
            yield pa.record_batch(
                {
                    "block": np.full(len(query_indices), scores.block),
                    "query_id": scores.query_ids[query_indices],
                    "floor": scores.floors[query_indices] + (bin_indices << shift),
                    "scores": counts[emit_mask],
                }
            )

    def finalists(self, tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the matches above each query's lower bound, plus the first ``k`` ties by id."""
        for scores in self._score(tiles):
            is_tied = scores.values == scores.floors[:, None]
            first_k_ties = is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= self.k)
            query_indices, candidate_indices = np.nonzero(
                first_k_ties | (scores.values > scores.floors[:, None])
            )
            yield pa.record_batch(
                {
                    "query_id": scores.query_ids[query_indices],
                    "vec_id": scores.vec_ids[candidate_indices],
                    "score": scores.values[query_indices, candidate_indices],
                }
            )

    def _score(self, tiles: Iterator[pa.RecordBatch]) -> Iterator[_ScoreBatch]:
        for batch in tiles:
            for packed_queries, packed_candidates in zip(
                batch["queries"], batch["candidates"]
            ):
                (query_ids, queries), (vec_ids, candidates) = self._open(
                    packed_queries
                ), self._open(packed_candidates)
                block_id = packed_queries["block"].as_py()
                lower_bounds = packed_queries["floors"].values.to_numpy()
                batch_size = max(_SCORES_PER_BATCH // len(vec_ids), 1)
                for chunk in (
                    slice(start, start + batch_size)
                    for start in range(0, len(query_ids), batch_size)
                ):
                    scores = _inner_products(queries[chunk], candidates)
                    if self.skip_own:
                        scores[query_ids[chunk, None] == vec_ids] = -self.limit - 1
                    yield _ScoreBatch(
                        block_id, query_ids[chunk], lower_bounds[chunk], vec_ids, scores
                    )

    def _open(self, block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
        """Unpack a block's ids and matrix, using the fastest dtype that keeps partial sums exact."""
        exact_dtype = (
            np.float32
            if self.limit < 2**24
            else np.float64 if self.limit < 2**53 else np.int64
        )
        ids = block["ids"].values.to_numpy()
        matrix = np.frombuffer(block["matrix"].as_py(), block["dtype"].as_py())
        return ids, matrix.reshape(len(ids), -1).astype(exact_dtype)


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    shared_dims = min(queries.shape[1], candidates.shape[1])
    return (queries[:, :shared_dims] @ candidates[:, :shared_dims].T).astype(np.int64)
