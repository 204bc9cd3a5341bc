"""Byte-level BPE: encode text to tiktoken-compatible token ids and decode ids back to bytes.

Ids are a binary column of little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
"""

import base64
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.llm import arrays
from curbline.llm.documents import (
    annotate,
    annotate_packed,
    document_key,
    pack_with_key,
    text,
    pack_row,
)
from curbline.llm.piece_cache import ID_BYTES, ID_TYPE, PieceCache
from curbline.llm.pretokens import Pretokenizer
from curbline.llm.tasks import Columns, apply_in_batches, cache_per_worker


def encode(
    docs: DataFrame,
    ranks_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize documents, adding ``ids``, ``n_tokens`` and, if ``with_decoded``, the decoded bytes.

    Long texts are split into overlapping chunks and pre-tokenized in parallel across the cluster.
    The chunks are stitched where their pre-token boundaries align, and the resulting pieces are
    encoded. A text that fits in one chunk needs no shuffle. Chunk sizes never affect the ids.

    Special token strings are encoded as ordinary text. Null or empty text produces no ids.
    Every row gets its own result regardless of its id, and duplicate rows are preserved.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError("a chunk needs a character, and an overlap cannot be negative")
    get_pretokenizer = cache_per_worker(docs.sparkSession, Pretokenizer)
    get_vocab = _load_vocabulary(docs.sparkSession, ranks_file)

    def pretokenize(doc_text: str, scans: pa.ListScalar) -> list[str]:
        if scans.is_valid:
            abs_boundaries = (
                scan["start"].as_py() + scan["boundaries"].values.to_numpy()
                for scan in scans
            )
            boundaries = get_pretokenizer().stitch(doc_text, abs_boundaries)
        else:
            boundaries = get_pretokenizer().scan(doc_text)
        return [doc_text[start:end] for start, end in pairwise(boundaries.tolist())]

    def encode_batch(texts: pa.Array, scans: pa.Array) -> Columns:
        ids = get_vocab().encode(list(map(pretokenize, texts.to_pylist(), scans)))
        columns = {
            "ids": pa.array(ids),
            "n_tokens": [len(packed) // ID_BYTES for packed in ids],
        }
        return columns | (
            {"decoded": get_vocab().decode(columns["ids"])} if with_decoded else {}
        )

    is_long = F.octet_length(text()) > chunk_chars
    scans = _scan_chunks(
        docs.filter(is_long), get_pretokenizer, chunk_chars, overlap_chars
    )
    rows = (
        pack_with_key(docs.filter(is_long))
        .join(scans, "document")
        .unionByName(pack_with_key(docs.filter(~is_long)), allowMissingColumns=True)
    )
    schema = "ids binary, n_tokens bigint" + (
        ", decoded binary" if with_decoded else ""
    )
    return annotate_packed(rows, encode_batch, schema, text("row.text"), F.col("scans"))


def decode(df: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of the tokens in ``ids``.

    The output is binary because a token sequence may end mid-character. Null ids decode to empty
    bytes, and an out-of-vocabulary id raises an error.
    """
    get_vocab = _load_vocabulary(df.sparkSession, ranks_file)
    return annotate_packed(
        df.select(pack_row()),
        lambda ids: {"decoded": get_vocab().decode(ids)},
        "decoded binary",
        F.coalesce("row.ids", F.lit(b"")),
    )


class _Vocabulary:
    """BPE vocabulary parsed from a ranks file with one base64 token and its id per line."""

    def __init__(self, content: bytes):
        entries = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        # The input is already pre-tokenized, so this pattern matches each piece in full.
        self._merges = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self.encode = PieceCache(self._merge).encode

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = arrays.to_bytes(ids)
        tokens = self._tokens.take(data.view(ID_TYPE))
        if tokens.null_count or np.any(offsets % ID_BYTES):
            raise ValueError("these are not ids of this vocabulary")
        decoded, token_offsets = arrays.to_bytes(tokens)
        return arrays.to_binary(decoded, token_offsets[offsets // ID_BYTES])

    def _merge(self, pieces: list[str]) -> list[bytes]:
        merged = map(self._merges.encode_ordinary, pieces)
        return [np.array(ids, ID_TYPE).tobytes() for ids in merged]


def _load_vocabulary(spark: SparkSession, ranks_file: str) -> Callable[[], _Vocabulary]:
    return cache_per_worker(spark, _Vocabulary, Path(ranks_file).read_bytes())


def _scan_chunks(
    docs: DataFrame,
    get_pretokenizer: Callable[[], Pretokenizer],
    chunk_chars: int,
    overlap_chars: int,
) -> DataFrame:
    """Return ``scans`` per ``document``: each chunk's start and pre-token boundaries, in order."""

    def scan_batch(chunks: pa.Array) -> Columns:
        return {
            "boundaries": [
                get_pretokenizer().scan(chunk) for chunk in chunks.to_pylist()
            ]
        }

    split_batch = partial(
        _split_into_chunks, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    schema = StructType.fromDDL("chunks array<struct<start: int, text: string>>")
    chunks = docs.select(
        document_key(), apply_in_batches(split_batch, schema, text()).alias("cut")
    )
    # distinct() drops the chunks of duplicate rows, and its shuffle spreads each text across tasks.
    chunks = chunks.select("document", F.inline("cut.chunks")).distinct()
    return (
        annotate(chunks, scan_batch, "boundaries array<int>")
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "boundaries"))).alias("scans")
        )
    )


def _split_into_chunks(
    texts: pa.Array, chunk_chars: int, overlap_chars: int
) -> Columns:
    def iter_chunks(doc_text: str) -> Iterator[dict]:
        for start in range(0, len(doc_text), chunk_chars):
            yield {
                "start": start,
                "text": doc_text[start : start + chunk_chars + overlap_chars],
            }

    return {"chunks": [list(iter_chunks(doc_text)) for doc_text in texts.to_pylist()]}
