"""Store a corpus as compressed token id files, sorted by document id.

A store is a directory with :mod:`~curbline.llm.token_files` under ``shards`` and a Parquet
``manifest`` that lists them. Tasks write through PyArrow, so the directory must be on a file system
it can access: a shared mount, HDFS, S3 or GCS. Each task attempt uses unique file names and Spark
commits the manifest last, so a lost executor leaves at worst an orphaned file.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.llm.documents import document_key, text
from curbline.llm.large_groups import with_offsets
from curbline.llm.piece_cache import ID_BYTES
from curbline.llm.tasks import cache_per_worker, to_record_batch, split_text_batches
from curbline.llm.text_encoder import TextEncoder
from curbline.llm.token_files import TokenFileReader, TokenFileWriter
from curbline.storage import files
from curbline.storage.workspace import scratch

_SHARD_SCHEMA = "task int, number int, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    percentile: float = 90,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the token ids, and return the manifest.

    ``tokenizer_file`` and ``by_word`` configure a :class:`~curbline.llm.text_encoder.TextEncoder`.
    Each block's bit width fits ``percentile`` percent of its ids, and files roll over shortly after
    reaching ``shard_tokens``. Raises ``FileExistsError`` if ``store_dir`` already has a manifest.

    A null or empty text is stored as just ``end_id``, and a long text is never split across files.
    Duplicate rows are preserved, null document ids sort first, and other columns are ignored. Empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    if files.contains(spark, store_dir, "manifest"):
        raise FileExistsError(f"{store_dir} already holds a token store")
    get_encoder = cache_per_worker(
        spark, TextEncoder, Path(tokenizer_file).read_text("utf-8"), by_word
    )
    end_token = end_id.to_bytes(ID_BYTES, "little")
    shards_uri = _shards_uri(spark, store_dir)
    schema = StructType.fromDDL(_SHARD_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (
                batch["doc_id"],
                [
                    token_ids + end_token
                    for token_ids in get_encoder().encode(batch["text"])
                ],
            )
            for batch in split_text_batches(batches)
        )
        for shard in _write_shards(encoded, shards_uri, percentile, shard_tokens):
            yield to_record_batch(
                {name: [value] for name, value in zip(schema.names, shard)}, schema
            )

    sorted_docs = docs.select(document_key(), text()).repartitionByRange("document")
    sorted_docs = sorted_docs.sortWithinPartitions("document").select(
        "document.doc_id", "text"
    )
    with scratch(spark) as stage:
        shards = stage(sorted_docs.mapInArrow(write_partition, schema))
        task_bucket = F.shiftright("task", 10)
        manifest = with_offsets(
            shards, "n_tokens", [], ["task", "number"], task_bucket, stage
        )
        manifest.drop("task", "number", "total").write.parquet(
            files.join_path(store_dir, "manifest")
        )
    return read_manifest(spark, store_dir)


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read ``n_documents``, ``n_tokens``, ``n_bytes`` and corpus offset ``start`` for each ``file``."""
    return spark.read.parquet(files.join_path(store_dir, "manifest"))


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, about one file per task.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers, including the end token.
    """
    schema = StructType.fromDDL(
        "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
    shards_uri = _shards_uri(spark, store_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shards_dir = FileSystem.from_uri(shards_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{shards_dir}/{shard['file']}") as source:
                for columns in TokenFileReader(source).documents():
                    yield to_record_batch(
                        columns | {"start": shard["start"] + columns["start"]}, schema
                    )

    manifest = read_manifest(spark, store_dir).select("file", "start")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _shards_uri(spark: SparkSession, store_dir: str) -> str:
    scheme, location = files.qualify_path(
        spark, files.join_path(store_dir, "shards")
    ).split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"


def _write_shards(
    batches: Iterator[tuple[pa.Array, list[bytes]]],
    uri: str,
    percentile: float,
    shard_tokens: int,
) -> Iterator[tuple]:
    """Write shard files sequentially, yielding a ``_SHARD_SCHEMA`` row after each is closed."""
    file_system, shards_dir = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    for shard_index, first_batch in enumerate(batches):
        file_name = f"{partition_id:07d}-{shard_index:04d}-{uuid.uuid4().hex}.pfor"
        file_system.create_dir(shards_dir)
        with file_system.open_output_stream(f"{shards_dir}/{file_name}") as sink:
            writer = TokenFileWriter(sink, percentile)
            for doc_ids, token_ids in chain([first_batch], batches):
                writer.append(doc_ids, token_ids)
                if writer.n_tokens >= shard_tokens:
                    break
            n_bytes = writer.finish()
        yield partition_id, shard_index, file_name, writer.n_documents, writer.n_tokens, n_bytes
