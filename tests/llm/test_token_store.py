"""Test that token IDs round-trip through packed files and match the tokenizers library."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curbline.llm import pfor
from curbline.llm.queries import WORD_TOKENIZER_FILE, resolve_vocabulary_path
from curbline.llm.token_files import TokenFileReader, TokenFileWriter
from curbline.llm.token_store import read_token_store, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import settings

MULTI_TASK_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
def test_pfor_round_trips_blocks_of_every_bit_width(percentile):
    rng = np.random.default_rng(1)
    blocks = [rng.integers(2**bits, size=pfor.BLOCK_SIZE) for bits in range(33)]
    blocks += [
        rng.choice([0, 5, 2**32 - 1], pfor.BLOCK_SIZE),
        np.full(pfor.BLOCK_SIZE, 2**32 - 1),
    ]
    values = np.concatenate(blocks)
    data, offsets = pfor.pack(values, percentile)
    assert np.array_equal(pfor.unpack(data, offsets[:-1]), values)
    assert np.array_equal(pfor.unpack(data, offsets[17:18]), blocks[17])


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = 1000 + np.arange(pfor.BLOCK_SIZE) % 8
    values[40] = 60_000
    data, _ = pfor.pack(values, 90)
    assert data[: pfor.HEADER_DTYPE.itemsize].view(pfor.HEADER_DTYPE)[0].tolist() == (
        1000,
        3,
        1,
        2,
    )
    assert len(data) == pfor.HEADER_DTYPE.itemsize + 3 * pfor.BLOCK_SIZE // 8 + 3


def test_reader_supports_random_access_and_rejects_truncated_file():
    ids = np.arange(1000, dtype="<u4") ** 2
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, 90)
    writer.append(pa.array([1, 2]), [ids[:300].tobytes(), ids[300:].tobytes()])
    writer.finish()
    content = sink.getvalue()
    reader = TokenFileReader(pa.BufferReader(content))
    for start, end in ((0, 1000), (127, 129), (256, 256), (999, 1000)):
        assert np.array_equal(reader.tokens(start, end), ids[start:end])
    with pytest.raises(ValueError, match="not a finished file"):
        TokenFileReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("by_word", [False, True])
def test_store_contains_all_documents_in_order(spark, tmp_path, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(generate_text(n, 40) for n in range(30)),
    ]
    texts += ["so", "...a.b,'s it's. x.\u0301 y.<|endoftext|>. Z, é,"]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    tokenizer_path = resolve_vocabulary_path(WORD_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]

    docs_df = with_conflicting_columns(documents(spark, reversed(rows)))
    with settings(spark, MULTI_TASK_BATCH_CONF):
        manifest_df = write_token_store(
            docs_df, str(tmp_path), tokenizer_path, 2, by_word, shard_tokens=100
        )
    stored_rows = records(read_token_store(spark, str(tmp_path)).orderBy("start"))

    assert manifest_df.count() > 3
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [
        np.frombuffer(row["ids"], "<u4").tolist() for row in stored_rows
    ] == expected_ids
    assert [row["start"] + row["n_tokens"] for row in stored_rows] == list(
        accumulate(map(len, expected_ids))
    )


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_vocabulary_path(WORD_TOKENIZER_FILE),
        2,
    )
    write_token_store(*args)
    assert read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(*args)
