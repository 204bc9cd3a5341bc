"""Test chunked BPE encoding against unchunked tiktoken output, and lossless decoding."""

import base64
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException

from curbline.llm import byte_bpe
from curbline.llm.pretokens import SPLIT_PATTERN, Pretokenizer
from curbline.llm.queries import BYTE_RANKS_FILE, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

TEXT_FRAGMENTS = [*"  \n\t''srelvtdm1.!é漢٣😀\u00a0\u0301\x1c\x85", "'ll", "'re", "   "]


@pytest.fixture(scope="module")
def ranks_file():
    return resolve_vocabulary_path(BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def whole_text_ids(ranks_file):
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_stitched_chunk_boundaries_match_full_text_scan():
    rng = random.Random(7)
    pretokenizer = Pretokenizer()
    for _ in range(2000):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40)))
        step, overlap = rng.randint(1, 12), rng.randint(0, 6)
        chunk_boundaries = (
            start + pretokenizer.scan(text[start : start + step + overlap])
            for start in range(0, len(text), step)
        )
        assert (
            pretokenizer.stitch(text, chunk_boundaries).tolist()
            == pretokenizer.scan(text).tolist()
        )


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(32_768, 256), (50, 4)])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, ranks_file, whole_text_ids, chunk_chars, overlap_chars
):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000), "x" * 3000, " " * 500 + "a"]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=200)) for _ in range(40)]
    rows = [*enumerate(texts), (9, texts[9]), (9, texts[10]), (None, texts[11])]
    docs_df = with_conflicting_columns(documents(spark, rows))
    encoded_df = byte_bpe.encode(docs_df, ranks_file, chunk_chars, overlap_chars)
    decoded_rows = records(byte_bpe.decode(encoded_df, ranks_file))

    assert Counter((row["doc_id"], row["text"]) for row in decoded_rows) == Counter(
        rows
    )
    assert_conflicting_columns_unchanged(decoded_rows)
    for row in decoded_rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == whole_text_ids(row["text"] or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(ids),
            (row["text"] or "").encode(),
        )


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, ranks_file):
    def decode_ids(ids):
        return collect_rows(
            byte_bpe.decode(create_df(spark, [{"ids": ids}], "ids binary"), ranks_file)
        )

    assert decode_ids(None) == [(None, b"")]
    with pytest.raises(PythonException):
        byte_bpe.decode(
            create_df(spark, [{"ids": b"\xff" * 4}], "ids binary"), ranks_file
        ).collect()


def test_empty_input_returns_no_rows(spark, ranks_file):
    assert byte_bpe.encode(documents(spark, []), ranks_file).isEmpty()
